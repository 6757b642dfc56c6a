"""Synthetic text and small document DataFrames for tests."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta vé wi xo yü zañ".split()

# Names that collide with operators' output or temporary columns, plus some that are hard to quote.
COLLIDING_COLUMNS = "key bytes start end count score hits spans kept fingerprint head row leaks n_words part a.b ___".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark, rows) -> DataFrame:
    """Create a three-partition DataFrame from (doc_id, text) pairs, or from texts with their index as the ID."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(pairs, 3), "doc_id bigint, text string"
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(COLLIDING_COLUMNS, F.lit("mine")))


def make_edge_case_rows() -> list[tuple]:
    """Return edge cases: nulls, empty and blank text, duplicate IDs and rows, special characters and very long text."""
    duplicate_row = (7, generate_text(7, 60))
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (None, generate_text(4, 50)),
        (None, None),
        (6, generate_text(5, 40)),
        (6, generate_text(6, 40)),
        duplicate_row,
        duplicate_row,
        (8, "\0nul ▁ � İstanbul ΟΔΟΣ 漢字 🙂 é ́ <|endoftext|> it's\r\n"),
        (9, generate_text(9, 50_000)),
    ]
