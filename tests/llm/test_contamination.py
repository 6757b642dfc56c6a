"""Tests that the q-gram filter has no false negatives compared with full alignment."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from roadmart.llm import contamination, qgrams
from roadmart.llm.qgrams import QGramIndex, MatchRule
from tests import support
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)


def min_substring_edit_distance(window: str, text: str) -> int:
    """Return the minimum edit distance between the window and any substring of the text, using the full DP matrix."""
    chars = np.array(list(text), str)
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in window:
        row = np.concatenate(
            [row[:1] + 1, np.minimum(row[:-1] + (chars != char), row[1:] + 1)]
        )
        row = np.minimum.accumulate(row - positions) + positions
    return row.min()


def brute_force_search(texts, items, rule: MatchRule) -> dict[tuple[int, int], int]:
    texts, items = (
        [" ".join(re.findall(r"[^\W_]+", value.lower())) for value in values]
        for values in (texts, items)
    )
    matches = {}
    for item_idx, item in enumerate(items):
        last_start = max(0, len(item) - rule.window)
        windows = [
            item[start : start + rule.window]
            for start in {*range(0, last_start, rule.stride), last_start}
        ]
        for text_idx, text in enumerate(texts):
            edits = min(min_substring_edit_distance(window, text) for window in windows)
            if len(item) >= rule.min_chars and edits <= rule.edits(len(windows[0])):
                matches[text_idx, item_idx] = edits
    return matches


def add_typos(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply random character deletions, substitutions and insertions to the text."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "k", text[pos] + "z"]) + text[pos + 1 :]
    return text


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string")


@pytest.mark.parametrize(
    "rule",
    [MatchRule(), MatchRule(window=30, stride=7, error_rate=0.2, min_chars=12, gram=4)],
)
def test_qgram_filter_and_banded_alignment_match_brute_force(rule, monkeypatch):
    monkeypatch.setattr(qgrams, "_SCANNED_TOGETHER", 512)
    monkeypatch.setattr(qgrams, "_HITS_TOGETHER", 300)
    rng = random.Random(4)
    items = [
        generate_text(seed, num_words)
        for seed, num_words in enumerate((2, 5, 6, 9, 14, 25))
    ] + ["ha " * 20, ""]
    texts = ["", "!", "ha " * 90]
    for seed in range(120):
        leak = add_typos(
            rng, item := rng.choice(items[:-1]), rng.randint(0, len(item) // 4)
        )
        texts.append(
            f"{generate_text(seed + 50, rng.choice([0, 9]))} {leak[rng.choice([0, 3]) :]} {generate_text(seed, seed % 3)}"
        )
    matches = QGramIndex(pa.array(items), rule).search(pa.array(texts))
    min_edits = {}
    for text, item, edits in zip(
        matches["text"], matches["item"], matches["edits"], strict=True
    ):
        min_edits[text, item] = min(edits, min_edits.get((text, item), edits))
    assert min_edits == brute_force_search(texts, items, rule)
    assert 20 < len(min_edits) < 120 and max(min_edits.values()) > 3


def test_locates_leaks_in_reformatted_text_but_not_across_documents(spark):
    item = generate_text(40, 11)
    reformatted = item.upper().replace(" ", ",\n ")
    docs = documents(
        spark,
        [f"Été — {reformatted}! More.", item[:35], item[35:], generate_text(41, 300)],
    )
    rows = (
        contamination.mark_contamination(docs, make_benchmark_df(spark, [(5, item)]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.contaminated for row in rows] == [True, False, False, False]
    assert list(map(tuple, rows[0].leaks)) == [(5, 6, 6 + len(reformatted), 0)]


def test_single_block_avoids_join_and_matches_multi_block_result(spark, monkeypatch):
    item_a, item_b, item_c = (generate_text(seed, 12) for seed in (50, 51, 52))
    benchmark_df = make_benchmark_df(
        spark, [(7, item_a), (7, item_b), (None, item_c), (-1, item_a)]
    )
    docs = documents(
        spark,
        [
            f"{item_b} {item_c} {item_a}",
            generate_text(53, 80),
            f"{item_a[:30]}k{item_a[30:]}",
        ],
    )
    with support.settings(spark, support.FORCE_SHUFFLE_CONF):
        single_block_df = contamination.mark_contamination(docs, benchmark_df)
        for plan in map(
            support.plan_of,
            (single_block_df, contamination.drop_contaminated(docs, benchmark_df)),
        ):
            assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    rows = sorted(single_block_df.collect())
    assert [[leak.item_id for leak in row.leaks] for row in rows] == [
        [None, -1, 7],
        [],
        [-1, 7],
    ]
    assert tuple(rows[0].leaks[2]) == (7, 0, len(rows[0].text), 0)
    monkeypatch.setattr(contamination, "BLOCK_CHARS", 1)
    assert (
        sorted(contamination.mark_contamination(docs, benchmark_df).collect()) == rows
    )


@pytest.mark.parametrize("block_chars", [200, contamination.BLOCK_CHARS])
def test_handles_edge_case_rows_with_single_or_multiple_benchmark_blocks(
    spark, monkeypatch, block_chars
):
    monkeypatch.setattr(contamination, "BLOCK_CHARS", block_chars)
    suffix_item = (2, generate_text(9, 50_000)[-150:])
    benchmark_df = make_benchmark_df(
        spark,
        [
            (None, generate_text(4, 30)),
            (1, generate_text(7, 30)),
            suffix_item,
            suffix_item,
            (3, None),
            (4, "ba"),
        ],
    )
    docs = with_colliding_columns(documents(spark, make_edge_case_rows()))
    rows = contamination.mark_contamination(docs, benchmark_df).collect()
    leaks = [
        (row.doc_id, [leak.item_id for leak in row.leaks])
        for row in rows
        if row.contaminated
    ]
    assert len(rows) == 11 and sorted(leaks, key=repr) == [
        (7, [1]),
        (7, [1]),
        (9, [2]),
        (None, [None]),
    ]
    clean_df = contamination.drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns and clean_df.count() == 7


def test_handles_empty_benchmark_or_documents(spark):
    assert (
        contamination.drop_contaminated(
            documents(spark, [generate_text(1, 50)]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        contamination.mark_contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, generate_text(1, 50))])
        ).count()
        == 0
    )
