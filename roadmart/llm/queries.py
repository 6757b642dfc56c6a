"""Queries that run each operator on its input table in a data directory, with production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.llm import (
    chat,
    contamination,
    digests,
    licenses,
    main_text,
    pieces,
    quality,
    repeats,
    simhash,
    token_files,
    toxicity,
    toxicity_training,
)
from roadmart.llm.documents import null_to_empty
from roadmart.sources.scratch import make_scratch_folder
from roadmart.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a SentencePiece segmentation of each document and check that it decodes to the original text."""
    encoded = pieces.sample_pieces(
        _read_documents(spark, data_dir), tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return encoded.select(
        "doc_id",
        "piece_ids",
        F.size("piece_ids").cast("bigint").alias("n_pieces"),
        "lossless",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated passages of at least 200 bytes, and hash the remaining bytes."""
    n_bytes = F.octet_length(null_to_empty()).cast("bigint")
    return repeats.mark_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write each document's token ids as ORC, then read them back and return their location and checksum."""
    folder = make_scratch_folder(spark, "tokens")
    token_files.write_tokens(
        _read_documents(spark, data_dir),
        folder,
        tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        END_ID,
    )
    return digests.compute_token_digests(token_files.read_tokens(spark, folder))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labels in `data_dir`, holding out 20% for evaluation."""
    return toxicity_training.fit(
        _read_documents(spark, data_dir),
        read_table(spark, data_dir, "labels").filter(~_is_held_out()),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether it was held out from training."""
    scored = toxicity.score_toxicity(
        _read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default chat template to each conversation, adding turn spans and the loss mask."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the positions of plain phrase matches."""
    phrases = F.filter("notices", lambda notice: notice["is_phrase"])

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")

    return licenses.scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(phrases["start"]).alias("first_word"),
        F.array_max(phrases["start"]).alias("last_word"),
        format_labels(phrases).alias("base_labels"),
        format_labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages, listing the matched items and their positions."""
    marked = contamination.mark_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return marked.select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("bigint").alias("n_items"),
        "leaks",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = simhash.near_duplicate_classes(_read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality filter result, violated rules and main text statistics."""
    base_failed = F.arrays_overlap(
        "failed", F.lit(["too_short", "repeated_phrases"])
    ).alias("base_failed")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality.apply_rules(_read_documents(spark, data_dir)).select(
        "doc_id", *count_cols, base_failed, "kept", "failed"
    )


def _is_held_out() -> Column:
    """Flag the 20% holdout set by `doc_id` hash. A document with a null id has no label, so it counts as held out."""
    return F.crc32(null_to_empty("doc_id")) % 5 == 0


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
