"""Tests for subword sampling: segmentation distribution, reproducibility and round-trip decoding."""

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from roadmart.llm import pieces, queries
from roadmart.llm.piece_lattice import PieceLattice
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)


@pytest.fixture(scope="module")
def model_file():
    return queries.tokenizer_path(queries.PIECE_MODEL)


def all_segmentations(
    processor: SentencePieceProcessor, word: str
) -> list[tuple[int, ...]]:
    prefixes = [
        (length, processor.piece_to_id(word[:length]))
        for length in range(1, len(word) + 1)
    ]
    segmentations = [
        (piece_id, *rest)
        for length, piece_id in prefixes
        if piece_id
        for rest in all_segmentations(processor, word[length:])
    ]
    return segmentations if word else [()]


@pytest.mark.parametrize("alpha", [0, 0.2, 1])
def test_samples_segmentations_in_proportion_to_weight(model_file, alpha):
    processor = SentencePieceProcessor(model_file=model_file)
    num_samples = 40_000
    first_piece_id = processor.piece_to_id("<0xFF>") + 1
    harmonic_sum = sum(
        1 / rank for rank in range(1, processor.get_piece_size() - first_piece_id + 1)
    )
    weights = {
        ids: math.prod(
            (piece_id - first_piece_id + 1) * harmonic_sum for piece_id in ids
        )
        ** -alpha
        for ids in all_segmentations(processor, "▁réalist")
    }
    lattice = PieceLattice(Path(model_file).read_bytes(), alpha)
    ids, offsets = lattice.sample(
        pa.array(["réalist"] * num_samples),
        np.random.default_rng(0).integers(2**62, size=num_samples),
    )
    sample_counts = Counter(tuple(sample) for sample in np.split(ids, offsets[1:-1]))
    assert set(sample_counts) <= set(weights)
    for ids, weight in weights.items():
        assert sample_counts[ids] / num_samples == pytest.approx(
            weight / sum(weights.values()), abs=0.008
        )


def test_edge_case_rows_round_trip_and_match_sentencepiece_decoding(spark, model_file):
    rows = [
        *make_edge_case_rows(),
        "  two  spaces  ",
        "<s> </s> <0x41>",
        " ",
        "a" * 4_000_000,
        "ло" * 900,
    ]
    encoded_df = pieces.sample_pieces(
        with_colliding_columns(documents(spark, rows)), model_file
    )
    decoded_rows = pieces.decode_pieces(encoded_df, model_file).collect()
    processor = SentencePieceProcessor(model_file=model_file)
    assert len(decoded_rows) == len(rows)
    for row in decoded_rows:
        assert (
            row.lossless
            and row.decoded == processor.decode(row.piece_ids) == (row.text or "")
            and row.key == "mine"
        )
    assert len({tuple(row.piece_ids) for row in decoded_rows if row.doc_id == 7}) == 1


def test_sampling_depends_on_key_and_seed_but_not_on_partitioning(spark, model_file):
    docs = documents(
        spark,
        [generate_text(1, 200), generate_text(1, 200), generate_text(2, 200), None],
    )

    def sample_piece_ids(df, seed=0):
        return {
            row.doc_id: row.piece_ids
            for row in pieces.sample_pieces(df, model_file, seed=seed).collect()
        }

    baseline = sample_piece_ids(docs)
    assert baseline == sample_piece_ids(docs.orderBy(docs.doc_id.desc()).coalesce(1))
    assert (
        baseline[0] != baseline[1] and baseline[0] != sample_piece_ids(docs, seed=1)[0]
    )


def test_handles_nulls_control_ids_invalid_utf8_and_empty_input(spark, model_file):
    piece_ids_df = spark.createDataFrame(
        [[None], [[1, None, 2]], [[3 + 0xC3]]], "piece_ids array<int>"
    )
    assert [
        row.decoded for row in pieces.decode_pieces(piece_ids_df, model_file).collect()
    ] == ["", "", "�"]
    assert pieces.sample_pieces(documents(spark, []), model_file).collect() == []
