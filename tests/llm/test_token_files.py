"""Token files store the reference tokenizer's ids in order, as ORC that supports predicate pushdown."""

import os
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from roadmart.llm import queries, token_files, word_encoder
from tests import support
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(queries.tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    return word_encoder.WordEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@given(st.text() | st.text("aAsStTéÉßÿΣİ'.,!?*<|1 \n\x1c\x85\xa0̸́"))
@settings(deadline=None, database=None, max_examples=1_000)
def test_word_encoder_matches_reference_tokenizer(encoders, text):
    encoder, tokenizer = encoders
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode(pa.array([text]))[0].tolist() == expected


def test_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(word_encoder, "_REMEMBERED_WORDS", 16)
    encoder, tokenizer = encoders
    text = generate_text(1, 2_000).title()
    assert encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, tokenizer_file, tmp_path
):
    rows = make_edge_case_rows() + [
        (doc_id, generate_text(doc_id, 20)) for doc_id in range(200, 100, -1)
    ]
    with support.settings(spark, support.FORCE_SHUFFLE_CONF):
        token_files.write_tokens(
            with_colliding_columns(documents(spark, rows)),
            str(tmp_path),
            tokenizer_file,
            2,
        )
    actual = token_files.read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    assert sorted(((row.doc_id, row.ids) for row in actual), key=repr) == sorted(
        expected, key=repr
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(row.ids) for row in actual)
    )
    assert token_files.read_shards(spark, str(tmp_path)).count() > 4


def test_stripes_are_read_in_parallel_and_lookups_skip_row_groups(
    spark, tokenizer_file, tmp_path
):
    docs_df = spark.range(0, 12_000, 2).selectExpr(
        "id AS doc_id", "repeat(sha2(string(id), 256), 2) AS text"
    )
    with support.settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        token_files.write_tokens(
            docs_df, str(tmp_path), tokenizer_file, 2, stripe_bytes=2**16
        )
    [path] = (tmp_path / "documents").glob("*.orc")
    assert (
        orc.ORCFile(path).nstripes > 2 and orc.ORCFile(path).row_index_stride == 1_000
    )
    with support.settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(os.path.getsize(path) // 3)}
    ):
        assert (
            support.largest_task_share(
                token_files.read_tokens(spark, str(tmp_path)).drop("ids")
            )
            < 0.6
        )

    def count_matched_and_scanned_rows(doc_id: int) -> tuple[int, int]:
        with support.settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            lookup_df = token_files.read_tokens(spark, str(tmp_path), [doc_id])
            matched_count = len(lookup_df.collect())
            scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return matched_count, scan.metrics().apply("numOutputRows").value()

    matched_count, scanned_count = count_matched_and_scanned_rows(5_000)
    assert matched_count == 1 and scanned_count <= 1_000
    # An odd-numbered id is absent but within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_matched_and_scanned_rows(5_001) == (0, 0)


def test_empty_input_writes_empty_corpus_that_cannot_be_overwritten(
    spark, tokenizer_file, tmp_path
):
    token_files.write_tokens(documents(spark, []), str(tmp_path), tokenizer_file, 2)
    assert token_files.read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException):
        token_files.write_tokens(
            documents(spark, ["text"]), str(tmp_path), tokenizer_file, 2
        )
