"""Tests comparing the built-in queries on sample tables with reference SQL, libraries or held-out labels."""

import html
import re
import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadmart.llm import queries, sql
from roadmart.sources.tables import read_table
from tests.llm.made_up import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, connect_duckdb

QUERY_SQL_PAIRS = [
    (queries.repeated_passages, sql.REPEATED_PASSAGES),
    (queries.license_notices, sql.LICENSE_PHRASES),
    (queries.quality_verdicts, sql.QUALITY_COUNTS),
]


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    texts = [text for _, text in make_edge_case_rows()[:-1]] + [
        "CC BY cc by K",
        f"{generate_text(1, 8)}\n" * 9,
    ]
    documents(spark, texts).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(spark, query, statement, sample_dir, odd_dir):
    for data_dir in (sample_dir, odd_dir):
        with connect_duckdb(data_dir) as conn:
            expected = conn.sql(statement)
            assert_same_rows(
                query(spark, data_dir).select(*expected.columns),
                expected.fetchall(),
                data_dir,
            )


def test_page_texts_match_article_element_blocks(spark, sample_dir):
    actual = {
        row.page_id: (row.text, row.n_chars)
        for row in queries.page_texts(spark, sample_dir).collect()
    }
    for page in read_table(spark, sample_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert actual[page.page_id] == (text, len(text))


def test_stored_tokens_match_reference_tokenizer_stream(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").orderBy("doc_id").collect()
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.WORD_TOKENIZER))
    token_ids = [
        np.array(
            [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for row in docs
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = zip(
        (row.doc_id for row in docs),
        offsets,
        map(len, token_ids),
        map(zlib.crc32, token_ids),
        strict=False,
    )
    assert_same_rows(queries.stored_tokens(spark, sample_dir), expected)


def test_finds_all_verbatim_benchmark_leaks_with_few_extra_matches(spark, sample_dir):
    with connect_duckdb(sample_dir) as conn:
        exact_matches = conn.sql(
            "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
        )
        exact_matches = set(exact_matches.fetchall())
    rows = queries.benchmark_leaks(spark, sample_dir).collect()
    assert exact_matches and exact_matches <= {
        (row.doc_id, leak.item_id) for row in rows for leak in row.leaks
    }
    assert sum(row.contaminated for row in rows) <= 1.1 * len(exact_matches)


def test_toxicity_precision_and_recall_on_held_out_labels(spark, large_dir):
    scored_rows = (
        queries.toxicity_scores(spark, large_dir)
        .join(read_table(spark, large_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    held_out = [
        (row.predicted, row.toxic, row.quality) for row in scored_rows if row.held_out
    ]
    predicted, is_toxic, is_high_quality = np.array(held_out, bool).T
    assert (
        predicted[is_toxic & is_high_quality].mean() >= 0.95
        and is_toxic[predicted].mean() >= 0.95
    )
    # Overall recall is lower because about 6% of documents labeled toxic are low-quality text with no abusive words.
    assert predicted[is_toxic].mean() >= 0.9


def test_quality_rules_agree_with_labels(spark, large_dir):
    labeled_df = queries.quality_verdicts(spark, large_dir).join(
        read_table(spark, large_dir, "labels"), "doc_id"
    )
    is_kept, is_high_quality = np.array(
        labeled_df.filter("NOT base_failed").select("kept", "quality").collect(), bool
    ).T
    assert (
        is_kept[is_high_quality].mean() >= 0.98
        and is_kept[~is_high_quality].mean() <= 0.05
    )


def test_sampling_near_duplicate_and_chat_queries_cover_all_input_rows(
    spark, sample_dir
):
    num_docs = read_table(spark, sample_dir, "documents").count()
    assert (
        queries.sampled_pieces(spark, sample_dir).filter("lossless").count() == num_docs
    )
    assert (
        queries.near_duplicates(spark, sample_dir)
        .filter("fingerprint RLIKE '^[0-9a-f]{16}$'")
        .count()
        == num_docs
    )
    turns_df = queries.formatted_conversations(spark, sample_dir).selectExpr(
        "explode(turns)"
    )
    assert turns_df.count() == read_table(spark, sample_dir, "conversations").count()
