"""End-to-end tests covering each corpus pipeline stage. All documents, including the toxic ones, are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadmart.llm import pieces, queries
from roadmart.sources.scratch import materialize
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)

ITEM = generate_text(900, 30)
PASSAGE = generate_text(901, 60)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 80) for doc_id in range(100, 160)}
INJECTED_DOCS = {
    **{
        doc_id: f"{generate_text(doc_id, 60)} nitwit {generate_text(-doc_id - 999, 9)} dolt"
        for doc_id in range(200, 220)
    },
    300: CLEAN_DOCS[100].replace(" ", "  "),
    301: f"One<{PASSAGE}>end",
    302: f"Two[{PASSAGE}]end",
    303: f"{generate_text(303, 40)} {ITEM}",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = documents(
        spark, [*make_edge_case_rows(), *CLEAN_DOCS.items(), *INJECTED_DOCS.items()]
    )
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in range(100, 220)]
    tables = {
        "documents": with_colliding_columns(
            docs.withColumn("n_chars", F.length("text").cast("bigint"))
        ),
        "labels": spark.createDataFrame(labels, "doc_id bigint, toxic int"),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def list_corpus_files(spark) -> set[Path]:
    paths = Path(spark.conf.get("spark.checkpoint.dir")).rglob("*.parquet")
    return {
        path
        for path in paths
        if path.is_file() and {"text", "n_chars"} <= set(pq.read_schema(path).names)
    }


def test_removes_injected_content_and_preserves_clean_and_edge_case_rows(
    spark, data_dir
):
    files_before = list_corpus_files(spark)
    result_df = pieces.decode_pieces(
        corpus_pipeline.run_pipeline(spark, data_dir),
        queries.tokenizer_path(queries.PIECE_MODEL),
    )
    rows = result_df.collect()
    distinct_edge_case_rows = {
        row for row in make_edge_case_rows() if row[1] and row[1].strip()
    }
    expected = [
        (1, ""),
        *distinct_edge_case_rows,
        *CLEAN_DOCS.items(),
        (301, "One<>end"),
        (302, "Two[]end"),
    ]
    assert sorted(((row.doc_id, row.decoded) for row in rows), key=repr) == sorted(
        expected, key=repr
    )
    assert all(row.lossless and (row.n_chars or 0) == len(row.decoded) for row in rows)
    assert all(row.key == row.score == "mine" for row in rows)
    assert list_corpus_files(spark) == files_before


def test_stages_accept_empty_input_and_preserve_schema_until_last_stage(
    spark, data_dir
):
    input_df = docs = spark.read.parquet(f"{data_dir}/documents.parquet").filter(
        "false"
    )
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, data_dir))
    assert docs.isEmpty()
