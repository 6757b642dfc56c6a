"""Tests that jobs produce the same results when tasks fail partway through and are retried."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from roadmart.layouts import KEY_COLUMNS
from roadmart.operators import joins
from roadmart.plans.folders import Folders
from roadmart.plans.mart import tables
from roadmart.plans.trusted.load import load_trusted
from roadmart.plans.trusted.storage import read_trusted
from roadmart.sources.tables import read_table
from roadmart.sql_text import sql_for
from tests.support import FORCE_SHUFFLE_CONF, assert_same_rows, connect_duckdb, settings


def with_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, failing the first attempt of each task that reads them after it emits one batch."""

    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made-up loss of an executor")

    return df.mapInArrow(fail_first_attempt, df.schema)


def assert_equals_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as conn:
        assert_same_rows(df, conn.sql(sql_for(query_name)).fetchall())


def test_trusted_load_does_not_drop_or_duplicate_rows_on_retry(
    spark, awkward_dir, tmp_path
):
    raw_df = read_table(spark, awkward_dir, "raw_persons")
    folders = Folders.under(str(tmp_path))
    report = load_trusted(with_task_failures(raw_df), folders)
    assert report.rows_read == raw_df.count()
    assert_equals_sql(
        read_trusted(spark, folders.trusted), "build_trusted_layer", awkward_dir
    )


def test_fact_table_with_salted_joins_is_unchanged_on_retry(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    trusted_df = with_task_failures(read_table(spark, awkward_dir, "trusted_persons"))
    with settings(spark, FORCE_SHUFFLE_CONF):
        assert_equals_sql(
            tables.fact(trusted_df).drop(*tables.SCOPE_COLUMNS),
            "fact_table",
            awkward_dir,
        )


def test_row_numbers_are_unchanged_on_retry(spark, awkward_dir):
    keys_df = with_task_failures(
        read_table(spark, awkward_dir, "trusted_persons").select(*KEY_COLUMNS)
    )
    with settings(spark, FORCE_SHUFFLE_CONF):
        numbered_df = tables.with_cyclic_dates(keys_df).select(
            "row_no", *KEY_COLUMNS, "data_inversa"
        )
    assert_equals_sql(numbered_df, "cyclic_date_key", awkward_dir)
