"""Check that write tasks do not buffer large tables, regardless of session config. All records are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pyarrow.parquet as pq
import pytest

from roadmart.catalog import QUERIES
from roadmart.operators import joins
from roadmart.plans.trusted.storage import YEAR_COLUMN
from roadmart.session import default_settings
from roadmart.sources import staging
from roadmart.sql_text import sql_for
from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_same_rows,
    connect_duckdb,
    settings,
    sorted_columns,
    task_memory,
)

MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

WRITE_QUERIES = [
    "build_star_mart",
    "dashboard_refresh",
    "executive_report",
    "mart_integrity",
    "modelling_report",
    "build_trusted_layer",
]


@pytest.fixture
def plain(spark):
    """Return a new session with Spark's default concurrent output writer setting."""
    session = spark.newSession()
    session.conf.unset(MAX_WRITERS_KEY)
    return session


def make_single_partition_df(spark, num_rows: int, num_years: int):
    return spark.range(num_rows, numPartitions=1).selectExpr(
        "id", "md5(string(id)) AS key", f"int(id % {num_years}) AS year"
    )


@pytest.mark.parametrize("name", WRITE_QUERIES)
def test_tables_are_written_without_sorting_by_year(plain, sample_dir, name):
    with sorted_columns(plain) as sort_columns:
        rows = QUERIES[name](plain, sample_dir).collect()
    assert rows and YEAR_COLUMN not in sort_columns
    with connect_duckdb(sample_dir) as conn:
        assert_same_rows(rows, conn.sql(sql_for(name)).fetchall())


@pytest.mark.parametrize("heaviest", [2, 400], ids=["even keys", "hot key"])
def test_counts_too_large_to_broadcast_are_joined_without_sorting(
    plain, monkeypatch, heaviest
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    expected = [(1, n % 2, 2) for n in range(heaviest)] + [
        (2, 7, 1),
        (2, 7, 1),
        (3, None, 0),
        (None, 7, None),
    ]
    df = plain.createDataFrame(
        [row[:2] for row in expected], "key bigint, value bigint"
    )
    with settings(plain, FORCE_SHUFFLE_CONF), sorted_columns(plain) as sort_columns:
        assert_same_rows(
            joins.with_distinct_count(df, "key", "value", "values"), expected
        )
    assert not sort_columns


def test_task_writes_twenty_interleaved_partitions_without_buffering_rows(
    plain, tmp_path
):
    with task_memory(plain) as memory_peaks:
        staging.write_table(
            make_single_partition_df(plain, 20_000, 20), str(tmp_path), ["year"]
        )
    assert memory_peaks == [0]
    assert (len(pq.read_table(tmp_path)), len(list(tmp_path.glob("*/*.parquet")))) == (
        20_000,
        20,
    )
    assert plain.conf.get(MAX_WRITERS_KEY, None) is None


def test_open_file_is_flushed_in_small_row_groups(plain, tmp_path):
    staging.write_table(
        make_single_partition_df(plain, 800_000, 1), str(tmp_path), ["year"]
    )
    [metadata] = map(pq.read_metadata, tmp_path.glob("*/*.parquet"))
    assert metadata.num_rows == 800_000 and metadata.num_row_groups > 1


def test_write_preserves_all_rows_when_partitions_exceed_max_writers(
    plain, tmp_path, monkeypatch
):
    monkeypatch.setattr(staging, "ROWS_PER_FILE", 3)
    df = make_single_partition_df(plain, 200, 40)
    staging.write_table(df, str(tmp_path), ["year"], ["id"])
    assert_same_rows(plain.read.parquet(str(tmp_path)), df)


def test_write_respects_session_max_writers_setting(plain, tmp_path):
    plain.conf.set(MAX_WRITERS_KEY, "0")
    with sorted_columns(plain) as sort_columns:
        staging.write_table(
            make_single_partition_df(plain, 10, 2), str(tmp_path), ["year"]
        )
    assert (sort_columns, plain.conf.get(MAX_WRITERS_KEY)) == ({"year"}, "0")


def test_default_settings_stay_active_until_last_thread_exits(plain):
    second_entered, first_exited = Event(), Event()

    def read_conf_in_second_thread() -> str:
        with default_settings(plain, {MAX_WRITERS_KEY: "5"}):
            second_entered.set()
            assert first_exited.wait(60)
            return plain.conf.get(MAX_WRITERS_KEY)

    with ThreadPoolExecutor() as pool:
        with default_settings(plain, {MAX_WRITERS_KEY: "5"}):
            future = pool.submit(read_conf_in_second_thread)
            assert second_entered.wait(60)
        first_exited.set()
    assert (future.result(), plain.conf.get(MAX_WRITERS_KEY, None)) == ("5", None)
