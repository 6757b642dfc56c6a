"""Tests that mistyped years do not make write tasks buffer rows. Records are synthetic and intentionally misdated."""

from datetime import date

import pytest

from roadmart.catalog import QUERIES
from roadmart.sources import staging
from roadmart.sources.layers import Layer
from roadmart.sql_text import sql_for
from tests.made_up import raw_row, trusted_row, write_tables
from tests.support import assert_same_rows, connect_duckdb, writing_tasks

DAYS = [date(year, 3, 4) for year in [*range(1960, 2040), *[2023] * 500]]

WRITE_QUERIES = [
    "build_star_mart",
    "dashboard_refresh",
    "executive_report",
    "mart_integrity",
    "modelling_report",
    "build_trusted_layer",
]


@pytest.fixture(scope="module")
def misdated_dir(tmp_path_factory):
    """Write one raw and one trusted row per date in `DAYS`. The first raw row has no id and needs an extra open file."""
    return write_tables(
        tmp_path_factory.mktemp("misdated"),
        raw_persons=[
            raw_row(id=str(n % 7 + 1) if n else "", data_inversa=str(day))
            for n, day in enumerate(DAYS)
        ],
        trusted_persons=[
            trusted_row(id=n % 7, id_veiculo=str(n % 3), data_inversa=day)
            for n, day in enumerate(DAYS)
        ],
        state_regions=[{"uf": "ma", "regiao": "Nordeste"}],
    )


@pytest.mark.parametrize("name", WRITE_QUERIES)
def test_write_task_with_eighty_distinct_years_does_not_buffer_rows(
    spark, misdated_dir, name
):
    with writing_tasks(spark) as task_metrics:
        rows = QUERIES[name](spark, misdated_dir).collect()
    assert rows and [
        buffered for rows_written, buffered in task_metrics if rows_written == len(DAYS)
    ] == [0]
    with connect_duckdb(misdated_dir) as conn:
        assert_same_rows(rows, conn.sql(sql_for(name)).fetchall())


def test_outlier_years_are_partitioned_in_small_tasks_despite_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(staging, "STRAY_ROWS_PER_TASK", 100)
    expected = [
        (day, day and day.year) for day in [*DAYS, None, *[date(1900, 1, 1)] * 900]
    ]
    df = spark.createDataFrame(expected, "day date, year int").coalesce(1)
    layer = Layer(spark, str(tmp_path))
    for _ in range(2):
        with writing_tasks(spark) as task_metrics:
            layer.replace_by_year("t", df, "year", "day")
        layer.publish()
        assert (
            task_metrics[0] == (len(expected), 0)
            and max(rows_written for rows_written, _ in task_metrics[1:]) <= 150
        )
        assert_same_rows(spark.read.parquet(layer.path("t")), expected)
    assert not list(tmp_path.glob(f"{staging.STAGING_PREFIX}*"))
