"""Tests that streaming jobs match single-batch results across micro-batches, crashes and restarts."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from roadmart.functions.parsing import parse_date
from roadmart.plans.ingest.queries import archive_inventory, stack_yearly_extracts
from roadmart.sources import staging
from roadmart.sources.layers import Layer
from roadmart.sources.tables import stream_table
from roadmart.sql_text import sql_for
from roadmart.streaming import loads, monitors, queries, status
from tests.made_up import feed_row, table
from tests.support import (
    Stop,
    assert_same_rows,
    connect_duckdb,
    read_file_contents,
    unchanged_file_share,
)

FEED_JOBS = {
    "stream_trusted_load": (loads.load_feed, loads.routed_records),
    "stream_monthly_kpis": (
        monitors.monthly_kpis,
        lambda layer: layer.read(monitors.MONTHLY_TABLE),
    ),
    "stream_quality_monitor": (
        monitors.weekly_quality,
        lambda layer: layer.read(monitors.WEEKLY_TABLE),
    ),
    "stream_accident_status": (status.track_accidents, status.current_statuses),
}


def run_with_crashes(
    spark, monkeypatch, job, source_dir: str, table_name: str, work_dir: Path
) -> Layer:
    """Stream a table as three files, crashing the job once just before and once just after it publishes."""
    source_table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    landing_dir = work_dir / f"{table_name}.parquet"
    landing_dir.mkdir()
    for part in range(3):
        pq.write_table(
            source_table.take(list(range(part, len(source_table), 3))),
            landing_dir / f"part-{part}.parquet",
        )
    original_publish = Layer.publish
    outcomes = iter(["finish", "stop before", "stop after", "finish"])

    def flaky_publish(layer: Layer, **metadata) -> None:
        outcome = next(outcomes)
        if outcome != "stop before":
            original_publish(layer, **metadata)
        if outcome != "finish":
            raise Stop

    def run_job() -> Layer:
        return job(
            stream_table(spark, str(work_dir), table_name, batch_bytes=1),
            str(work_dir / "output"),
        )

    monkeypatch.setattr(Layer, "publish", flaky_publish)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="Stop"):
            run_job()
    return run_job()


@pytest.mark.parametrize("name", FEED_JOBS)
def test_feed_jobs_recover_from_crashes_across_micro_batches(
    spark, monkeypatch, awkward_dir, tmp_path, name
):
    job, read_result = FEED_JOBS[name]
    layer = run_with_crashes(
        spark, monkeypatch, job, awkward_dir, "report_feed", tmp_path
    )
    with connect_duckdb(awkward_dir) as conn:
        assert_same_rows(read_result(layer), conn.sql(sql_for(name)).fetchall())
    assert "RocksDB" in (tmp_path / "output/_checkpoint/offsets/0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_updating_one_accident_per_year_leaves_most_status_files_unchanged(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(staging, "ROWS_PER_FILE", 10)
    (landing_dir := tmp_path / "report_feed.parquet").mkdir()

    def ingest_batch(file_name: str, rows: list[dict]) -> Layer:
        pq.write_table(table("report_feed", rows), landing_dir / file_name)
        return status.track_accidents(
            stream_table(spark, str(tmp_path), "report_feed"), str(tmp_path / "output")
        )

    layer = ingest_batch(
        "first",
        [
            feed_row(n, 1, id=n, sent_at=datetime(2020 + n % 3, 1, 1))
            for n in range(300)
        ],
    )
    files_before = read_file_contents(layer.path(status.STATUS_TABLE))
    layer = ingest_batch(
        "second", [feed_row(300 + n, 2, id=n, estado_fisico="Óbito") for n in range(3)]
    )
    assert unchanged_file_share(files_before, layer.path(status.STATUS_TABLE)) >= 0.9
    statuses_df = status.current_statuses(layer).select("id", "reports", "turned_fatal")
    assert_same_rows(statuses_df, [(n, 1 + (n < 3), n < 3) for n in range(300)])


def test_archives_are_loaded_exactly_once(spark, monkeypatch, sample_dir, tmp_path):
    records_df = stack_yearly_extracts(spark, sample_dir)
    accident_date = parse_date("data_inversa")
    archive_stats_df = records_df.groupBy("archive_id").agg(
        F.count("*"),
        F.min(accident_date).alias("first"),
        F.max(accident_date).alias("last"),
    )
    statuses_df = archive_inventory(spark, sample_dir).select("archive_id", "status")
    expected_ledger_df = statuses_df.join(
        archive_stats_df, "archive_id", "left"
    ).fillna(0)
    assert_same_rows(
        queries.stream_archive_ingest(spark, sample_dir), expected_ledger_df
    )
    layer = run_with_crashes(
        spark,
        monkeypatch,
        loads.ingest_archives,
        sample_dir,
        "extract_archives",
        tmp_path,
    )
    assert_same_rows(layer.read(loads.RAW_TABLE), records_df)
    assert_same_rows(layer.read(loads.LEDGER_TABLE), expected_ledger_df)


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_data(
    spark, sample_dir, tmp_path
):
    Layer(spark, str(tmp_path)).publish(micro_batch=3)
    with pytest.raises(StreamingQueryException, match="checkpoint is back at 0"):
        loads.ingest_archives(
            stream_table(spark, sample_dir, "extract_archives"), str(tmp_path)
        )


def test_ledger_is_empty_without_archives(spark, empty_dir):
    assert queries.stream_archive_ingest(spark, empty_dir).isEmpty()
