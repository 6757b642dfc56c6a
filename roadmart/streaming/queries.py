"""Streaming jobs over a data directory's input tables. Each processes all available data and returns its output."""

from pyspark.sql import DataFrame, SparkSession

from roadmart.sources.scratch import make_scratch_folder
from roadmart.sources.tables import stream_table
from roadmart.streaming import loads, monitors, status


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack each incoming archive into the raw table exactly once.

    Returns the ledger: one row per archive with its status, stored record count and date range.
    """
    archives_df = stream_table(spark, data_dir, "extract_archives")
    return loads.ingest_archives(
        archives_df, make_scratch_folder(spark, "stream")
    ).read(loads.LEDGER_TABLE)


def stream_trusted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming feed records and write each once to the trusted or quarantine table.

    Returns the union of both tables; `route` is 'trusted', 'violation' or 'unreadable'. Validation is per record, not
    per batch.
    """
    return loads.routed_records(
        loads.load_feed(
            _read_feed_stream(spark, data_dir), make_scratch_folder(spark, "stream")
        )
    )


def stream_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update accident and lethality metrics per state and month as reports arrive.

    Records count toward their accident month however late they arrive, and distinct accident counts are exact.
    """
    return monitors.monthly_kpis(
        _read_feed_stream(spark, data_dir), make_scratch_folder(spark, "stream")
    ).read(monitors.MONTHLY_TABLE)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics per week sent, to detect when a reporting post starts sending bad data.

    `deliveries` counts all rows, including redeliveries; every other metric counts deduplicated records.
    """
    return monitors.weekly_quality(
        _read_feed_stream(spark, data_dir), make_scratch_folder(spark, "stream")
    ).read(monitors.WEEKLY_TABLE)


def stream_accident_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each accident's latest report and whether a revision made it fatal.

    Returns one row per accident. Reports are ordered by send time, not arrival time.
    """
    return status.current_statuses(
        status.track_accidents(
            _read_feed_stream(spark, data_dir), make_scratch_folder(spark, "stream")
        )
    )


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "report_feed")
