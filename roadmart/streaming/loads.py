"""Streaming ingestion into the raw and trusted layers. Each job takes a streaming DataFrame and returns its layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.functions.parsing import parse_date
from roadmart.layouts import TRUSTED_COLUMNS
from roadmart.operators.profiling import parse_distinct
from roadmart.plans.trusted.feed import TRUSTED, route_records
from roadmart.plans.trusted.storage import (
    DATE_COLUMN,
    FEED_QUARANTINE_TABLE,
    FEED_TRUSTED_TABLE,
    YEAR_COLUMN,
    with_year,
)
from roadmart.sources.archives import select_records, unpack_archives
from roadmart.sources.layers import Layer
from roadmart.sources.scratch import temporary_table
from roadmart.sources.staging import stage_split
from roadmart.streaming.runner import run_stream

RAW_TABLE = "raw_persons"
LEDGER_TABLE = "archive_ledger"


def ingest_archives(
    archives: DataFrame, folder: str, every: str | None = None
) -> Layer:
    """Append each archive's records to the raw table and log every archive, including invalid ones, in the ledger."""
    return run_stream(archives, folder, _append_archives, every=every)


def load_feed(feed: DataFrame, folder: str, every: str | None = None) -> Layer:
    """Deduplicate and clean records, then append each with its `route` to the trusted or quarantine table."""
    routed_df = route_records(feed.dropDuplicates(["record_id"]))
    return run_stream(routed_df, folder, _append_records, every=every)


def routed_records(layer: Layer) -> DataFrame:
    """Return the union of the trusted and quarantined records written by `load_feed`."""
    columns = ["record_id", "route", *TRUSTED_COLUMNS]
    return (
        layer.read(FEED_TRUSTED_TABLE)
        .select(columns)
        .union(layer.read(FEED_QUARANTINE_TABLE).select(columns))
    )


def _append_archives(archives: DataFrame, layer: Layer) -> None:
    """Append raw records and ledger entries. Counts come from the written files, so they also verify the write."""
    with temporary_table(unpack_archives(archives)) as unpacked_df:
        written_df = layer.append(RAW_TABLE, select_records(unpacked_df))
        date_counts_df = parse_distinct(
            written_df,
            ["archive_id", "data_inversa"],
            {"day": parse_date("data_inversa")},
        )
        archive_stats_df = date_counts_df.groupBy("archive_id").agg(
            F.sum("row_count").alias("records"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
        status_df = unpacked_df.select("archive_id", "status").dropna()
        layer.append(
            LEDGER_TABLE,
            status_df.join(archive_stats_df, "archive_id", "left").fillna(
                {"records": 0}
            ),
        )


def _append_records(records: DataFrame, layer: Layer) -> None:
    with stage_split(
        with_year(records),
        F.col("route") == TRUSTED,
        layer.folder,
        YEAR_COLUMN,
        day=DATE_COLUMN,
    ) as (trusted_files, quarantine_df):
        layer.adopt(FEED_TRUSTED_TABLE, trusted_files, append=True)
        layer.append(FEED_QUARANTINE_TABLE, quarantine_df)
