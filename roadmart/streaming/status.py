"""Streaming job that tracks each accident's earliest and latest report, handling out-of-order records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.functions.predicates import is_fatal
from roadmart.operators.merges import semi_join_on_key, upsert
from roadmart.operators.unions import union_all
from roadmart.plans.trusted.cleaning import clean
from roadmart.plans.trusted.feed import REPORT_KEY, REPORT_ORDER
from roadmart.sources.layers import Layer
from roadmart.sources.scratch import temporary_table
from roadmart.streaming.dedup import deduplicate_stream
from roadmart.streaming.runner import run_stream

STATUS_TABLE = "accident_status"

_COUNT_COLUMNS = ("reports", "records", "fatal_records")


def track_accidents(feed: DataFrame, folder: str, every: str | None = None) -> Layer:
    """Maintain each accident's report count and the record counts of its `earliest` and `latest` reports."""
    # Emit two rows per record: one to count the record, and one with a null record ID to count its report.
    exploded_record_id = F.explode(F.array("record_id", F.lit(None)))
    events_df = (
        clean(feed, keep=["record_id", *REPORT_ORDER], columns=["id", "estado_fisico"])
        .filter(F.col("id").isNotNull())
        .select(
            *REPORT_KEY,
            is_fatal().alias("fatal"),
            exploded_record_id.alias("record_id")
        )
    )
    return run_stream(
        deduplicate_stream(events_df, [*REPORT_KEY, "record_id"]),
        folder,
        _upsert_statuses,
        every=every,
    )


def current_statuses(layer: Layer) -> DataFrame:
    """Return each accident's latest report. `turned_fatal` is true if it has a fatality and the earliest has none."""
    turned_fatal = (F.col("latest.fatal_records") > 0) & (
        F.col("earliest.fatal_records") == 0
    )
    return layer.read(STATUS_TABLE).select(
        "id",
        "reports",
        F.col("latest.batch_id").alias("last_batch_id"),
        F.col("latest.sent_at").alias("last_sent_at"),
        "latest.records",
        "latest.fatal_records",
        turned_fatal.alias("turned_fatal"),
    )


def _upsert_statuses(sightings: DataFrame, layer: Layer) -> None:
    """Aggregate a micro-batch of deduplicated record and report events and upsert the affected accident statuses."""
    is_record = F.col("record_id").isNotNull()
    report_counts_df = sightings.groupBy(*REPORT_KEY).agg(
        F.count_if(~is_record).alias("reports"),
        F.count_if(is_record).alias("records"),
        F.count_if(is_record & F.col("fatal")).alias("fatal_records"),
    )
    with temporary_table(report_counts_df) as incoming_df:
        counts_df = (
            _merge_stored_counts(incoming_df, layer.read(STATUS_TABLE))
            if STATUS_TABLE in layer
            else incoming_df
        )
        with temporary_table(_aggregate_statuses(counts_df)) as updates_df:
            upsert(layer, STATUS_TABLE, updates_df, ["id"], partition_by="first_year")


def _merge_stored_counts(incoming_df: DataFrame, status_df: DataFrame) -> DataFrame:
    """Add incoming per-report counts to the stored counts for the same accidents."""
    existing_df = semi_join_on_key(status_df, incoming_df, "id")
    latest_df = existing_df.select("id", "reports", "latest.*")
    earliest_df = existing_df.filter(F.col("reports") > 1).select(
        "id", F.lit(0).alias("reports"), "earliest.*"
    )
    sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    return (
        union_all(incoming_df, latest_df, earliest_df)
        .groupBy(*REPORT_KEY)
        .agg(*sum_exprs)
    )


def _aggregate_statuses(counts_df: DataFrame) -> DataFrame:
    """Aggregate to one row per accident, dropping intermediate reports, which can never become earliest or latest."""
    report = F.struct(*REPORT_ORDER, "records", "fatal_records")
    status_df = counts_df.groupBy("id").agg(
        F.sum("reports").alias("reports"),
        F.min(report).alias("earliest"),
        F.max(report).alias("latest"),
    )
    return status_df.withColumn("first_year", F.year("earliest.sent_at"))
