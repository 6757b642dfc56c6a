"""Ingest the report feed from police posts, which may contain late arrivals, duplicates and corrections."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.operators.joins import lookup_join
from roadmart.operators.merges import append_new_rows
from roadmart.plans.folders import Folders
from roadmart.plans.trusted.cleaning import (
    TRUSTED_CONTRACT,
    clean,
    is_accepted,
    rejects,
    build_row_count_aggregates,
)
from roadmart.plans.trusted.storage import (
    FEED_QUARANTINE_TABLE,
    FEED_TRUSTED_TABLE,
    YEAR_COLUMN,
    with_year,
)
from roadmart.session import run_concurrently
from roadmart.sources.layers import Layer
from roadmart.sources.scratch import materialize

# Record routes: unparseable id or date, data contract violation, or valid.
UNREADABLE = "unreadable"
VIOLATION = "violation"
TRUSTED = "trusted"

# An accident's reports are ordered by these columns, never by arrival time.
REPORT_ORDER = ("sent_at", "batch_id")
REPORT_KEY = ("id", *REPORT_ORDER)


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop duplicate records. Rows with the same `record_id` are identical, so no tie-breaker is needed."""
    return records.distinct()


def route_records(records: DataFrame) -> DataFrame:
    """Clean feed records and assign each a `route`."""
    route = (
        F.when(~is_accepted(), UNREADABLE)
        .when(TRUSTED_CONTRACT.is_violated(), VIOLATION)
        .otherwise(TRUSTED)
    )
    return clean(records, keep=["record_id", *REPORT_ORDER]).withColumn("route", route)


def check_feed(feed: DataFrame) -> DataFrame:
    """Validate accepted records against the data contract, reporting failures and `first_record_id` per check."""
    accepted = deduplicate_records(clean(feed, keep=["record_id"])).filter(
        is_accepted()
    )
    return TRUSTED_CONTRACT.evaluate(accepted, row_id="record_id")


@dataclass(frozen=True)
class GatedFeed:
    """A feed with a batch-level quality gate: a batch is published only if it has no data contract violations.

    `records` holds the cleaned, deduplicated records with their `route`.
    """

    records: DataFrame

    @classmethod
    def of(cls, feed: DataFrame) -> Self:
        """Clean, deduplicate and materialize the feed once for downstream reuse."""
        return cls(materialize(deduplicate_records(route_records(feed))))

    def verdicts(self) -> DataFrame:
        """Return each batch's record counts by outcome and its `published` flag."""
        violations = F.count_if(F.col("route") == VIOLATION).alias("violations")
        batch_counts = self.records.groupBy("batch_id").agg(
            *build_row_count_aggregates(), violations
        )
        return batch_counts.withColumn("published", F.col("violations") == 0)

    def published_records(self) -> DataFrame:
        """Return the accepted records from batches that pass the quality gate."""
        failed_batches = materialize(
            self.records.filter(F.col("route") == VIOLATION)
            .select("batch_id")
            .distinct()
        )
        valid_records = self.records.filter(F.col("route") == TRUSTED).drop("route")
        return lookup_join(
            valid_records, failed_batches, ["batch_id"], "left_anti"
        ).select(valid_records.columns)

    def store_published(self, trusted_dir: str) -> None:
        """Append published records to the feed's trusted table, skipping existing records."""
        layer = Layer(self.records.sparkSession, trusted_dir)
        append_new_rows(
            layer,
            FEED_TRUSTED_TABLE,
            with_year(self.published_records()),
            "record_id",
            partition_by=YEAR_COLUMN,
        )
        layer.publish()

    def store_unreadable(self, quarantine_dir: str) -> None:
        """Append unparseable records from all batches to the feed's quarantine table, skipping existing records."""
        layer = Layer(self.records.sparkSession, quarantine_dir)
        append_new_rows(
            layer,
            FEED_QUARANTINE_TABLE,
            rejects(self.records).drop("route"),
            "record_id",
        )
        layer.publish()


def publish_valid_batches(feed: DataFrame, folders: Folders) -> DataFrame:
    """Idempotently write a feed's valid batches and quarantine its unparseable records.

    Returns the validation result for each batch.
    """
    gated_feed = GatedFeed.of(feed)
    run_concurrently(
        feed.sparkSession,
        lambda: gated_feed.store_published(folders.trusted),
        lambda: gated_feed.store_unreadable(folders.quarantine),
    )
    return gated_feed.verdicts()
