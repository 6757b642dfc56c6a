"""Upsert late-arriving and corrected reports.

A report consists of all records for one accident in one batch, and replaces all of that accident's rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.layouts import TRUSTED_COLUMNS
from roadmart.operators.joins import salted_join, size_aware_join
from roadmart.operators.merges import semi_join_on_key, upsert
from roadmart.plans.folders import Folders
from roadmart.plans.trusted.feed import REPORT_KEY, REPORT_ORDER, GatedFeed
from roadmart.plans.trusted.storage import (
    APPLIED_SCHEMA,
    APPLIED_TABLE,
    TRUSTED_TABLE,
    YEAR_COLUMN,
    read_trusted,
    with_year,
)
from roadmart.session import run_concurrently
from roadmart.sources.layers import Layer, MissingTableError
from roadmart.sources.scratch import materialize


def get_latest_reports(
    records: DataFrame, applied_df: DataFrame | None = None
) -> DataFrame:
    """Materialize and return the records of each accident's latest report.

    Accidents with a newer report in `applied_df` (`id`, `sent_at`, `batch_id`) are excluded.
    """
    report_keys_df = records.select(*REPORT_KEY)
    if applied_df is not None:
        report_keys_df = report_keys_df.union(applied_df.select(*REPORT_KEY))
    latest_keys_df = (
        report_keys_df.groupBy("id")
        .agg(F.max(F.struct(*REPORT_ORDER)).alias("latest"))
        .select("id", "latest.*")
    )
    return materialize(
        salted_join(records.drop("record_id"), latest_keys_df, REPORT_KEY, "left_semi")
    )


def upsert_trusted(feed: GatedFeed, folders: Folders) -> DataFrame:
    """Upsert each accident's latest published report into the stored trusted table.

    Applied reports are tracked in the layer, so feeds can be replayed or arrive out of order. Only files containing a
    revised accident are rewritten. Returns the upserted rows, which can be used to refresh the mart.
    """
    spark = feed.records.sparkSession
    layer = Layer(spark, folders.trusted)
    records = feed.published_records()
    if TRUSTED_TABLE not in layer:
        raise MissingTableError(f"no table {TRUSTED_TABLE} to revise in {layer.folder}")
    applied_df = None
    if APPLIED_TABLE in layer:
        applied_df = semi_join_on_key(
            layer.read(APPLIED_TABLE, APPLIED_SCHEMA), records, "id"
        )
    revised_df = get_latest_reports(records, applied_df)
    run_concurrently(
        spark,
        lambda: upsert(
            layer,
            TRUSTED_TABLE,
            with_year(revised_df.select(*TRUSTED_COLUMNS)),
            ["id"],
            partition_by=YEAR_COLUMN,
        ),
        lambda: upsert(
            layer, APPLIED_TABLE, revised_df.select(*REPORT_KEY).distinct(), ["id"]
        ),
        lambda: feed.store_unreadable(folders.quarantine),
    )
    layer.publish()
    return revised_df


def read_revised_trusted(spark: SparkSession, trusted_dir: str) -> DataFrame:
    """Read a revised trusted table with the `batch_id` of each row's report (null for unrevised accidents)."""
    applied_df = Layer(spark, trusted_dir).read(APPLIED_TABLE, APPLIED_SCHEMA)
    return size_aware_join(
        read_trusted(spark, trusted_dir), applied_df.drop("sent_at"), ["id"], "left"
    )
