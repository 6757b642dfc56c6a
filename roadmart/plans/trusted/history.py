"""SCD Type 2 accident history: each version has a validity interval so that past results can be reproduced."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadmart.functions.predicates import is_fatal
from roadmart.layouts import TRUSTED_COLUMNS
from roadmart.operators.joins import size_aware_join
from roadmart.operators.unions import union_all
from roadmart.plans.trusted.feed import REPORT_ORDER, GatedFeed
from roadmart.plans.trusted.storage import DATE_COLUMN, YEAR_COLUMN, with_year
from roadmart.sources.layers import Layer
from roadmart.sources.scratch import materialize

HISTORY_TABLE = "accident_history"

_VERSION_COLUMNS = ("version_no", "valid_from", "valid_to", "batch_id")


def store_history(trusted: DataFrame, feed: GatedFeed, history_dir: str) -> DataFrame:
    """Overwrite the history table and return each version's validity interval, `involved` and `fatal_rows`.

    An accident's rows in `trusted` are its first report, followed by the feed's published reports in send order.
    A report with the same rows as the previous one does not create a new version.
    """
    combined = union_all(trusted.select(*TRUSTED_COLUMNS), feed.published_records())
    rows = combined.select(*TRUSTED_COLUMNS, F.struct(*REPORT_ORDER).alias("report"))
    versions = materialize(_build_versions(rows))
    history = size_aware_join(
        rows, versions.select("id", "report", *_VERSION_COLUMNS), ["id", "report"]
    ).drop("report")
    layer = Layer(trusted.sparkSession, history_dir)
    layer.replace_by_year(
        HISTORY_TABLE, with_year(history), YEAR_COLUMN, DATE_COLUMN, ["id"]
    )
    layer.publish()
    return versions.select("id", *_VERSION_COLUMNS, "involved", "fatal_rows")


def read_rows_as_of(
    spark: SparkSession, history_dir: str, as_of: datetime
) -> DataFrame:
    """Return the trusted rows that were current at `as_of`, a naive datetime in UTC."""
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= as_of_ts)
    not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > as_of_ts)
    return (
        Layer(spark, history_dir)
        .read(HISTORY_TABLE)
        .filter(has_started & not_expired)
        .select(*TRUSTED_COLUMNS)
    )


def _build_versions(rows: DataFrame) -> DataFrame:
    """Build a version for each changed report, aggregating first so that windows process only one row per report."""
    reports = rows.groupBy("id", "report").agg(
        F.count("*").alias("involved"),
        F.count_if(is_fatal()).alias("fatal_rows"),
        _content_checksum().alias("digest"),
    )
    report_window = Window.partitionBy("id").orderBy("report")
    changes = reports.withColumn(
        "previous", F.lag("digest").over(report_window)
    ).filter("NOT (digest <=> previous)")
    return changes.withColumns(
        {
            "version_no": F.row_number().over(report_window),
            "valid_from": F.col("report.sent_at"),
            "valid_to": F.lead("report.sent_at").over(report_window),
            "batch_id": F.col("report.batch_id"),
        }
    )


def _content_checksum() -> Column:
    """Return an order-independent checksum made of two independently salted sums of row hashes."""
    # xxhash64 skips nulls, so include a null flag to distinguish which coordinate is missing.
    hashes = (
        F.xxhash64(F.lit(salt), F.isnull("latitude"), *TRUSTED_COLUMNS)
        for salt in range(2)
    )
    return F.array(*(F.sum(row_hash.cast("decimal(20, 0)")) for row_hash in hashes))
