"""Streaming aggregations that maintain metrics for the report feed. Late data is never dropped.

Streaming aggregation does not support exact distinct counts, so each record is unpivoted into one key per metric, such
as its record ID and accident ID, and the keys are deduplicated before counting. The results have only one row per state
and month or per week, so each micro-batch overwrites them in full.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.domain import STATE_CODES
from roadmart.functions import dates, parsing
from roadmart.functions.predicates import is_fatal
from roadmart.functions.ratios import lethality_pct
from roadmart.operators.unions import union_all
from roadmart.plans.trusted.cleaning import clean, is_accepted
from roadmart.sources.layers import Layer
from roadmart.streaming.dedup import deduplicate_stream
from roadmart.streaming.runner import run_stream

MONTHLY_TABLE = "monthly_kpis"
WEEKLY_TABLE = "weekly_quality"

# A record is slow if it is sent more than this many days after its accident.
SLOW_THRESHOLD_DAYS = 30


def monthly_kpis(feed: DataFrame, folder: str, every: str | None = None) -> Layer:
    """Maintain record, accident and lethality metrics per state and accident month. Revisions never retract counts."""
    group_cols = ["uf", "year_month"]
    # Map each metric to the key whose distinct values it counts.
    metric_keys = {
        "records": F.col("record_id"),
        "accidents": F.col("id"),
        "fatal_accidents": F.when(is_fatal(), F.col("id")),
    }
    unpivoted_df = (
        clean(
            feed,
            keep=["record_id"],
            columns=["id", "data_inversa", "uf", "estado_fisico"],
        )
        .filter(is_accepted() & F.col("uf").isin(*STATE_CODES))
        .withColumns(
            {"year_month": dates.format_year_month("data_inversa"), **metric_keys}
        )
        .unpivot(group_cols, list(metric_keys), "figure", "key")
        .filter(F.col("key").isNotNull())
    )
    monthly_df = (
        deduplicate_stream(unpivoted_df, unpivoted_df.columns)
        .groupBy(group_cols)
        .agg(*(F.count_if(F.col("figure") == name).alias(name) for name in metric_keys))
        .withColumn("lethality_pct", lethality_pct())
    )
    return _materialize_aggregate(monthly_df, MONTHLY_TABLE, folder, every)


def weekly_quality(feed: DataFrame, folder: str, every: str | None = None) -> Layer:
    """Maintain counts of deliveries and of unparseable, incomplete, late or future-dated records per week sent."""
    sent_date = F.to_date("sent_at")
    delay = F.col("delay")
    deliveries_df = feed.withColumns(
        {
            "week_start": dates.week_start(sent_date),
            "delay": F.datediff(sent_date, parsing.parse_date("data_inversa")),
        }
    )
    # Map each metric to the condition a record must meet to be counted.
    metric_conditions = {
        "records": F.lit(True),
        "unreadable": F.col("id").isNull() | delay.isNull(),
        "bad_states": F.col("uf").isNull()
        | ~parsing.clean_code("uf").isin(*STATE_CODES),
        "missing_ages": parsing.is_missing("idade"),
        "slow_records": delay > SLOW_THRESHOLD_DAYS,
        "future_records": delay < 0,
    }
    flagged_df = deliveries_df.withColumns(metric_conditions).select(
        "record_id", "week_start", *metric_conditions
    )
    combined_df = union_all(
        deliveries_df.select("week_start", F.lit(True).alias("deliveries")),
        flagged_df.dropDuplicates(["record_id"]),
    )
    weekly_df = combined_df.groupBy("week_start").agg(
        *(F.count_if(name).alias(name) for name in ("deliveries", *metric_conditions))
    )
    return _materialize_aggregate(weekly_df, WEEKLY_TABLE, folder, every)


def _materialize_aggregate(
    aggregated_df: DataFrame, table: str, folder: str, every: str | None
) -> Layer:
    return run_stream(
        aggregated_df,
        folder,
        lambda batch_df, layer: layer.replace(table, batch_df),
        "complete",
        every,
    )
