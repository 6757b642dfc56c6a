"""Run the full audit, writing each finding to a table along with a one-row summary."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.functions.columns import sum_or_zero
from roadmart.layouts import KEY_COLUMNS
from roadmart.operators.unions import combine_single_rows
from roadmart.plans.audit import (
    accuracy,
    completeness,
    consistency,
    structure,
    timeliness,
)
from roadmart.session import run_concurrently
from roadmart.sources.layers import Layer, Tables
from roadmart.sources.scratch import materialize
from roadmart.sources.snapshots import read_snapshot

HEADLINE_TABLE = "headline"

_COUNTED_COLUMNS = (*KEY_COLUMNS, "data_inversa", "uf", *accuracy.KEY_CATEGORIES)


def audit_snapshot(
    spark: SparkSession, snapshot_path: str, output_dir: str, audit_day: date
) -> Layer:
    """Audit a CSV snapshot, materializing it once as Parquet so that each scan benefits from column pruning."""
    return audit(
        materialize(read_snapshot(spark, snapshot_path)), output_dir, audit_day
    )


def audit(raw_df: DataFrame, output_dir: str, audit_day: date) -> Layer:
    """Audit raw rows and publish all findings together, with a one-row summary in the 'headline' table.

    The data is scanned four times: for type counts on all columns, value counts on selected columns, consistency
    rules and accident sizes.
    """
    layer = Layer(raw_df.sparkSession, output_dir)
    value_tables, rule_tables, _ = run_concurrently(
        raw_df.sparkSession,
        lambda: layer.replace_all(_build_value_findings(raw_df, audit_day)),
        lambda: layer.replace_all(_build_rule_findings(raw_df)),
        lambda: layer.replace_all(_build_outlier_findings(raw_df)),
    )
    layer.replace(HEADLINE_TABLE, _build_summary(value_tables | rule_tables))
    layer.publish(audit_day=audit_day.isoformat())
    return layer


def _build_value_findings(raw_df: DataFrame, audit_day: date) -> Tables:
    type_counts_df = materialize(structure.count_value_types(raw_df))
    profile_df = completeness.profile_missing_from_type_counts(type_counts_df)
    most_incomplete_column = completeness.get_most_incomplete_column_name(profile_df)
    counts_df = materialize(
        completeness.count_missing_values(
            raw_df, most_incomplete_column, _COUNTED_COLUMNS
        )
    )
    date_counts_df = timeliness.extract_date_counts(counts_df)
    return {
        "column_types": lambda: structure.infer_column_types(type_counts_df),
        "key_cardinality": lambda: structure.compute_key_cardinality(counts_df),
        "key_repetition": lambda: structure.compute_rows_per_key(
            counts_df, raw_df.columns
        ),
        "missing_profile": profile_df,
        "missing_by_year": lambda: completeness.missing_by_year(
            counts_df, most_incomplete_column
        ),
        "missing_by_state": lambda: completeness.count_missing_by_group(
            counts_df, most_incomplete_column
        ),
        "invalid_states": lambda: accuracy.find_domain_violations(counts_df),
        "category_cardinality": lambda: accuracy.category_cardinality(counts_df),
        "date_coverage": lambda: timeliness.date_coverage(date_counts_df),
        "future_dates": lambda: timeliness.future_dates(date_counts_df, audit_day),
        "date_gaps": lambda: timeliness.date_gaps(date_counts_df),
        "monthly_raw_volume": lambda: timeliness.count_rows_by_month(date_counts_df),
    }


def _build_rule_findings(raw_df: DataFrame) -> Tables:
    violations_df = materialize(consistency.count_rule_violations(raw_df))
    is_summary = F.col("rule_no") == consistency.ANY_RULE
    return {
        "consistency_rules": violations_df.filter(~is_summary),
        "inconsistent_rows": violations_df.filter(is_summary).select(
            F.col("violations").alias("inconsistent_rows")
        ),
    }


def _build_outlier_findings(raw_df: DataFrame) -> Tables:
    distribution = accuracy.compute_accident_distribution(raw_df)
    return {
        "outlier_fences": lambda: distribution.outlier_counts(
            accuracy.EXTREME_IQR_MULTIPLIER
        ),
        "box_plot_summary": lambda: distribution.box_plots(
            accuracy.WHISKER_IQR_MULTIPLIER
        ),
    }


def _build_summary(tables: dict[str, DataFrame]) -> DataFrame:
    most_incomplete_df = completeness.worst_column(tables["missing_profile"])
    return combine_single_rows(
        tables["key_cardinality"],
        most_incomplete_df.agg(
            F.max("column_name").alias("worst_column"),
            sum_or_zero("missing").alias("worst_missing"),
        ),
        tables["inconsistent_rows"],
        tables["invalid_states"].agg(
            sum_or_zero("row_count").alias("invalid_state_rows")
        ),
        tables["date_coverage"].select("invalid_dates", "first_date", "last_date"),
        tables["future_dates"].agg(sum_or_zero("row_count").alias("future_rows")),
        tables["date_gaps"].agg(F.count("*").alias("gap_days")),
    )
