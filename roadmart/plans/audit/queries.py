"""Data quality audit queries over the input tables in a data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.domain import AUDIT_DAY
from roadmart.layouts import KEY_COLUMNS
from roadmart.plans.audit import (
    accidents,
    accuracy,
    completeness,
    consistency,
    drift,
    estimates,
    report,
    structure,
    timeliness,
)
from roadmart.plans.inputs import read_raw
from roadmart.plans.trusted.cleaning import clean, is_accepted
from roadmart.sources.scratch import make_scratch_folder
from roadmart.sources.tables import read_table


def quality_audit_report(
    spark: SparkSession, data_dir: str, audit_day: date = AUDIT_DAY
) -> DataFrame:
    """Audit the raw rows for completeness, consistency, accuracy and timeliness.

    Writes each finding to a table and returns one row of summary metrics for comparing snapshots.
    """
    audit_layer = report.audit(
        read_raw(spark, data_dir), make_scratch_folder(spark, "audit"), audit_day
    )
    return audit_layer.read(report.HEADLINE_TABLE)


def infer_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each raw column and count the values that do not match it.

    A column is bigint, double or date if at least 99% of its non-missing values parse as that type, otherwise string.
    """
    return structure.infer_column_types(
        structure.count_value_types(read_raw(spark, data_dir))
    )


def typed_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw column to its inferred type, for exploring an extract.

    Missing and unparseable values become null. The types match `infer_raw_schema`, so the schema depends on the data.
    """
    return structure.cast_to_inferred_types(read_raw(spark, data_dir))


def key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct accidents and distinct vehicles, showing that the grain is not one row per accident."""
    return structure.compute_key_cardinality(
        _read_value_counts(spark, data_dir, ["id", "id_veiculo"])
    )


def key_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the number of rows per accident, vehicle and person id.

    Returns one row per key column. `avg_rows` indicates the grain, and a large `max_rows` suggests a placeholder id.
    """
    raw_df = read_raw(spark, data_dir)
    return structure.compute_rows_per_key(
        structure.raw_value_counts(raw_df, KEY_COLUMNS), raw_df.columns
    )


def placeholder_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find person and vehicle ids that occur in multiple accidents and are therefore not unique identifiers.

    Returns one row per key column and trimmed value, with its `share` of the rows that have a parseable accident id.
    """
    return structure.find_shared_ids(read_raw(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all raw columns by their number of missing values (null, '' or exactly 'NA')."""
    return completeness.profile_missing_values(read_raw(spark, data_dir))


def worst_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-key column with the most missing values, or no rows if all are complete."""
    return completeness.worst_column(missing_profile(spark, data_dir))


def missing_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the most incomplete column by year, to show the trend.

    Returns one row per accident year. Unparseable dates are grouped under a null year.
    """
    return completeness.missing_by_year(
        *_count_missing_in_worst_column(spark, data_dir, "data_inversa")
    )


def missing_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the most incomplete column by state.

    Returns one row per raw state value, without normalization.
    """
    return completeness.count_missing_by_group(
        *_count_missing_in_worst_column(spark, data_dir, "uf")
    )


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw columns that are missing together, to distinguish systematic omissions from sporadic ones.

    Returns one row per observed set of missing columns. Complete rows are grouped under the empty set.
    """
    return completeness.missing_patterns(read_raw(spark, data_dir))


def consistency_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that violate each of the seven consistency rules.

    See the `consistency` module for the rules. A row can violate more than one.
    """
    return consistency.count_rule_violations(read_raw(spark, data_dir)).filter(
        F.col("rule_no") != consistency.ANY_RULE
    )


def audit_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row as parsed for the consistency rules, to trace violation counts to source records.

    `broken_rules` is a comma-separated list of violated rule numbers.
    """
    return consistency.flag_rule_violations(read_raw(spark, data_dir))


def accident_level_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accidents whose reported totals or classification conflict with their deduplicated person records.

    Returns one row per accident, with the reported and computed counts and the `totals_differ` and `label_differs` flags.
    """
    return accidents.find_inconsistent_accidents(read_raw(spark, data_dir))


def accident_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accidents whose trusted rows conflict on date, location or conditions, causing double counting in the mart.

    Returns one row per accident and conflicting attribute. `odd_rows` counts rows that differ from the majority value.
    """
    return accidents.find_attribute_conflicts(
        read_table(spark, data_dir, "trusted_persons")
    )


def invalid_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw values that are not valid state codes with their row counts, ignoring case and surrounding spaces."""
    return accuracy.find_domain_violations(_read_value_counts(spark, data_dir, ["uf"]))


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct cause, weather, daylight and classification values before and after cleaning."""
    return accuracy.category_cardinality(
        _read_value_counts(spark, data_dir, accuracy.KEY_CATEGORIES)
    )


def accident_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per raw accident id with its people, vehicle and victim counts and severity ratios.

    Ids are not cleaned and rows are not deduplicated, so the result reflects the data as delivered. A ratio is null
    unless its denominator is positive.
    """
    return accuracy.accident_rollup(read_raw(spark, data_dir))


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier thresholds and outlier counts for accident sizes and severity ratios.

    Returns one row per `accident_rollup` metric. The `fence` is Q3 + 3 * IQR, using exact quartiles.
    """
    return accuracy.compute_accident_distribution(
        read_raw(spark, data_dir)
    ).outlier_counts(accuracy.EXTREME_IQR_MULTIPLIER)


def outlier_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the accidents that exceed the `outlier_fences` thresholds, for manual review.

    Returns one row per accident and outlying metric.
    """
    return accuracy.find_outlier_accidents(read_raw(spark, data_dir))


def box_plot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for accident sizes and severity ratios.

    Returns one row per metric with its exact quartiles, whiskers of up to 1.5 * IQR, and the number of outliers
    (`fliers`) beyond them.
    """
    return accuracy.compute_accident_distribution(read_raw(spark, data_dir)).box_plots(
        accuracy.WHISKER_IQR_MULTIPLIER
    )


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rows with an unparseable date and the date range of the remaining rows."""
    return timeliness.date_coverage(_read_date_counts(spark, data_dir))


def future_dates(
    spark: SparkSession, data_dir: str, audit_day: date = AUDIT_DAY
) -> DataFrame:
    """Find raw dates after `audit_day`, which indicate data entry errors.

    Returns one row per raw date string. The audit day is a parameter, so the result does not depend on the system clock.
    """
    return timeliness.future_dates(_read_date_counts(spark, data_dir), audit_day)


def date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with no rows between the first and last date, which suggest missing loads."""
    return timeliness.date_gaps(_read_date_counts(spark, data_dir))


def monthly_raw_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per month, to show the trend and any low-volume months."""
    return timeliness.count_rows_by_month(_read_date_counts(spark, data_dir))


def load_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between a new load and the trusted table, to catch shifts that pass validation.

    Returns one row per cleaned non-key column. `distance` ranges from 0 (identical distributions) to 1.
    """
    accepted_df = clean(read_raw(spark, data_dir)).filter(is_accepted())
    return drift.compute_value_drift(
        read_table(spark, data_dir, "trusted_persons"), accepted_df
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each raw column in a single scan, without shuffling values.

    `non_null` is exact; `distinct_estimate` has a standard error below 1%.
    """
    return estimates.estimate_distinct_counts(read_raw(spark, data_dir))


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail percentiles of accident sizes, ages, kilometres and coordinates to screen for outliers.

    Returns five rows per metric. Each `estimate` is an observed value with a relative rank error of at most 0.05%.
    """
    return estimates.estimate_quantiles(read_raw(spark, data_dir))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder ids and other values that make up at least 1% of a raw key column.

    A sketch selects the candidates and a second scan counts them, so `rows_estimate` is exact despite its name.
    """
    return estimates.find_frequent_values(read_raw(spark, data_dir))


def _read_value_counts(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return structure.raw_value_counts(read_raw(spark, data_dir), columns)


def _count_missing_in_worst_column(
    spark: SparkSession, data_dir: str, group: str
) -> tuple[DataFrame, str | None]:
    raw_df = read_raw(spark, data_dir)
    most_incomplete_column = completeness.get_most_incomplete_column_name(
        completeness.profile_missing_values(raw_df)
    )
    return (
        completeness.count_missing_values(raw_df, most_incomplete_column, [group]),
        most_incomplete_column,
    )


def _read_date_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeliness.count_date_values(read_raw(spark, data_dir))
