"""Completeness checks: missing raw values (null, '' or 'NA') by column, location and year."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadmart.functions.labels import format_percent
from roadmart.functions.parsing import is_missing, parse_date
from roadmart.functions.ratios import percent
from roadmart.layouts import KEY_COLUMNS
from roadmart.operators.joins import with_total
from roadmart.operators.profiling import aggregate_findings
from roadmart.plans.audit.structure import raw_value_counts


def profile_missing_values(raw_df: DataFrame) -> DataFrame:
    """Return each column's `missing` count and percentage, ranked by descending count in `place`."""
    row_count = F.count("*")
    findings = [
        {
            "column_name": name,
            "missing": F.count_if(is_missing(name)),
            "row_count": row_count,
        }
        for name in raw_df.columns
    ]
    return _rank_by_missing_count(aggregate_findings(raw_df, findings))


def profile_missing_from_type_counts(type_counts_df: DataFrame) -> DataFrame:
    """Build the missing-value profile from `count_value_types` output, avoiding another scan of the raw data."""
    return _rank_by_missing_count(
        type_counts_df.withColumn("row_count", F.col("missing") + F.col("present"))
    )


def worst_column(
    profile_df: DataFrame, excluded_columns: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Return the profile row of the business column with the most missing values, or no rows if all are complete."""
    incomplete_df = profile_df.filter(
        (F.col("missing") > 0) & ~F.col("column_name").isin(*excluded_columns)
    )
    return (
        incomplete_df.orderBy("place")
        .limit(1)
        .drop("place")
        .withColumn("label", format_percent("missing_pct"))
    )


def get_most_incomplete_column_name(profile_df: DataFrame) -> str | None:
    """Return the name of the most incomplete column, if any, so that later scans can prune the other columns."""
    row = worst_column(profile_df).first()
    return row.column_name if row else None


def count_missing_values(
    raw_df: DataFrame, column: str | None, group_columns: Sequence[str]
) -> DataFrame:
    """Return `raw_value_counts` for `group_columns`, with a count of the rows where `column` is `missing`."""
    return raw_value_counts(
        raw_df, group_columns, missing=is_missing(column) if column else F.lit(False)
    )


def missing_by_year(counts_df: DataFrame, column: str | None) -> DataFrame:
    """Aggregate `count_missing_values` output by accident year.

    Unparseable dates are grouped under a null year. Returns no rows if `column` is None.
    """
    return _aggregate_missing_counts(
        counts_df, column, "data_inversa", F.year(parse_date("value")).alias("ano")
    )


def count_missing_by_group(
    counts_df: DataFrame, column: str | None, group_column: str = "uf"
) -> DataFrame:
    """Aggregate `count_missing_values` output by raw `group_column` value. Returns no rows if `column` is None."""
    return _aggregate_missing_counts(
        counts_df, column, group_column, F.col("value").alias(group_column)
    )


def missing_patterns(raw_df: DataFrame) -> DataFrame:
    """Count rows per combination of missing columns, to distinguish systematic omissions from sporadic ones."""
    names_if_missing = [
        F.when(is_missing(name), name) for name in sorted(raw_df.columns)
    ]
    patterns_df = raw_df.groupBy(
        F.concat_ws(",", *names_if_missing).alias("missing_columns")
    ).agg(F.count("*").alias("row_count"))
    return with_total(patterns_df, "row_count", "all_rows").select(
        "missing_columns",
        F.size(F.array_remove(F.split("missing_columns", ","), "")).alias(
            "column_count"
        ),
        "row_count",
        (F.col("row_count") / F.col("all_rows")).alias("share"),
    )


def _rank_by_missing_count(counts_df: DataFrame) -> DataFrame:
    """Build a ranked profile from the `missing` count and `row_count` of each `column_name`."""
    rank = F.row_number().over(Window.orderBy(F.desc("missing"), "column_name"))
    missing_pct = percent("missing", "row_count")
    return counts_df.select(
        rank.alias("place"), "column_name", "missing", missing_pct.alias("missing_pct")
    )


def _aggregate_missing_counts(
    counts_df: DataFrame, column: str | None, group_column: str, group_key: Column
) -> DataFrame:
    return (
        counts_df.filter(
            (F.col("column_name") == group_column) & F.lit(column is not None)
        )
        .groupBy(F.lit(column).cast("string").alias("column_name"), group_key)
        .agg(F.sum("row_count").alias("row_count"), F.sum("missing").alias("missing"))
        .withColumn("missing_pct", percent("missing", "row_count"))
    )
