"""Timeliness checks: date coverage, date gaps and future dates.

All checks use the output of `count_date_values`, a small aggregate built from a single scan of the date column.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.functions import dates
from roadmart.functions.columns import sum_if
from roadmart.functions.labels import format_date
from roadmart.functions.parsing import parse_date
from roadmart.operators.joins import with_total
from roadmart.operators.profiling import parse_distinct
from roadmart.sources.drift import with_raw_columns


def count_date_values(raw_df: DataFrame, column: str = "data_inversa") -> DataFrame:
    """Return each distinct `raw_value` of the date column with its `parsed_date` (null if invalid) and `row_count`."""
    date_counts_df = parse_distinct(
        with_raw_columns(raw_df), [column], {"parsed_date": parse_date(column)}
    )
    return date_counts_df.select(
        F.col(column).alias("raw_value"), "parsed_date", "row_count"
    )


def extract_date_counts(
    counts_df: DataFrame, column: str = "data_inversa"
) -> DataFrame:
    """Derive the `count_date_values` result from materialized `raw_value_counts`, avoiding another scan."""
    date_counts_df = counts_df.filter(F.col("column_name") == column)
    return date_counts_df.select(
        F.col("value").alias("raw_value"),
        parse_date("value").alias("parsed_date"),
        "row_count",
    )


def date_coverage(date_counts_df: DataFrame) -> DataFrame:
    """Return one row with the `invalid_dates` row count and the first and last valid dates, plus formatted labels."""
    return date_counts_df.agg(
        sum_if(F.col("parsed_date").isNull(), "row_count").alias("invalid_dates"),
        F.min("parsed_date").alias("first_date"),
        F.max("parsed_date").alias("last_date"),
        format_date(F.min("parsed_date")).alias("first_label"),
        format_date(F.max("parsed_date")).alias("last_label"),
    )


def future_dates(date_counts_df: DataFrame, audit_day: date) -> DataFrame:
    """Return the raw date values after `audit_day`, with their combined row count in `total_rows`."""
    return with_total(
        date_counts_df.filter(F.col("parsed_date") > audit_day),
        "row_count",
        "total_rows",
    )


def date_gaps(date_counts_df: DataFrame) -> DataFrame:
    """Return a `missing_date` row for each day with no records between the first and last date."""
    date_spine_df = date_coverage(date_counts_df).select(
        dates.explode_date_range("first_date", "last_date").alias("missing_date")
    )
    observed_df = date_counts_df.select(F.col("parsed_date").alias("missing_date"))
    return date_spine_df.join(observed_df, "missing_date", "left_anti")


def count_rows_by_month(date_counts_df: DataFrame) -> DataFrame:
    """Count rows per month, omitting months with no data."""
    valid_df = date_counts_df.filter(F.col("parsed_date").isNotNull())
    month = dates.format_year_month("parsed_date").alias("year_month")
    return valid_df.groupBy(month).agg(F.sum("row_count").alias("row_count"))
