"""Trend queries over the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from roadmart.plans.inputs import read_persons
from roadmart.plans.trends import monthly, peaks
from roadmart.plans.trends.forecast import SPIKE_LIMIT, forecast
from roadmart.sources.scratch import materialize
from roadmart.sources.tables import read_table


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's monthly accident counts year over year, with a year-to-date total.

    Returns one row per state and month of the analysis period, including months with no accidents.
    """
    return monthly.year_over_year(_read_monthly_series(spark, data_dir))


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each state's monthly accident counts into trend, seasonality and remainder.

    The decomposition is multiplicative, so a `remainder` far from 1 indicates an outlier month.
    """
    return monthly.decompose(_read_monthly_series(spark, data_dir))


def monthly_accident_forecast(
    spark: SparkSession, data_dir: str, spike_limit: float = SPIKE_LIMIT
) -> DataFrame:
    """Forecast each state's final year from the preceding years, alongside the actual counts.

    Returns twelve rows per state. `prior_year` is the seasonal naive baseline for evaluating the model. Training
    values are capped at `spike_limit` times the state's median.
    """
    return forecast(
        materialize(_read_monthly_series(spark, data_dir)), spike_limit=spike_limit
    )


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents and fatal accidents by hour of the week to identify peaks for shift planning.

    Always returns 168 rows, in local time, with Sunday as day 0.
    """
    return peaks.build_hour_weekday_profile(read_table(spark, data_dir, "raw_persons"))


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accidents per day in each holiday period with non-holiday days, to plan holiday operations.

    Returns one row per period. `uplift` is relative to the non-holiday days in the period's start year.
    """
    return peaks.compute_holiday_effect(
        read_persons(spark, data_dir), read_table(spark, data_dir, "holiday_periods")
    )


def _read_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.count_monthly_accidents(read_persons(spark, data_dir))
