"""Accident peaks by hour of the week and holiday period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.functions import dates, parsing
from roadmart.functions.columns import sum_or_zero
from roadmart.functions.ratios import lethality_pct
from roadmart.operators.counting import (
    count_accidents,
    preaggregate_accidents,
    count_preaggregated_accidents,
)
from roadmart.operators.joins import lookup_join
from roadmart.operators.unions import union_all
from roadmart.plans.raw_accidents import extract_accident_facts
from roadmart.sources.scratch import materialize

_DATE_COLUMN = "data_inversa"
_HOUR_OF_WEEK_KEY = ["dia_da_semana", "hora"]

# A period is either a holiday (`holiday_id`) or a year's non-holiday days (`year`); the other column is null.
_PERIOD_KEY = ["holiday_id", "year"]


def build_hour_weekday_profile(raw: DataFrame) -> DataFrame:
    """Compute accident counts and fatal accident rates for all 168 hours of the week (local time, Sunday = 0)."""
    facts = extract_accident_facts(
        raw, data_inversa=parsing.parse_date, horario=parsing.parse_hour
    )
    keyed_facts = facts.withColumns(
        {"dia_da_semana": dates.weekday(_DATE_COLUMN), "hora": F.col("horario")}
    )
    counts = count_accidents(keyed_facts, _HOUR_OF_WEEK_KEY).drop("involved")
    profile = (
        _generate_week_hours(raw.sparkSession)
        .join(counts, _HOUR_OF_WEEK_KEY, "left")
        .fillna(0)
    )
    return profile.withColumn("lethality_pct", lethality_pct())


def compute_holiday_effect(persons: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compute accidents per day for each holiday period and the `uplift` over non-holiday days in its start year.

    Periods may overlap. They are exploded into days, which turns the range join into an equi-join.
    """
    holidays = holidays.withColumn("year", F.year("first_date"))
    period_metrics = materialize(
        _compute_period_metrics(persons, materialize(_explode_period_days(holidays)))
    )
    baseline = period_metrics.select("year", F.col("per_day").alias("ordinary_per_day"))
    return (
        holidays.select(_PERIOD_KEY)
        .join(period_metrics.drop("year"), "holiday_id", "left")
        .join(baseline, "year", "left")
        .fillna(0, ["day_count", "accidents", "fatal_accidents"])
        .withColumn("uplift", F.try_divide("per_day", "ordinary_per_day"))
        .drop("year")
    )


def _generate_week_hours(spark: SparkSession) -> DataFrame:
    hour_of_week = F.col("id")
    return spark.range(7 * 24, numPartitions=1).select(
        F.floor(hour_of_week / 24).cast("int").alias("dia_da_semana"),
        (hour_of_week % 24).cast("int").alias("hora"),
    )


def _explode_period_days(holidays: DataFrame) -> DataFrame:
    """Return one row per period and day."""
    holiday_days = holidays.select(
        dates.explode_date_range("first_date", "last_date").alias(_DATE_COLUMN),
        "holiday_id",
    )
    year_dates = dates.explode_date_range(
        dates.year_start("year"), dates.year_end("year")
    )
    calendar_days = (
        holidays.select("year")
        .distinct()
        .select(year_dates.alias(_DATE_COLUMN), "year")
    )
    return union_all(
        holiday_days, calendar_days.join(holiday_days, _DATE_COLUMN, "left_anti")
    )


def _compute_period_metrics(persons: DataFrame, days: DataFrame) -> DataFrame:
    """Compute `day_count`, distinct accident counts and accidents `per_day` for each period with at least one day."""
    counts = count_preaggregated_accidents(
        lookup_join(
            preaggregate_accidents(persons, [_DATE_COLUMN]), days, [_DATE_COLUMN]
        ),
        _PERIOD_KEY,
    )
    return (
        union_all(days, counts)
        .groupBy(_PERIOD_KEY)
        .agg(
            F.count(_DATE_COLUMN).cast("int").alias("day_count"),
            sum_or_zero("accidents").alias("accidents"),
            sum_or_zero("fatal_accidents").alias("fatal_accidents"),
        )
        .withColumn("per_day", F.col("accidents") / F.col("day_count"))
    )
