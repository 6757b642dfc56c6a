"""Tests for time series analyses, using synthetic accidents and series with known results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from roadmart.plans.trends import monthly, peaks
from tests.made_up import make_df, make_persons_df, raw_row, trusted_row
from tests.support import assert_same_rows


def holiday_row(holiday_id: int, first_date: date, last_date: date) -> dict:
    return {
        "holiday_id": holiday_id,
        "holiday_name": "Festa",
        "first_date": first_date,
        "last_date": last_date,
    }


def test_year_over_year_compares_same_month_of_prior_year(spark):
    days = [date(2021, 2, 1), date(2021, 2, 28), date(2022, 1, 5), date(2022, 2, 9)]
    persons_df = make_persons_df(
        spark, [trusted_row(id=n, data_inversa=day) for n, day in enumerate(days)] * 2
    )
    yoy_df = monthly.year_over_year(
        monthly.count_monthly_accidents(persons_df, 2021, 2022)
    )
    assert yoy_df.count() == 24
    first_quarter_df = yoy_df.filter("ano = 2022 AND mes <= 3").drop("uf", "ano")
    assert_same_rows(
        first_quarter_df, [(1, 1, 0, None, 1), (2, 1, 2, -0.5, 2), (3, 0, 0, None, 2)]
    )


def test_purely_seasonal_series_has_flat_trend_and_no_residual(spark):
    monthly_counts = [
        ("ma", year, month, 210 if month == 12 else 90)
        for year in (2021, 2022, 2023)
        for month in range(1, 13)
    ]
    series_df = spark.createDataFrame(
        monthly_counts, "uf string, ano int, mes int, accidents bigint"
    )
    rows_with_trend = (
        monthly.decompose(series_df).filter(F.col("trend").isNotNull()).collect()
    )
    assert len(rows_with_trend) == 24
    for row in rows_with_trend:
        assert (row.trend, row.seasonal, row.remainder) == pytest.approx(
            (100, row.accidents / 100, 1)
        )


def test_overlapping_holidays_each_count_accident_and_reversed_date_range_is_empty(
    spark,
):
    periods = [
        holiday_row(1, date(2023, 3, 3), date(2023, 3, 4)),
        holiday_row(2, date(2023, 3, 4), date(2023, 3, 7)),
        holiday_row(3, date(2023, 6, 2), date(2023, 6, 1)),
    ]
    persons_df = make_persons_df(
        spark,
        [
            trusted_row(estado_fisico="morto"),
            trusted_row(id=2, data_inversa=date(2023, 6, 1)),
        ],
    )
    effects_df = peaks.compute_holiday_effect(
        persons_df, make_df(spark, "holiday_periods", periods)
    )
    baseline_rate = 1 / 360
    assert_same_rows(
        effects_df,
        [
            (1, 2, 1, 1, 0.5, baseline_rate, 180.0),
            (2, 4, 1, 1, 0.25, baseline_rate, 90.0),
            (3, 0, 0, 0, None, baseline_rate, None),
        ],
    )


def test_hour_weekday_profile_includes_all_hours_and_excludes_invalid_times(spark):
    rows = [
        raw_row(),
        raw_row(id="1.0", horario="8:59:59"),
        raw_row(id="2", horario="24:00:00"),
    ]
    profile_rows = peaks.build_hour_weekday_profile(
        make_df(spark, "raw_persons", rows)
    ).collect()
    assert len(profile_rows) == 168
    assert_same_rows(
        [row for row in profile_rows if row.accidents], [(6, 8, 1, 0, 0.0)]
    )
