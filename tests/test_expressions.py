"""Tests for ratio, label, date, key and predicate expressions."""

import math
from datetime import date
from fractions import Fraction

from pyspark.sql import functions as F

from roadmart.functions import dates, labels
from roadmart.functions.columns import as_column, integer_divide
from roadmart.functions.keys import location_key
from roadmart.functions.predicates import in_bounding_box, is_fatal
from roadmart.functions.ratios import percent


def evaluate(spark, columns: str, values: str, expression) -> list:
    df = spark.sql(f"SELECT * FROM VALUES {values} AS made_up({columns})")
    return [value for (value,) in df.select(expression).collect()]


def test_percent_rounds_exact_ratio_half_up(spark):
    pairs = spark.range(20_001).selectExpr("id AS part", "20000 AS whole")
    for numerator, rounded in pairs.select("part", percent("part", "whole")).collect():
        assert rounded == math.floor(Fraction(numerator, 2) + Fraction(1, 2)) / 100


def test_percent_handles_large_counts_and_zero_denominator(spark):
    assert evaluate(
        spark, "a, b", f"({2**61}, {2**62}), (0, 0)", percent("a", "b")
    ) == [50.0, None]


def test_label_formatting(spark):
    assert evaluate(
        spark, "a", "('éPICO Caso'), ('')", labels.capitalize_first("a")
    ) == ["Épico caso", ""]
    assert evaluate(
        spark, "br", "('0'), ('40'), ('1010')", labels.format_highway()
    ) == ["BR-000", "BR-040", "BR-101"]
    assert evaluate(
        spark, "a", "(0), (987), (1234567)", labels.format_thousands("a")
    ) == ["0", "987", "1.234.567"]
    assert evaluate(
        spark, "a", "(0), (2), (3)", labels.code_to_label(F.col("a"), ["x", "y"], 1)
    ) == [None, "y", None]


def test_as_column_resolves_names_with_special_characters(spark):
    name = "d'água.`x` \\n"
    assert spark.range(1).toDF(name).select(as_column(name) + 1).first()[0] == 1


def test_integer_divide_is_exact_beyond_double_precision(spark):
    assert evaluate(
        spark, "a, b", f"({2**62 + 3}, 2), (1, 0)", integer_divide("a", "b")
    ) == [2**61 + 1, None]


def test_date_parts_and_formatting(spark):
    days = "(DATE '2021-01-03'), (DATE '0987-10-01')"
    assert evaluate(spark, "day", days, dates.weekday("day")) == [0, 1]
    assert evaluate(spark, "day", days, dates.week_start("day")) == [
        date(2020, 12, 28),
        date(987, 10, 1),
    ]
    assert evaluate(spark, "day", days, dates.format_year_month("day")) == [
        "2021-01",
        "0987-10",
    ]
    assert evaluate(
        spark, "day", days, dates.format_month_year(F.month("day"), F.year("day"))
    ) == ["01/2021", "10/0987"]


def test_explode_date_range_is_inclusive_and_skips_reversed_ranges(spark):
    date_ranges = "(DATE '2024-02-28', DATE '2024-03-01'), (DATE '2024-01-02', DATE '2024-01-01'), (NULL, NULL)"
    assert [
        day.day
        for day in evaluate(
            spark, "a, b", date_ranges, dates.explode_date_range("a", "b")
        )
    ] == [28, 29, 1]


def test_location_key_distinguishes_null_from_zero_and_normalizes_negative_zero(spark):
    locations = "('ma', NULL, 0d), ('ma', 0d, NULL), ('ma', 1e-12d, 0d), ('ma', 0d, 0d), ('ma', double('-0.0'), 0d)"
    *distinct_keys, negative_zero_key = evaluate(
        spark, "uf, latitude, longitude", locations, location_key()
    )
    assert len(set(distinct_keys)) == 4
    assert negative_zero_key == distinct_keys[-1]


def test_is_fatal_uses_case_insensitive_exact_match(spark):
    outcomes = "('ÓBITO'), ('Morto'), ('obito'), (' morto'), ('mortos'), (NULL)"
    assert evaluate(spark, "estado_fisico", outcomes, is_fatal()) == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]


def test_bounding_box_includes_edges_and_excludes_nan(spark):
    points = "(-34d, -74d), (6d, -34d), (6.1d, -50d), (double('nan'), -50d)"
    assert evaluate(spark, "latitude, longitude", points, in_bounding_box()) == [
        True,
        True,
        False,
        False,
    ]
