"""Accident-level consistency checks that compare an accident's rows with each other and with its reported totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.domain import DEATHS_LABEL, NO_VICTIMS_LABEL
from roadmart.functions import parsing
from roadmart.functions.columns import split_codegen, sum_if
from roadmart.functions.predicates import is_known_id
from roadmart.layouts import COUNTERS, TOTALS
from roadmart.operators.joins import salted_join
from roadmart.sources.drift import with_raw_columns
from roadmart.sources.scratch import materialize

# Accident-level attributes, other than the coordinates, that should be identical on all rows of an accident.
_ACCIDENT_ATTRIBUTES = (
    "data_inversa",
    "uf",
    "br",
    "classificacao_acidente",
    "condicao_meteorologica",
    "fase_dia",
)


def find_inconsistent_accidents(raw: DataFrame) -> DataFrame:
    """Return accidents whose reported totals or classification conflict with their deduplicated, identified people.

    The row-level rules compare one person's counters with accident-level totals, and so produce many false positives.
    """
    accidents = (
        _aggregate_by_person(raw)
        .groupBy("id")
        .agg(
            F.max("pessoas").alias("stated_people"),
            _sum_person_counters(*COUNTERS).alias("counted_people"),
            F.max("feridos").alias("stated_injured"),
            _sum_person_counters("feridos_leves", "feridos_graves").alias(
                "counted_injured"
            ),
            _sum_person_counters("mortos").alias("counted_deaths"),
            F.bool_or("claims_deaths").alias("claims_deaths"),
            F.bool_or("claims_no_victims").alias("claims_no_victims"),
        )
    )
    deaths = F.col("counted_deaths")
    injured = F.col("counted_injured")
    totals_differ = (F.col("stated_people") != F.col("counted_people")) | (
        F.col("stated_injured") != injured
    )
    severity_overstated = F.col("claims_deaths") & (deaths == 0)
    severity_understated = F.col("claims_no_victims") & ((deaths > 0) | (injured > 0))
    return (
        accidents.withColumns(
            {
                "totals_differ": totals_differ,
                "label_differs": severity_overstated | severity_understated,
            }
        )
        .filter(F.col("totals_differ") | F.col("label_differs"))
        .drop("claims_deaths", "claims_no_victims")
    )


def find_attribute_conflicts(trusted: DataFrame) -> DataFrame:
    """Return conflict counts for each accident and accident-level attribute on which its trusted rows disagree.

    `odd_rows` counts rows that differ from the mode. Such an accident is double-counted when grouped by that attribute.
    """
    grouped = trusted.groupBy("id", *_ACCIDENT_ATTRIBUTES, "latitude", "longitude")
    variants = materialize(grouped.agg(F.count("*").alias("votes")))
    # Nearly all accidents have a single variant, so only the others are checked per attribute.
    conflicting_accidents = (
        variants.groupBy("id")
        .agg(F.count("*").alias("variants"), F.sum("votes").alias("row_count"))
        .filter(F.col("variants") > 1)
    )
    position = F.format_string("%s %s", "latitude", "longitude").alias("position")
    value_cols = [
        *(F.col(name).cast("string").alias(name) for name in _ACCIDENT_ATTRIBUTES),
        position,
    ]
    return (
        salted_join(variants, conflicting_accidents, ["id"])
        .unpivot(["id", "row_count", "votes"], value_cols, "attribute_name", "value")
        .groupBy("id", "row_count", "attribute_name", "value")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("id", "row_count", "attribute_name")
        .agg(
            F.count("*").alias("distinct_values"),
            (F.col("row_count") - F.max("votes")).alias("odd_rows"),
        )
        .filter(F.col("distinct_values") > 1)
        .select("id", "attribute_name", "distinct_values", "row_count", "odd_rows")
    )


def _aggregate_by_person(raw: DataFrame) -> DataFrame:
    """Return the maximum of each count and classification flag per parseable accident id and cleaned `pesid`."""
    counts = {name: parsing.parse_count(name) for name in (*COUNTERS, *TOTALS)}
    label = F.coalesce(F.lower("classificacao_acidente"), F.lit(""))
    label_flags = {
        "claims_deaths": label.rlike(DEATHS_LABEL),
        "claims_no_victims": label.rlike(NO_VICTIMS_LABEL),
    }
    keys = {"id": parsing.parse_id("id"), "pesid": parsing.clean_identifier("pesid")}
    return (
        with_raw_columns(raw)
        .withColumns(keys | split_codegen(counts) | label_flags)
        .filter(F.col("id").isNotNull())
        .groupBy(*keys)
        .agg(*(F.max(name).alias(name) for name in counts | label_flags))
    )


def _sum_person_counters(*counter_cols: str) -> Column:
    """Build an aggregate that sums the given counter columns over people with a known `pesid`."""
    return sum_if(is_known_id("pesid"), sum(map(F.col, counter_cols)))
