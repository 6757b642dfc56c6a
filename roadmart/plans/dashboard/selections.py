"""Compute KPIs for all saved selections in one batch.

Distinct accident counts are non-additive because an accident may have rows in multiple states or years. Exact KPIs
recompute the distinct count for each selection, while estimates merge persisted sketches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.functions.ratios import lethality_pct
from roadmart.operators.counting import (
    preaggregate_accidents,
    count_preaggregated_accidents,
)
from roadmart.operators.joins import lookup_join
from roadmart.sources.layers import publish_tables
from roadmart.sources.scratch import materialize

SKETCH_TABLE = "accident_sketches"

# A sketch retains about 2**14 hashes. Counts are exact up to that cardinality, with a 0.8% standard error above it.
_SKETCH_BITS = 14


def resolve_selections(selections: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Resolve saved selections to distinct years (`anos`) and states (`ufs`), dropping selections with no years.

    An empty `ufs` array means all states. Selected states take precedence over regions, as in `Scope`.
    """
    region_states = (
        selections.select("selection_id", F.explode("regioes").alias("regiao"))
        .join(state_regions, "regiao")
        .groupBy("selection_id")
        .agg(F.collect_set("uf").alias("region_ufs"))
    )
    years = F.array_distinct(F.array_compact("anos"))
    selected_states = F.array_compact("ufs")
    states = F.when(F.size(selected_states) > 0, selected_states).otherwise(
        F.coalesce("region_ufs", F.array())
    )
    return (
        selections.join(region_states, "selection_id", "left")
        .select("selection_id", years.alias("anos"), states.alias("ufs"))
        .filter(F.size("anos") > 0)
    )


def selection_kpis(persons: DataFrame, resolved_selections: DataFrame) -> DataFrame:
    """Compute exact KPIs for each resolved selection in a single scan, regardless of the number of selections."""
    selection_years = _explode_selection_years(resolved_selections)
    matched_accidents = _join_to_selections(
        preaggregate_accidents(persons, ["ano", "uf"]), selection_years
    )
    counts = count_preaggregated_accidents(matched_accidents, ["selection_id"])
    return _fill_missing_selections(counts, selection_years).withColumn(
        "lethality_pct", lethality_pct()
    )


def store_sketches(persons: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the `involved` count and theta sketches of all and fatal accidents, by year and state."""
    fatal_id = F.when(F.col("fatal"), F.col("id"))
    sketches = persons.groupBy("ano", "uf").agg(
        F.count("*").alias("involved"),
        F.theta_sketch_agg("id", _SKETCH_BITS).alias("accidents"),
        F.theta_sketch_agg(fatal_id, _SKETCH_BITS).alias("fatal_accidents"),
    )
    return publish_tables(
        persons.sparkSession, output_dir, {SKETCH_TABLE: sketches}
    ).read(SKETCH_TABLE)


def estimate_selection_accidents(
    sketches: DataFrame, resolved_selections: DataFrame
) -> DataFrame:
    """Estimate distinct accident counts for each resolved selection using only the persisted sketches.

    Theta sketch unions are order-independent, so identical scopes produce identical estimates.
    """
    selection_years = _explode_selection_years(resolved_selections)
    estimate_exprs = [
        F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_BITS)).alias(
            f"{name}_estimate"
        )
        for name in ("accidents", "fatal_accidents")
    ]
    matched_sketches = _join_to_selections(sketches, selection_years)
    metrics = matched_sketches.groupBy("selection_id").agg(
        F.sum("involved").alias("involved"), *estimate_exprs
    )
    return _fill_missing_selections(metrics, selection_years)


def _explode_selection_years(resolved_selections: DataFrame) -> DataFrame:
    """Explode to one row per selection and year, and materialize the result so that its size is known."""
    return materialize(
        resolved_selections.select(
            "selection_id", "ufs", F.explode("anos").alias("ano")
        )
    )


def _join_to_selections(df: DataFrame, selection_years: DataFrame) -> DataFrame:
    """Join each row to every selection that matches its `ano` and `uf`."""
    matches_state = (F.size("ufs") == 0) | F.array_contains("ufs", F.col("uf"))
    return lookup_join(df, selection_years, ["ano"]).filter(matches_state)


def _fill_missing_selections(
    metrics: DataFrame, selection_years: DataFrame
) -> DataFrame:
    return (
        selection_years.select("selection_id")
        .distinct()
        .join(metrics, "selection_id", "left")
        .fillna(0)
    )
