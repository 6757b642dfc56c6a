"""Frequent itemset mining over accident conditions, with the fatality lift of each itemset.

Itemsets are extended one condition at a time, and infrequent ones are pruned. Accidents with the same frequent
conditions share one weighted basket, so after the first step the cost scales with distinct baskets, not accidents.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.functions import parsing
from roadmart.operators.joins import size_aware_join
from roadmart.operators.unions import union_all
from roadmart.plans.raw_accidents import extract_accident_facts
from roadmart.sources.scratch import materialize

FACTORS = (
    "causa_acidente",
    "tipo_acidente",
    "condicao_metereologica",
    "fase_dia",
    "tipo_pista",
)


def find_frequent_itemsets(
    raw: DataFrame,
    factors: Sequence[str] = FACTORS,
    min_accidents: int = 10,
    support_divisor: int = 1_000,
) -> DataFrame:
    """Find 'column=value' itemsets with at least `min_accidents` accidents and support >= 1 / `support_divisor`.

    `lift` is the itemset's fatal accident rate divided by the overall rate; null if there are no fatal accidents.
    """
    exposures = materialize(_extract_accident_conditions(raw, factors))
    outcomes = exposures.filter(F.col("condition").isNull())
    n_total, n_fatal = outcomes.agg(F.count("*"), F.count_if("fatal")).first()
    is_frequent = (F.col("accidents") >= min_accidents) & (
        F.col("accidents") * support_divisor >= n_total
    )

    # Every accident has a null-condition row, which supplies the accident-level `fatal` flag to its basket.
    items = (
        exposures.groupBy("condition")
        .agg(F.count("*").alias("accidents"))
        .filter(is_frequent)
        .select("condition")
    )
    filtered = size_aware_join(
        exposures, materialize(items), ["condition"], "left_semi"
    ).unionByName(outcomes)
    per_accident = filtered.groupBy("id").agg(
        F.sort_array(F.collect_list("condition")).alias("rest"),
        F.bool_or("fatal").alias("fatal"),
    )
    baskets = per_accident.groupBy("rest").agg(
        F.count("*").alias("accidents"), F.count_if("fatal").alias("fatal")
    )

    frontier = baskets.withColumn("chosen", F.array().cast("array<string>"))
    levels = []
    while not levels or not levels[-1].isEmpty():
        candidates = _extend_itemsets(materialize(frontier))
        counts = candidates.groupBy("chosen").agg(
            F.sum("accidents").alias("accidents"), F.sum("fatal").alias("fatal")
        )
        levels.append(materialize(counts.filter(is_frequent)))
        frontier = size_aware_join(
            candidates, levels[-1].select("chosen"), ["chosen"], "left_semi"
        )
    return union_all(*levels).select(
        F.array_join("chosen", " & ").alias("conditions"),
        F.size("chosen").alias("condition_count"),
        "accidents",
        F.col("fatal").alias("fatal_accidents"),
        F.try_divide(
            F.col("fatal") / F.col("accidents"),
            F.try_divide(F.lit(n_fatal), F.lit(n_total)),
        ).alias("lift"),
    )


def _extract_accident_conditions(raw: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Return each accident's distinct conditions, plus a null-condition row with the accident-level `fatal` flag."""
    facts = extract_accident_facts(
        raw,
        data_inversa=parsing.parse_date,
        **dict.fromkeys(factors, parsing.clean_code),
    )
    conditions = [
        F.when(~F.col(name).isin("", "na"), F.concat(F.lit(f"{name}="), name))
        for name in factors
    ]
    accepted = facts.filter(F.col("data_inversa").isNotNull())
    exploded = accepted.withColumn(
        "condition", F.explode(F.array(*conditions, F.lit(None)))
    )
    return exploded.groupBy("id", "condition").agg(F.bool_or("fatal").alias("fatal"))


def _extend_itemsets(baskets: DataFrame) -> DataFrame:
    """Generate one candidate per item in the sorted `rest`: append it to `chosen` and keep only the items after it."""
    exploded = baskets.select("*", F.posexplode("rest").alias("place", "condition"))
    remaining = F.slice("rest", F.col("place") + 2, F.size("rest"))
    itemset = F.concat("chosen", F.array("condition"))
    return exploded.select(
        itemset.alias("chosen"), remaining.alias("rest"), "accidents", "fatal"
    )
