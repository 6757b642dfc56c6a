"""Summary aggregates over a mart's person rows, used to identify and reconcile loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.functions.ratios import fatal_pct
from roadmart.operators.counting import count_accidents


def compute_state_totals(persons: DataFrame) -> DataFrame:
    """Count accidents and people involved per state. An accident with rows in two states is counted in both."""
    return count_accidents(persons, ["uf"]).select(
        "uf",
        F.col("accidents").alias("total_acidentes"),
        F.col("involved").alias("total_envolvidos_afetados"),
    )


def compute_state_fatality_rates(persons: DataFrame) -> DataFrame:
    """Compute the accident, person and fatality counts and the fatality rate per state."""
    state_totals = persons.groupBy("uf").agg(
        F.count_distinct("id").alias("accidents"),
        F.count("*").alias("involved"),
        F.count_if("fatal").alias("fatal_rows"),
    )
    return state_totals.withColumn("fatal_pct", fatal_pct())


def compute_control_totals(persons: DataFrame) -> DataFrame:
    """Total every fact measure per year and state. Marts built from the same rows have identical totals."""
    # Multiple distinct counts make Spark expand each input row, so pre-aggregate by accident first.
    accidents = persons.groupBy("ano", "uf", "id", "latitude", "longitude").agg(
        F.count("*").alias("involved"),
        F.count_if("fatal").alias("fatal_rows"),
        F.sum("vehicles").alias("vehicle_total"),
    )
    return accidents.groupBy("ano", "uf").agg(
        F.count_distinct("id").alias("accidents"),
        F.sum("involved").alias("involved"),
        F.sum("fatal_rows").alias("fatal_rows"),
        F.count_distinct(F.struct("latitude", "longitude")).alias("locations"),
        F.sum("vehicle_total").alias("vehicle_total"),
    )
