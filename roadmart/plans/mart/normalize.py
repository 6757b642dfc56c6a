"""Normalize trusted rows, which repeat each person per cause and accident type, into deduplicated tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.domain import UNKNOWN_CATEGORY
from roadmart.functions.columns import sum_if
from roadmart.functions.predicates import is_known_id
from roadmart.operators.unions import union_all
from roadmart.sources.layers import Layer

ACCIDENTS_TABLE = "accidents"
PERSONS_TABLE = "persons"
VEHICLES_TABLE = "vehicles"
CAUSES_TABLE = "causes"

# Attributes that may conflict across the rows of an accident. Each is resolved to its most frequent value.
_MODE_COLUMNS = ("data_inversa", "uf", "br")


def normalize(persons: DataFrame, output_dir: str) -> Layer:
    """Write the accidents table and tables of each accident's distinct identified persons, vehicles and known causes."""
    unique_persons = (
        persons.filter(is_known_id("pesid"))
        .groupBy("id", "pesid")
        .agg(F.max("idade").alias("idade"), F.bool_or("fatal").alias("died"))
    )
    vehicles = (
        persons.filter(is_known_id("id_veiculo")).select("id", "id_veiculo").distinct()
    )
    causes = (
        persons.filter(F.col("causa_acidente") != UNKNOWN_CATEGORY)
        .select("id", "causa_acidente")
        .distinct()
    )
    layer = Layer(persons.sparkSession, output_dir)
    child_tables = layer.replace_all(
        {PERSONS_TABLE: unique_persons, VEHICLES_TABLE: vehicles, CAUSES_TABLE: causes}
    )
    layer.replace(ACCIDENTS_TABLE, _build_accidents_table(persons, child_tables))
    layer.publish()
    return layer


def _build_accidents_table(
    persons: DataFrame, child_tables: dict[str, DataFrame]
) -> DataFrame:
    """Return each accident's most frequent date, state and highway, with its counts from the stored child tables.

    Value counts and child rows are unioned and aggregated once, which avoids joins and allows map-side aggregation.
    """
    unioned = union_all(
        _count_attribute_values(persons),
        child_tables[PERSONS_TABLE].select("id", "died"),
        child_tables[VEHICLES_TABLE].select("id", F.lit(True).alias("is_vehicle")),
        child_tables[CAUSES_TABLE].select("id", F.lit(True).alias("is_cause")),
    )
    return unioned.groupBy("id").agg(
        *(_most_frequent_value(name).alias(name) for name in _MODE_COLUMNS),
        F.count("died").alias("people"),
        F.count("is_vehicle").alias("vehicles"),
        F.count_if("died").alias("deaths"),
        F.count("is_cause").alias("causes"),
        sum_if(F.col("uf").isNotNull(), "votes").alias("source_rows"),
    )


def _count_attribute_values(persons: DataFrame) -> DataFrame:
    """Count rows (`votes`) per accident and value of each mode column, leaving the other mode columns null."""
    return (
        persons.groupBy("id", *_MODE_COLUMNS)
        .agg(F.count("*").alias("votes"))
        .groupingSets([("id", name) for name in _MODE_COLUMNS], "id", *_MODE_COLUMNS)
        .agg(F.sum("votes").alias("votes"))
    )


def _most_frequent_value(column_name: str) -> Column:
    """Return an aggregate expression for the value with the most `votes`, breaking ties by the smallest value."""
    value = F.col(column_name)
    return F.min_by(value, F.when(value.isNotNull(), F.struct(-F.col("votes"), value)))
