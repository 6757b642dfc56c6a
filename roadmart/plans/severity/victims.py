"""Fatality metrics by person, state and highway. Each function takes person rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadmart.domain import PEDESTRIAN
from roadmart.functions.columns import sum_if
from roadmart.functions.predicates import has_highway, is_known_id
from roadmart.layouts import TRUSTED_COLUMNS
from roadmart.operators.counting import count_rows_by_group
from roadmart.operators.ordering import number_rows
from roadmart.plans.persons import person_rows


def compute_victim_inflation(persons: DataFrame) -> DataFrame:
    """Compute death overcounting from duplicate rows and the fatality rate per distinct person, by year and state."""
    distinct_rows = person_rows(
        persons.groupBy(*TRUSTED_COLUMNS).agg(F.count("*").alias("copies"))
    )
    per_person = distinct_rows.groupBy("ano", "uf", "id", "pesid").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        sum_if(F.col("fatal"), "copies").alias("fatal_rows"),
    )
    per_state_year = per_person.groupBy("ano", "uf").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.count_if(is_known_id()).alias("persons"),
        F.sum("fatal_rows").alias("fatal_rows"),
        F.count_if(is_known_id() & (F.col("fatal_rows") > 0)).alias("deaths"),
    )
    return per_state_year.withColumns(
        {
            "inflation": F.try_divide("fatal_rows", "deaths"),
            "person_fatal_rate": F.try_divide("deaths", "persons"),
        }
    )


def rank_states_by_volume_and_fatality_rate(
    persons: DataFrame, top: int = 10
) -> DataFrame:
    """Rank all states by people involved and by fatality rate.

    A state is `overlooked` if it ranks within `top` by fatality rate but not by volume.
    """
    global_window = Window.partitionBy()  # One row per state.
    national_rate = F.sum("fatal_rows").over(global_window) / F.sum("involved").over(
        global_window
    )
    return (
        count_rows_by_group(persons, F.upper("uf").alias("uf"))
        .withColumn("fatal_rate", F.col("fatal_rows") / F.col("involved"))
        .withColumns(
            {
                "national_ratio": F.try_divide("fatal_rate", national_rate),
                "volume_rank": F.rank().over(global_window.orderBy(F.desc("involved"))),
                "lethality_rank": F.rank().over(
                    global_window.orderBy(F.desc("fatal_rate"))
                ),
            }
        )
        .withColumn(
            "overlooked",
            (F.col("lethality_rank") <= top) & (F.col("volume_rank") > top),
        )
    )


def rank_highways_by_fatal_accidents(
    persons: DataFrame, role: str = PEDESTRIAN
) -> DataFrame:
    """Rank known highways with a fatality in `role` by the number of such accidents, then by months with one."""
    is_fatal = F.col("fatal")
    highways = (
        persons.filter((F.col("tipo_envolvido") == role) & has_highway())
        .groupBy("br")
        .agg(
            F.count_distinct("id").alias("accidents"),
            F.count_distinct(F.when(is_fatal, F.col("id"))).alias("fatal_accidents"),
            F.count_distinct(F.when(is_fatal, F.trunc("data_inversa", "month"))).alias(
                "fatal_months"
            ),
        )
        .filter(F.col("fatal_accidents") > 0)
    )
    ranked = number_rows(
        highways, [F.desc("fatal_accidents"), F.desc("fatal_months"), "br"]
    )
    return ranked.select(F.col("row_no").cast("int").alias("place"), *highways.columns)
