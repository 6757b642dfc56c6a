"""Severity queries over the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from roadmart.plans.inputs import read_persons, read_raw
from roadmart.plans.severity import combinations, conditions, victims
from roadmart.sources.tables import read_table


def victim_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure victim overcounting caused by duplicate person rows, and the fatality rate per distinct person.

    Returns one row per year and state. `inflation` is fatal rows divided by deaths of identified people.
    """
    return victims.compute_victim_inflation(read_persons(spark, data_dir))


def volume_vs_lethality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by volume and fatality rate to find high-risk states that a volume ranking misses.

    A state is `overlooked` if it is in the top ten by fatality rate but not by volume.
    """
    return victims.rank_states_by_volume_and_fatality_rate(
        read_persons(spark, data_dir)
    )


def pedestrian_highways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank highways by recurring pedestrian deaths to prioritise spending on crossings and lighting.

    Returns one row per known highway with such a death. `fatal_months` separates persistent risk from a one-off spike.
    """
    return victims.rank_highways_by_fatal_accidents(read_persons(spark, data_dir))


def factor_relative_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative risk of a fatal outcome by weather, daylight and cause.

    Returns one row per factor value. A `relative_risk` above 1 means accidents with that value are fatal more often
    than those without it, and `chi_square` indicates the statistical significance.
    """
    return conditions.compute_relative_risks(read_persons(spark, data_dir))


def road_layout_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's fatal accident rate by carriageway type and road feature.

    Returns one row per state, carriageway and feature. An accident with several features is counted under each.
    """
    return conditions.compute_road_layout_severity(
        read_table(spark, data_dir, "raw_persons")
    )


def risk_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent combinations of cause, accident type, weather, daylight and carriageway, with their fatality lift.

    Returns one row per itemset with at least ten accidents and 0.1% support. A `lift` of 2 means the fatal accident
    rate for that itemset is twice the overall rate.
    """
    return combinations.find_frequent_itemsets(read_raw(spark, data_dir))
