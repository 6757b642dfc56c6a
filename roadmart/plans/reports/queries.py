"""Report queries over a data directory. Single-section queries read trusted rows directly, without building a mart."""

from pyspark.sql import DataFrame, SparkSession

from roadmart.operators.joins import with_distinct_count
from roadmart.plans.dashboard.panels import state_share
from roadmart.plans.inputs import read_persons, store_scratch_mart
from roadmart.plans.mart.star import Mart
from roadmart.plans.reports import sections
from roadmart.sources.tables import read_table


def modelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart and build the three-section modelling report from it.

    `section` is 'state_share' (top ten states by people involved), 'mean_vehicles' (mean vehicles per accident by
    role) or 'monthly' (accident counts by month).
    """
    return sections.modelling_report(_build_scratch_mart(spark, data_dir).person_rows())


def executive_report(
    spark: SparkSession,
    data_dir: str,
    state: str = sections.FOCUS_STATE,
    label: str = sections.FOCUS_LABEL,
) -> DataFrame:
    """Write the mart and build the executive report from it.

    `section` is 'volume' (top ten states by people involved), 'lethality' (state versus national fatality rate) or
    'role' (fatality rate by role).
    """
    return sections.executive_report(
        _build_scratch_mart(spark, data_dir).person_rows(), state, label
    )


def national_state_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten states by people involved across all dates, with their share of the national total."""
    return state_share(read_persons(spark, data_dir))


def mean_vehicles_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of vehicles per accident, averaged over each role's person rows."""
    persons = read_table(spark, data_dir, "trusted_persons").select(
        "id", "id_veiculo", "tipo_envolvido"
    )
    return sections.mean_vehicles_by_role(
        with_distinct_count(persons, "id", "id_veiculo", "vehicles")
    )


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents per month across all dates and states."""
    return sections.monthly_series(read_persons(spark, data_dir))


def state_vs_national(
    spark: SparkSession,
    data_dir: str,
    state: str = sections.FOCUS_STATE,
    label: str = sections.FOCUS_LABEL,
) -> DataFrame:
    """Compare one state's fatality rate (Maranhão by default) with the national rate."""
    return sections.compare_state_to_national(
        read_persons(spark, data_dir), state, label
    )


def fatality_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fatality rate by role, excluding witnesses and unknown roles."""
    return sections.fatality_by_role(read_persons(spark, data_dir))


def _build_scratch_mart(spark: SparkSession, data_dir: str) -> Mart:
    return Mart.load(spark, store_scratch_mart(spark, data_dir))
