"""Materialize all dashboard panels for a scope so that charts read small, precomputed tables."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.domain import REGIONS
from roadmart.functions.columns import sum_or_zero
from roadmart.operators.counting import collapse_duplicates
from roadmart.operators.unions import labelled_union, union_all
from roadmart.plans.dashboard import panels
from roadmart.plans.dashboard.scope import Regions, Scope
from roadmart.plans.mart.star import Mart
from roadmart.sources.layers import Layer, publish_tables
from roadmart.sources.scratch import temporary_table


class Panel(NamedTuple):
    """A panel definition: the transformation applied to person rows (`answer`) and the column to chart (`plotted`)."""

    answer: Callable[[DataFrame], DataFrame]
    plotted: str


PANELS = {
    "kpi_summary": Panel(panels.kpi_summary, "accidents"),
    "state_share": Panel(panels.state_share, "involved"),
    "accident_points": Panel(panels.accident_points, "accidents"),
    "top_highways": Panel(panels.top_highways, "accidents"),
    "severity_by_role": Panel(panels.severity_by_role, "involved"),
    "fatal_density": Panel(panels.fatal_density, "fatal_rows"),
    "top_fatal_highways": Panel(panels.top_fatal_highways, "fatal_rows"),
    "lethality_by_state": Panel(panels.lethality_by_state, "fatal_rows"),
    "monthly_seasonality": Panel(panels.monthly_seasonality, "accidents"),
}


def refresh_dashboard(
    spark: SparkSession,
    mart_dir: str,
    output_dir: str,
    scope: Scope,
    regions: Regions = REGIONS,
) -> Layer:
    """Compute all panels from a single scan of the fact table and publish them together, one table per panel name."""
    persons = Mart.load(spark, mart_dir).person_rows().filter(scope.predicate(regions))
    with temporary_table(
        collapse_duplicates(persons, panels.PANEL_COLUMNS)
    ) as preaggregated:
        panel_builders = {
            name: partial(panel.answer, preaggregated) for name, panel in PANELS.items()
        }
        return publish_tables(spark, output_dir, panel_builders)


def compute_panel_totals(dashboard: Layer) -> DataFrame:
    """Compute control totals for a refresh: the `row_count` and plotted column `total` of each published `panel`."""
    values_by_panel = {
        name: dashboard.read(name).selectExpr(f"{panel.plotted} AS value")
        for name, panel in PANELS.items()
    }
    # Add a placeholder row with a null value per panel so that empty panels still appear in the result.
    placeholders = dashboard.spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(PANELS))).alias("panel")
    )
    grouped = union_all(labelled_union(values_by_panel, "panel"), placeholders).groupBy(
        "panel"
    )
    return grouped.agg(
        F.count("value").alias("row_count"), sum_or_zero("value").alias("total")
    )
