"""Dashboard queries over a data directory. Single-panel queries read the trusted layer and do not need the mart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roadmart.plans.dashboard import cube, panels, refresh, selections
from roadmart.plans.dashboard import scope as scopes
from roadmart.plans.dashboard.scope import Scope
from roadmart.plans.inputs import read_persons, store_scratch_mart
from roadmart.plans.mart.tables import calendar
from roadmart.sources.scratch import make_scratch_folder
from roadmart.sources.tables import read_table

DEFAULT_SCOPE = Scope()


def kpi_summary(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute the headline KPIs: accidents, fatal accidents, people involved and fatal accident rate.

    Always returns one row. `lethality_pct` is the percentage of accidents with a fatality. The label columns hold the
    counts in Brazilian number format.
    """
    return panels.kpi_summary(_read_persons_in_scope(spark, data_dir, scope))


def state_share(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the top ten states by number of people involved.

    `share_pct` is relative to the whole scope, so the ten values may not sum to 100.
    """
    return panels.state_share(_read_persons_in_scope(spark, data_dir, scope))


def accident_points(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count accidents by exact coordinates and highway for the point map.

    Null and zero coordinates are excluded. All other points are returned, so the result size grows with the input.
    """
    return panels.accident_points(_read_persons_in_scope(spark, data_dir, scope))


def top_highways(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the top five known highways by accident count, with the `states` where the accidents occurred."""
    return panels.top_highways(_read_persons_in_scope(spark, data_dir, scope))


def severity_by_role(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count fatalities and survivors for each known role.

    Returns one row per role and severity present in the data. `role_pct` is the percentage within the role.
    """
    return panels.severity_by_role(_read_persons_in_scope(spark, data_dir, scope))


def fatal_density(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count fatal rows by exact coordinates, for use as heatmap weights.

    Only null coordinates are excluded. All other points are returned, so the result size grows with the input.
    """
    return panels.fatal_density(_read_persons_in_scope(spark, data_dir, scope))


def top_fatal_highways(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the top five highways by fatal row count. The result may include the unknown highway code '0'."""
    return panels.top_fatal_highways(_read_persons_in_scope(spark, data_dir, scope))


def lethality_by_state(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Rank states by the fatality rate of people involved in accidents.

    Returns one row per state, ranked by `fatal_pct`, with its mean coordinates for the map. `overall_fatal_pct` is the
    rate across the whole scope.
    """
    return panels.lethality_by_state(_read_persons_in_scope(spark, data_dir, scope))


def overall_lethality(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute the fatality rate across all people in scope. Always returns one row."""
    return panels.overall_lethality(_read_persons_in_scope(spark, data_dir, scope))


def monthly_seasonality(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count accidents per month, for plotting one series per year. Months with no accidents are omitted."""
    return panels.monthly_seasonality(_read_persons_in_scope(spark, data_dir, scope))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Write the mart, then compute and write all nine panels from it for the given scope.

    Returns each panel's row count and the sum of its plotted column.
    """
    mart_dir = store_scratch_mart(spark, data_dir)
    output_dir = make_scratch_folder(spark, "dashboard")
    dashboard = refresh.refresh_dashboard(
        spark, mart_dir, output_dir, scope, _read_regions(spark, data_dir)
    )
    return refresh.compute_panel_totals(dashboard)


def filter_options(
    spark: SparkSession, data_dir: str, chosen_regions: Sequence[str] | None = None
) -> DataFrame:
    """List the year, region and state filter options, with each option's sort position in `place`.

    A state is listed if it has data and belongs to one of `chosen_regions` (any region by default).
    """
    trusted = read_table(spark, data_dir, "trusted_persons")
    return scopes.build_filter_options(
        calendar(trusted, "data_inversa"),
        trusted,
        _read_regions(spark, data_dir),
        chosen_regions,
    )


def selection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact KPIs for every saved selection in a single scan.

    Selections with no years are skipped. Selections with no matching rows get zeros.
    """
    return selections.selection_kpis(
        read_persons(spark, data_dir), _read_selections(spark, data_dir)
    )


def approx_selection_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accident counts for every saved selection from compact, persisted sketches.

    There is one sketch per year and state, so a new selection does not require rescanning the data. `involved` is
    exact; the estimates have a standard error below 1%.
    """
    sketches = selections.store_sketches(
        read_persons(spark, data_dir), make_scratch_folder(spark, "sketches")
    )
    return selections.estimate_selection_accidents(
        sketches, _read_selections(spark, data_dir)
    )


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact KPIs at every level of the geography and time hierarchies.

    Returns one row per period (all, year, quarter) and area (country, region, state) with data. Distinct accident
    counts are non-additive, so each level is counted separately.
    """
    return cube.kpi_cube(
        read_persons(spark, data_dir), read_table(spark, data_dir, "state_regions")
    )


def _read_regions(spark: SparkSession, data_dir: str) -> scopes.Regions:
    return scopes.collect_states_by_region(read_table(spark, data_dir, "state_regions"))


def _read_persons_in_scope(
    spark: SparkSession, data_dir: str, scope: Scope
) -> DataFrame:
    return read_persons(spark, data_dir).filter(
        scope.predicate(_read_regions(spark, data_dir))
    )


def _read_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    saved_selections = read_table(spark, data_dir, "dashboard_selections")
    return selections.resolve_selections(
        saved_selections, read_table(spark, data_dir, "state_regions")
    )
