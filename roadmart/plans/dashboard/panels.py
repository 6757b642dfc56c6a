"""Dashboard panel aggregations. Each takes the filtered person rows, optionally pre-aggregated by `PANEL_COLUMNS`.

`accidents` counts distinct accident ids, `involved` counts person rows, and `fatal_rows` counts rows of people who
died. Unpartitioned windows are only applied after aggregating to one row per state.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadmart.domain import (
    FATAL_SEVERITY,
    MONTH_NAMES,
    NON_FATAL_SEVERITY,
    UNKNOWN_CATEGORY,
)
from roadmart.functions.columns import sum_if
from roadmart.functions.labels import (
    capitalize_first,
    code_to_label,
    format_highway,
    format_thousands,
)
from roadmart.functions.predicates import has_coordinates, has_highway, has_role
from roadmart.functions.ratios import fatal_pct, lethality_pct, percent
from roadmart.operators.counting import (
    count_accidents,
    get_row_weight,
    count_rows_by_group,
)
from roadmart.operators.ordering import top_k

PANEL_COLUMNS = (
    "id",
    "ano",
    "mes",
    "uf",
    "br",
    "latitude",
    "longitude",
    "tipo_envolvido",
    "fatal",
)


def kpi_summary(persons: DataFrame) -> DataFrame:
    """Compute the headline KPIs as a single row. `lethality_pct` is per accident, not per person."""
    return count_accidents(persons, []).withColumns(
        {
            "lethality_pct": lethality_pct(),
            "accidents_label": format_thousands("accidents"),
            "involved_label": format_thousands("involved"),
        }
    )


def get_top_states(persons: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` values of `uf` by row count. `share_pct` is relative to all rows, not just the top `k`."""
    state_counts = count_rows_by_group(persons, "uf").withColumn(
        "share_pct", percent("involved", _sum_over_all_states("involved"))
    )
    return top_k(state_counts, [F.desc("involved"), "uf"], k)


def state_share(persons: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` states by people involved, with upper-case state codes and their shares of the total."""
    return get_top_states(persons.withColumn("uf", F.upper("uf")), k).drop("fatal_rows")


def accident_points(persons: DataFrame, drop_zero: bool = True) -> DataFrame:
    """Count accidents by exact coordinates and highway. The result is unbounded, so write it instead of collecting."""
    geolocated = persons.filter(has_coordinates(drop_zero)).withColumn(
        "uf", F.upper("uf")
    )
    group_cols = ["latitude", "longitude", "uf", "br"]
    return count_accidents(geolocated, group_cols).select(
        *group_cols, format_highway().alias("highway"), "accidents"
    )


def top_highways(persons: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` known highways by accident count, with the states where the accidents occurred."""
    # The grouping sets yield one row per distinct (highway, accident) and one per distinct (highway, state).
    grouped = (
        persons.filter(has_highway())
        .groupingSets([("br", "id"), ("br", "uf")], "br", "id", "uf")
        .count()
    )
    states = F.array_join(F.sort_array(F.collect_set(F.upper("uf"))), ", ")
    highway_counts = grouped.groupBy("br").agg(
        states.alias("states"), F.count("id").alias("accidents")
    )
    labelled = highway_counts.select(
        "br", format_highway().alias("highway"), "states", "accidents"
    )
    return top_k(labelled, [F.desc("accidents"), "br"], k)


def count_by_role(persons: DataFrame) -> DataFrame:
    """Count `involved` and `fatal_rows` by `role_name`, capitalising once per distinct value rather than per row."""
    return (
        count_rows_by_group(persons, "tipo_envolvido")
        .groupBy(capitalize_first("tipo_envolvido").alias("role_name"))
        .agg(
            F.sum("involved").alias("involved"), F.sum("fatal_rows").alias("fatal_rows")
        )
    )


def severity_by_role(persons: DataFrame) -> DataFrame:
    """Count people by known role and severity (fatal or non-fatal), with percentages within each role."""
    role_counts = count_by_role(
        persons.filter(has_role(excluded=[UNKNOWN_CATEGORY]))
    ).withColumnRenamed("involved", "in_role")
    non_fatal_count = F.col("in_role") - F.col("fatal_rows")
    severity_counts = F.create_map(
        F.lit(FATAL_SEVERITY), "fatal_rows", F.lit(NON_FATAL_SEVERITY), non_fatal_count
    )
    return (
        role_counts.select(
            "role_name",
            "in_role",
            F.explode(severity_counts).alias("severity", "involved"),
        )
        .filter(F.col("involved") > 0)
        .select(
            "role_name",
            "severity",
            "involved",
            percent("involved", "in_role", digits=1).alias("role_pct"),
        )
    )


def fatal_density(persons: DataFrame) -> DataFrame:
    """Count fatal rows by exact coordinates, for use as heatmap weights. The result size grows with the input."""
    fatalities = persons.filter(F.col("fatal") & has_coordinates(drop_zero=False))
    return count_rows_by_group(fatalities, "latitude", "longitude", "uf").drop(
        "involved"
    )


def top_fatal_highways(persons: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` highways by fatal row count. The unknown highway code '0' is included in the ranking."""
    highway_counts = count_rows_by_group(persons.filter("fatal"), "br").drop("involved")
    return top_k(highway_counts, [F.desc("fatal_rows"), "br"], k)


def lethality_by_state(persons: DataFrame) -> DataFrame:
    """Rank states by per-person fatality rate, with their mean coordinates and the overall rate."""
    row_weight = get_row_weight(persons)

    def weighted_mean(col_name: str) -> Column:
        return (
            F.sum(F.col(col_name) * row_weight)
            / F.sum(F.when(F.col(col_name).isNotNull(), row_weight))
        ).alias(col_name)

    state_metrics = persons.groupBy("uf").agg(
        weighted_mean("latitude"),
        weighted_mean("longitude"),
        sum_if(F.col("fatal"), row_weight).alias("fatal_rows"),
        F.sum(row_weight).alias("involved"),
    )
    overall_rate = percent(
        _sum_over_all_states("fatal_rows"), _sum_over_all_states("involved")
    )
    state_rates = state_metrics.withColumns(
        {"fatal_pct": fatal_pct(), "overall_fatal_pct": overall_rate}
    )
    rank = F.row_number().over(Window.orderBy(F.desc("fatal_pct"), "uf"))
    return state_rates.select(rank.alias("place"), "*")


def overall_lethality(persons: DataFrame) -> DataFrame:
    """Compute the percentage of people involved who died, as a single row. The rate is 0 for empty input."""
    return count_rows_by_group(persons).withColumn(
        "fatal_pct", F.zeroifnull(fatal_pct())
    )


def monthly_seasonality(persons: DataFrame) -> DataFrame:
    """Count accidents for each month with data. The year is cast to string so charts draw one series per year."""
    return count_accidents(persons, ["ano", "mes"]).select(
        F.col("ano").cast("string"),
        "mes",
        code_to_label("mes", MONTH_NAMES, first_code=1).alias("nome_mes"),
        "accidents",
    )


def _sum_over_all_states(measure: str) -> Column:
    return F.sum(measure).over(Window.partitionBy())
