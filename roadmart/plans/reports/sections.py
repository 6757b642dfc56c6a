"""Sections of the modelling and executive reports, each computed from person rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadmart.functions import dates
from roadmart.functions.predicates import has_role
from roadmart.functions.ratios import fatal_pct, rounded_ratio
from roadmart.operators.counting import count_accidents
from roadmart.operators.profiling import aggregate_findings
from roadmart.operators.unions import labelled_union
from roadmart.plans.dashboard.panels import get_top_states, count_by_role

# Default state and display labels for the executive report's state-versus-national comparison.
FOCUS_STATE = "ma"
FOCUS_LABEL = "Maranhão"
NATIONAL_LABEL = "Brasil (média nacional)"


def mean_vehicles_by_role(persons: DataFrame) -> DataFrame:
    """Average the per-accident `vehicles` count over each role's rows; `place` 1 is the highest mean."""
    # Sum as decimal: for a reused accident id, rows times vehicles can overflow 64 bits.
    vehicle_total = F.sum(F.col("vehicles").cast("decimal(18, 0)"))
    totals = persons.groupBy("tipo_envolvido").agg(
        F.count("*").alias("involved"), vehicle_total.alias("vehicles")
    )
    means = totals.select(
        "tipo_envolvido",
        "involved",
        rounded_ratio("vehicles", "involved", 2).alias("mean_vehicles"),
    )
    return _with_rank(means, F.desc("mean_vehicles"), F.col("tipo_envolvido"))


def monthly_series(persons: DataFrame) -> DataFrame:
    """Count accidents per month, labelled MM/yyyy. Months without accidents are omitted."""
    label = dates.format_month_year("mes", "ano").alias("mes_ano")
    return count_accidents(persons, ["ano", "mes"]).select(
        "ano", "mes", label, "accidents"
    )


def compare_state_to_national(
    persons: DataFrame, state: str = FOCUS_STATE, label: str = FOCUS_LABEL
) -> DataFrame:
    """Return exactly two rows: the state's fatality rate and the national rate, which includes that state."""
    in_state = F.lower("uf") == state.lower()
    segments = [
        {
            "label": label,
            "involved": F.count_if(in_state),
            "fatal_rows": F.count_if(in_state & F.col("fatal")),
        },
        {
            "label": NATIONAL_LABEL,
            "involved": F.count("*"),
            "fatal_rows": F.count_if("fatal"),
        },
    ]
    return aggregate_findings(persons, segments).withColumn("fatal_pct", fatal_pct())


def fatality_by_role(persons: DataFrame) -> DataFrame:
    """Compute the fatality rate by role, excluding witnesses and unknown roles; `place` 1 is the lowest rate."""
    role_rates = count_by_role(persons.filter(has_role())).withColumn(
        "fatal_pct", fatal_pct()
    )
    return _with_rank(role_rates, F.col("fatal_pct"), F.col("role_name"))


def modelling_report(persons: DataFrame) -> DataFrame:
    """Union the 'state_share', 'mean_vehicles' and 'monthly' sections as `label`, `amount` and `measure`."""
    sections = {
        "state_share": get_top_states(persons).select("uf", "involved", "share_pct"),
        "mean_vehicles": mean_vehicles_by_role(persons).drop("place"),
        "monthly": monthly_series(persons).select(
            "mes_ano", "accidents", F.lit(None).cast("double")
        ),
    }
    return _union_sections(sections, "label", "amount", "measure")


def executive_report(
    persons: DataFrame, state: str = FOCUS_STATE, label: str = FOCUS_LABEL
) -> DataFrame:
    """Union the 'volume', 'lethality' and 'role' sections as `label`, `involved`, `fatal_rows` and `pct`.

    `pct` is the share of all rows in 'volume', and the fatality rate in the other two sections.
    """
    sections = {
        "volume": get_top_states(persons.withColumn("uf", F.upper("uf"))).drop("place"),
        "lethality": compare_state_to_national(persons, state, label),
        "role": fatality_by_role(persons).drop("place"),
    }
    return _union_sections(sections, "label", "involved", "fatal_rows", "pct")


def _with_rank(df: DataFrame, *order_by: Column) -> DataFrame:
    return df.select(F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*")


def _union_sections(sections: dict[str, DataFrame], *columns: str) -> DataFrame:
    return labelled_union(
        {name: df.toDF(*columns) for name, df in sections.items()}, "section"
    )
