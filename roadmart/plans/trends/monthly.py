"""Monthly accident time series by state, and metrics derived from them.

`count_monthly_accidents` returns one row per state and month of the period, which bounds the size of every window here.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadmart.domain import FIRST_YEAR, LAST_YEAR
from roadmart.functions.predicates import in_year_range
from roadmart.operators.counting import count_accidents


def count_monthly_accidents(
    persons: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Count `accidents` by `uf`, `ano` and `mes` for states with any in the period, zero-filling missing months."""
    month_key = F.struct("ano", "mes")
    return (
        count_accidents(
            persons.filter(in_year_range(first_year, last_year)), ["uf", "ano", "mes"]
        )
        .groupBy("uf")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(month_key, "accidents"))).alias(
                "by_month"
            )
        )
        .withColumn("ano", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))))
        .withColumn("mes", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .select(
            "uf",
            "ano",
            "mes",
            F.zeroifnull(F.try_element_at("by_month", month_key)).alias("accidents"),
        )
    )


def lag_one_year(measure: str = "accidents") -> Column:
    """Lag `measure` by twelve months within each state's monthly series; null throughout the first year."""
    return F.lag(measure, 12).over(_state_month_window())


def year_over_year(series: DataFrame) -> DataFrame:
    """Add each month's prior-year count, year-over-year change rate and year-to-date total."""
    change = F.col("accidents") - F.col("prior_accidents")
    return series.withColumn("prior_accidents", lag_one_year()).withColumns(
        {
            "change_rate": F.try_divide(change, "prior_accidents"),
            "year_to_date": F.sum("accidents").over(
                Window.partitionBy("uf", "ano").orderBy("mes")
            ),
        }
    )


def decompose(series: DataFrame) -> DataFrame:
    """Apply classical multiplicative decomposition: `accidents` = `trend` * `seasonal` * `remainder`."""
    return (
        series.withColumn("trend", _centred_moving_average())
        .withColumn("ratio", F.try_divide("accidents", "trend"))
        .withColumn("factor", F.avg("ratio").over(Window.partitionBy("uf", "mes")))
        .withColumn(
            "seasonal",
            F.try_divide("factor", F.avg("factor").over(Window.partitionBy("uf"))),
        )
        .select(
            *series.columns,
            "trend",
            "seasonal",
            F.try_divide("ratio", "seasonal").alias("remainder")
        )
    )


def _centred_moving_average() -> Column:
    """Return the centred 13-month moving average with half-weighted endpoints; null if the window is incomplete."""
    inner_window = _state_month_window().rowsBetween(-5, 5)
    outer_window = _state_month_window().rowsBetween(-6, 6)
    mean = (
        F.sum("accidents").over(inner_window) + F.sum("accidents").over(outer_window)
    ) / 24
    return F.when(F.count("*").over(outer_window) == 13, mean)


def _state_month_window() -> WindowSpec:
    return Window.partitionBy("uf").orderBy("ano", "mes")
