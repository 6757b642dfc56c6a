"""Forecast each state's monthly accidents a year ahead.

    forecast = state level * national index + state-specific component

State-level monthly counts are too noisy to model independently, so the baseline scales the national trend and
seasonality to the state's level. State-specific trend and seasonality are shrunk according to noise, then added.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadmart.domain import LAST_YEAR
from roadmart.plans.trends.monthly import lag_one_year

SPIKE_LIMIT = 5.0

# A state's trend or seasonality shrinks to zero unless it explains more than this multiple of what noise would.
_SHRINKAGE_MULTIPLIER = 2

# Number of free parameters in a state's level, seasonality and trend.
_LEVEL_PARAMETERS = 1
_SEASON_PARAMETERS = 11
_TREND_PARAMETERS = 1


def forecast(
    series: DataFrame, year: int = LAST_YEAR, spike_limit: float = SPIKE_LIMIT
) -> DataFrame:
    """Forecast each month of `year` from earlier years of a monthly series, alongside `actual` and `prior_year`.

    States with no accidents in the training years are excluded. Training values are capped at `spike_limit` times the
    state's median so that a backlog entered under one date is not fitted as seasonality; `math.inf` disables the cap.
    """
    history = _prepare_history(series, year, spike_limit)
    baseline = F.col("level") * F.col("shape")
    # Broadcast the national index, which has only one row per month of the period.
    indexed_history = history.join(
        F.broadcast(_compute_national_index(history)), ["ano", "mes"]
    )
    return (
        _with_state_component(
            indexed_history.withColumn("residual", F.col("known") - baseline)
        )
        .filter(F.col("ano") == year)
        .withColumn("forecast", F.greatest(baseline + F.col("own_part"), F.lit(0.0)))
        .select(
            "uf", "mes", F.col("accidents").alias("actual"), "prior_year", "forecast"
        )
    )


def _prepare_history(series: DataFrame, year: int, spike_limit: float) -> DataFrame:
    """Return the series through `year` with capped training values as `known` and their state mean as `level`."""
    state_window = Window.partitionBy("uf")
    calendar_month_window = Window.partitionBy("uf", "mes")
    is_training = F.col("ano") < year
    training_median = F.median(F.when(is_training, F.col("accidents")))
    reference_median = F.greatest(
        training_median.over(state_window),
        training_median.over(calendar_month_window),
        F.lit(1),
    )
    return (
        series.filter(F.col("ano") <= year)
        .withColumn("prior_year", lag_one_year())
        .withColumn(
            "known",
            F.when(is_training, F.least("accidents", spike_limit * reference_median)),
        )
        .withColumn("level", F.avg("known").over(state_window))
        .filter(F.col("level") > 0)
    )


def _compute_national_index(history: DataFrame) -> DataFrame:
    """Compute the monthly national index: linear yearly trend times seasonality, relative to the training mean."""
    global_window = Window.partitionBy()  # One row per month of the period.
    level = F.avg("known").over(global_window)
    trend = F.greatest(1 + _yearly_trend("known", global_window) / level, F.lit(0.0))
    seasonal = F.avg("known").over(Window.partitionBy("mes")) / level
    national = history.groupBy("ano", "mes").agg(F.sum("known").alias("known"))
    return national.select("ano", "mes", (trend * seasonal).alias("shape"))


def _with_state_component(series: DataFrame) -> DataFrame:
    """Add `own_part`: the seasonality and trend of each state's `residual`, with James-Stein-style shrinkage."""
    state_window = Window.partitionBy("uf")
    seasonal, trend = F.col("season"), F.col("trend")

    def sum_of_squares(component: Column) -> Column:
        return F.sum(F.when(F.col("known").isNotNull(), component**2)).over(
            state_window
        )

    def apply_shrinkage(component: Column, n_params: int) -> Column:
        noise_ratio = F.try_divide(
            _SHRINKAGE_MULTIPLIER * n_params * F.col("noise"), sum_of_squares(component)
        )
        return component * F.greatest(1 - noise_ratio, F.lit(0.0))

    residual_dof = F.count("known").over(state_window) - (
        _LEVEL_PARAMETERS + _SEASON_PARAMETERS + _TREND_PARAMETERS
    )
    return (
        series.withColumn(
            "season", F.avg("residual").over(Window.partitionBy("uf", "mes"))
        )
        .withColumn("trend", _yearly_trend("residual", state_window))
        .withColumn(
            "noise",
            sum_of_squares(F.col("residual") - seasonal - trend)
            / F.greatest(residual_dof, F.lit(1)),
        )
        .withColumn(
            "own_part",
            apply_shrinkage(seasonal, _SEASON_PARAMETERS)
            + apply_shrinkage(trend, _TREND_PARAMETERS),
        )
    )


def _yearly_trend(measure: str, window: WindowSpec) -> Column:
    """Regress `measure` linearly on year and return each row's fitted deviation from the mean."""
    slope = F.zeroifnull(F.regr_slope(measure, "ano").over(window))
    return slope * (F.col("ano") - F.regr_avgx(measure, "ano").over(window))
