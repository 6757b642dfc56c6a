"""Impute missing ages using hierarchically smoothed group means."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadmart.domain import LAST_YEAR
from roadmart.functions.columns import sum_or_zero
from roadmart.operators.joins import lookup_join
from roadmart.plans.models.people import (
    MAX_VALID_AGE,
    MIN_VALID_AGE,
    build_person_features,
)
from roadmart.sources.scratch import materialize

# Ordered from most to least informative. Each predictor adds a level to the grouping hierarchy.
PREDICTORS = ("tipo_envolvido", "fase_dia", "sexo")

# Number of known ages at which a group's mean has the same weight as its parent group's estimate.
_PRIOR_WEIGHT = 20


def impute_ages(persons: DataFrame, first_held_out_year: int = LAST_YEAR) -> DataFrame:
    """Return each identified person's `estimated_age` and `filled_age` (the known age, falling back to the estimate).

    The estimate is the mean age of people with the same predictor values, shrunk towards the parent groups when the
    sample is small. `held_out` rows are excluded from training, so their ages can be used to evaluate the estimates.
    """
    features = build_person_features(persons, PREDICTORS, first_held_out_year)
    training_age = F.when(~F.col("held_out"), F.col("known_age"))
    group_stats = features.groupBy(*PREDICTORS).agg(
        F.count(training_age).alias("known_ages"),
        sum_or_zero(training_age).alias("years"),
    )
    estimated = lookup_join(
        features, materialize(_estimate_group_ages(group_stats)), PREDICTORS
    )
    filled_age = F.coalesce(F.col("known_age").cast("double"), "estimated_age")
    return estimated.select(
        "id",
        "pesid",
        "known_age",
        "held_out",
        "estimated_age",
        filled_age.alias("filled_age"),
    )


def _estimate_group_ages(group_stats: DataFrame) -> DataFrame:
    """Compute each group's `estimated_age`, starting from the overall mean and refining it one predictor at a time."""
    overall_mean = F.try_divide(F.sum("years"), F.sum("known_ages"))
    prior = group_stats.agg(
        F.coalesce(overall_mean, F.lit((MIN_VALID_AGE + MAX_VALID_AGE) / 2))
    )
    estimates = group_stats.withColumn("estimated_age", prior.scalar())
    for depth in range(1, len(PREDICTORS) + 1):
        window = Window.partitionBy(*PREDICTORS[:depth])
        smoothed_sum = F.sum("years").over(window) + _PRIOR_WEIGHT * F.col(
            "estimated_age"
        )
        estimates = estimates.withColumn(
            "estimated_age",
            smoothed_sum / (F.sum("known_ages").over(window) + _PRIOR_WEIGHT),
        )
    return estimates.select(*PREDICTORS, "estimated_age")
