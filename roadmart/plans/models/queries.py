"""Run the statistical models on the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from roadmart.plans.inputs import read_persons
from roadmart.plans.models import age, factor_effects, fatality_risk
from roadmart.sources.scratch import make_scratch_folder


def fatality_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the fatality risk model on earlier years and score the people in the final year.

    Returns one row per identified person in the holdout set. The model is saved with its holdout metrics.
    """
    return fatality_risk.train_and_score(
        read_persons(spark, data_dir), make_scratch_folder(spark, "model")
    )


def fatality_factor_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how role, sex, daylight, weather and state each affect the odds of death, controlling for the others.

    Returns one row per factor value and one for the intercept. Each value's `odds_ratio` is relative to the average
    effect of its factor.
    """
    return factor_effects.estimate_odds_ratios(read_persons(spark, data_dir))


def impute_missing_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an age for every identified person, imputing missing ages from similar people.

    Use `filled_age`. `held_out` rows are excluded from training, so their `known_age` can validate `estimated_age`.
    """
    return age.impute_ages(read_persons(spark, data_dir))
