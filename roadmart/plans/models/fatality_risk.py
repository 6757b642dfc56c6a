"""Predict a person's probability of dying in an accident, using ridge logistic regression on hashed features.

Columns that describe the outcome (physical state, classification, counters) are excluded to prevent target leakage.
"""

import math
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadmart.domain import LAST_YEAR
from roadmart.operators.unions import union_all
from roadmart.plans.models.fitting import fit_ridge
from roadmart.plans.models.people import build_person_features
from roadmart.session import run_concurrently
from roadmart.sources.layers import Layer, MissingTableError
from roadmart.sources.scratch import materialize

QUALITY_TABLE = "held_out_quality"

_CATEGORIES = (
    "tipo_envolvido",
    "sexo",
    "fase_dia",
    "condicao_meteorologica",
    "causa_acidente",
    "uf",
    "br",
)
_PREDICTORS = (*_CATEGORIES, "age_band")

# Feature hashing keeps the model size fixed regardless of the number of free-text causes, and handles unseen values.
_NUM_HASHED_FEATURES = 2**14

# Standard deviation of the zero-mean Gaussian prior on each coefficient, which determines the ridge penalty.
_PRIOR_STDDEV = 0.3

_TOLERANCE = 1e-6

# Age is encoded in decades relative to this value, which is also the default for unknown ages.
_REFERENCE_AGE = 35

# Predicted risks are clipped to at least this distance from 0 and 1 to keep the log loss finite.
_MIN_RISK = 1e-9


def train_and_score(
    persons: DataFrame, model_dir: str, first_held_out_year: int = LAST_YEAR
) -> DataFrame:
    """Train on accidents before `first_held_out_year` and return the predicted `risk` for each held-out person.

    The model is published in `model_dir` together with its evaluation metrics on the holdout set.
    """
    spark = persons.sparkSession
    features = build_person_features(persons, _CATEGORIES, first_held_out_year)
    model, death_rate = _fit_model(features.filter(~F.col("held_out")))
    scored = _score(model, features.filter("held_out"))
    layer = Layer(spark, model_dir)
    model_name = f"model-{uuid4().hex[:12]}"
    run_concurrently(
        spark,
        lambda: model.save(f"{layer.folder}/{model_name}"),
        lambda: layer.replace(QUALITY_TABLE, quality(scored, death_rate)),
    )
    layer.publish(model=model_name)
    return scored


def score(persons: DataFrame, model_dir: str) -> DataFrame:
    """Predict the `risk` for every identified person in a new load, using the published model."""
    return _score(
        _load_model(persons.sparkSession, model_dir),
        build_person_features(persons, _CATEGORIES),
    )


def quality(scored: DataFrame, death_rate: float) -> DataFrame:
    """Return one row with the ROC AUC, the log loss and the baseline log loss of always predicting `death_rate`.

    For the AUC, log risks are binned to three decimals and tied within each bin, leaving at most about 20,000 to sort.
    """
    died, risk = F.col("died"), F.col("risk")
    risk_bins = scored.groupBy(F.round(F.ln(risk), 3).alias("step")).agg(
        F.count_if(died).alias("deaths"),
        F.count_if(~died).alias("survivors"),
        F.sum(-F.ln(F.when(died, risk).otherwise(1 - risk))).alias("loss"),
    )
    # Each death forms a concordant pair with every survivor in a lower bin; ties in the same bin count as half.
    survivors_below = (
        F.sum("survivors").over(Window.orderBy("step")) - F.col("survivors") / 2
    )
    deaths = F.sum("deaths")
    survivors = F.sum("survivors")
    baseline_loss = -(
        deaths * math.log(death_rate) + survivors * math.log(1 - death_rate)
    )
    return risk_bins.withColumn("right_pairs", F.col("deaths") * survivors_below).agg(
        (deaths + survivors).alias("people"),
        F.try_divide(F.sum("right_pairs"), deaths.cast("double") * survivors).alias(
            "area_under_roc"
        ),
        (F.sum("loss") / (deaths + survivors)).alias("log_loss"),
        (baseline_loss / (deaths + survivors)).alias("baseline_log_loss"),
    )


def _fit_model(training: DataFrame) -> tuple[PipelineModel, float]:
    """Fit the model and return it with the death rate of the training data."""
    weighted_rows = materialize(_aggregate_training_rows(training))
    sample_size, deaths = weighted_rows.agg(
        F.sum("people"), F.sum(F.col("people") * F.col("label"))
    ).first()
    hasher = FeatureHasher(
        inputCols=_PREDICTORS,
        categoricalCols=_CATEGORIES,
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    regression = fit_ridge(
        hasher.transform(weighted_rows),
        "people",
        1 / (2 * sample_size * _PRIOR_STDDEV**2),
        _TOLERANCE,
    )
    return PipelineModel([hasher, regression]), deaths / sample_size


def _aggregate_training_rows(training: DataFrame) -> DataFrame:
    """Count `people` per distinct combination of predictors and `label`, which is sufficient for a weighted fit."""
    label = F.col("died").cast("double").alias("label")
    observed = (
        _with_age_band(training)
        .groupBy(*_PREDICTORS, label)
        .agg(F.count("*").alias("people"))
    )
    # Laplace smoothing: add one death and one survival with null features to keep the fit finite if a class is missing.
    smoothing_rows = training.sparkSession.range(2, numPartitions=1).toDF("died")
    return union_all(observed, smoothing_rows.select(label, F.lit(1).alias("people")))


def _score(model: PipelineModel, features: DataFrame) -> DataFrame:
    probability = vector_to_array(F.col("probability"))[1]
    risk = F.least(F.greatest(probability, F.lit(_MIN_RISK)), F.lit(1 - _MIN_RISK))
    return model.transform(_with_age_band(features)).select(
        "id", "pesid", "died", risk.alias("risk")
    )


def _with_age_band(features: DataFrame) -> DataFrame:
    return features.withColumn(
        "age_band", F.zeroifnull(F.round((F.col("known_age") - _REFERENCE_AGE) / 10))
    )


def _load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    layer = Layer(spark, model_dir)
    if "model" not in layer.notes:
        raise MissingTableError(f"no model has been published in {model_dir}")
    return PipelineModel.load(f"{layer.folder}/{layer.notes['model']}")
