"""Estimate each factor's effect on the odds of death, controlling for the other factors."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.functions.predicates import has_role
from roadmart.plans.models.fitting import fit_ridge
from roadmart.sources.scratch import materialize

FACTORS = ("tipo_envolvido", "sexo", "fase_dia", "condicao_meteorologica", "uf")

# Model terms have the format 'factor=value'.
_INTERCEPT_TERM = "intercept=intercept"

_ODDS_RATIO_SCHEMA = (
    "factor string, factor_value string, row_count bigint, odds_ratio double"
)

# Each term's coefficient is held in driver memory. Exceeding this limit indicates that a factor is free text.
MAX_TERMS = 100_000


def estimate_odds_ratios(
    persons: DataFrame, factors: Sequence[str] = FACTORS, penalty: float = 0.00005
) -> DataFrame:
    """Fit a ridge logistic regression and return `row_count` and `odds_ratio` for each factor value and the intercept.

    The fit minimises the mean log loss plus `penalty` times the squared coefficients. It runs on the distinct factor
    combinations, weighted by row count, so the data is scanned once. Witnesses and unknown roles are excluded. The
    result is empty unless both outcome classes are present. Raises `ValueError` if the term count exceeds `MAX_TERMS`.
    """
    spark = persons.sparkSession
    combinations = materialize(
        _count_term_combinations(persons.where(has_role()), factors)
    )
    if combinations.select("label").distinct().count() < 2:
        return spark.createDataFrame([], _ODDS_RATIO_SCHEMA)
    encoder = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=MAX_TERMS + 1
    ).fit(combinations)
    if len(encoder.vocabulary) > MAX_TERMS:
        raise ValueError(f"the factors have more than {MAX_TERMS} values")
    model = fit_ridge(
        encoder.transform(combinations), "row_count", penalty, tolerance=1e-9
    )
    effects = spark.createDataFrame(
        pa.Table.from_pandas(_extract_odds_ratios(model, encoder.vocabulary))
    )
    return (
        combinations.withColumn(
            "term", F.explode(F.array_append("terms", _INTERCEPT_TERM))
        )
        .groupBy("term")
        .agg(F.sum("row_count").alias("row_count"))
        .join(effects, "term")
        .select("factor", "factor_value", "row_count", "odds_ratio")
    )


def _count_term_combinations(persons: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Return the `row_count` for each distinct combination of `terms` array and outcome `label`."""
    terms = F.array(*(F.concat(F.lit(f"{name}="), name) for name in factors))
    counts = persons.groupBy(*factors, "fatal").agg(F.count("*").alias("row_count"))
    return counts.select(
        terms.alias("terms"), F.col("fatal").cast("double").alias("label"), "row_count"
    )


def _extract_odds_ratios(
    model: LogisticRegressionModel, terms: Sequence[str]
) -> pd.DataFrame:
    """Convert the model's coefficients to odds ratios, one row per `term`."""
    effects = pd.DataFrame({"term": [*terms, _INTERCEPT_TERM]})
    effects[["factor", "factor_value"]] = effects["term"].str.split(
        "=", n=1, expand=True
    )
    coefficients = pd.Series(model.coefficients.toArray())
    # Moving a factor's mean coefficient into the intercept minimises the penalty without changing the loss. The solver
    # converges most slowly in those directions, so centre the coefficients analytically here.
    by_factor = coefficients.groupby(effects["factor"])
    centred = [
        *(coefficients - by_factor.transform("mean")),
        model.intercept + by_factor.mean().sum(),
    ]
    return effects.assign(odds_ratio=np.exp(centred))
