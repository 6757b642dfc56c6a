"""Build features for model training and scoring, with one row per identified person."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.domain import LAST_YEAR, UNKNOWN_CATEGORY
from roadmart.functions.predicates import is_known_id
from roadmart.operators.joins import lookup_join
from roadmart.sources.scratch import materialize

# Ages outside this range are either unknown (stored as 0 during cleaning) or birth years.
MIN_VALID_AGE = 1
MAX_VALID_AGE = 110

# Cleaned categorical values that are treated as missing.
_UNKNOWN_VALUES = (UNKNOWN_CATEGORY, "na", "")


def build_person_features(
    persons: DataFrame,
    categorical_cols: Sequence[str],
    first_held_out_year: int = LAST_YEAR,
) -> DataFrame:
    """Return one row per `id` and `pesid` with `died`, `known_age`, the given categorical columns and `held_out`.

    The holdout split uses each accident's earliest date, so no accident appears in both sets. Categorical values are
    hashed to integers to keep long strings out of the shuffle. The input is scanned once and materialized, so the
    result can be reused without rescanning it.
    """
    age = F.col("idade")
    features = materialize(
        persons.groupBy("id", "pesid").agg(
            F.bool_or("fatal").alias("died"),
            F.max(F.when(age.between(MIN_VALID_AGE, MAX_VALID_AGE), age)).alias(
                "known_age"
            ),
            *(_hash_category(name).alias(name) for name in categorical_cols),
            (F.min("ano") >= first_held_out_year).alias("is_late"),
        )
    )
    # The lookup only needs the few accidents with people on both sides of the holdout cutoff.
    spans_cutoff = F.bool_or("is_late") & ~F.bool_and("is_late")
    boundary_accidents = materialize(
        features.groupBy("id").agg(spans_cutoff.alias("straddles")).filter("straddles")
    )
    return (
        lookup_join(features.filter(is_known_id()), boundary_accidents, ["id"], "left")
        .withColumn("held_out", F.col("is_late") & F.col("straddles").isNull())
        .drop("is_late", "straddles")
    )


def _hash_category(column_name: str) -> Column:
    """Return a deterministic aggregate expression: the minimum hash of a person's known values, or 0 if none is known."""
    return F.zeroifnull(
        F.min(F.when(~F.col(column_name).isin(*_UNKNOWN_VALUES), F.hash(column_name)))
    )
