"""Approximate profiling of very large snapshots, using fixed-size sketches to avoid shuffling values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.functions.columns import as_column
from roadmart.functions.parsing import parse_number
from roadmart.operators.profiling import aggregate_findings
from roadmart.sources.drift import with_raw_columns

QUANTILE_LEVELS_PCT = (1, 25, 50, 75, 99)
NUMERIC_COLUMNS = ("idade", "km", "latitude", "longitude")
KEY_LIKE_COLUMNS = ("id", "pesid", "id_veiculo", "br", "uf", "causa_acidente")

# HyperLogLog with 2**14 registers has a standard error of 0.8%.
_REGISTER_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def estimate_distinct_counts(raw_df: DataFrame) -> DataFrame:
    """Return the exact `non_null` count and an approximate distinct count for each column."""
    # Hash the values because sketches skip empty strings. A separate projection lets the hashing use codegen.
    hash_exprs = {
        f"hash_{index}": _hash_or_null(name)
        for index, name in enumerate(raw_df.columns)
    }
    findings = [
        {
            "column_name": name,
            "non_null": F.count(hash_column),
            "distinct_estimate": F.hll_sketch_estimate(
                F.hll_sketch_agg(hash_column, _REGISTER_BITS)
            ),
        }
        for name, hash_column in zip(raw_df.columns, hash_exprs, strict=True)
    ]
    return aggregate_findings(raw_df.withColumns(hash_exprs), findings)


def estimate_quantiles(
    raw_df: DataFrame, levels_pct: Sequence[int] = QUANTILE_LEVELS_PCT
) -> DataFrame:
    """Estimate quantiles of people and vehicles per accident, and of the row-level numeric columns."""
    raw_df = with_raw_columns(raw_df)
    accidents_df = raw_df.groupBy("id").agg(
        F.count_distinct("pesid").cast("double").alias("people"),
        F.count_distinct("id_veiculo").cast("double").alias("vehicles"),
    )
    numeric_df = raw_df.select(
        *(parse_number(name).alias(name) for name in NUMERIC_COLUMNS)
    )
    return _estimate_column_quantiles(accidents_df.drop("id"), levels_pct).union(
        _estimate_column_quantiles(numeric_df, levels_pct)
    )


def find_frequent_values(
    raw_df: DataFrame, columns: Sequence[str] = KEY_LIKE_COLUMNS, min_share_pct: int = 1
) -> DataFrame:
    """Return each non-null `raw_value`, such as a placeholder id, that makes up at least `min_share_pct` of a column.

    The first scan finds candidates with no false negatives, and the second counts only those. There are at most
    `200 / min_share_pct` candidates per column, each a 64-bit hash, so they are safe to broadcast.
    """
    values_df = with_raw_columns(raw_df).select(*columns)
    hashes_df = values_df.select(*(F.xxhash64(name).alias(name) for name in columns))
    frequent_df = hashes_df.freqItems(list(columns), support=min_share_pct / 200)
    candidates_df = frequent_df.select(
        F.explode(F.concat(*frequent_df.columns)).alias("candidate")
    )
    return (
        values_df.unpivot([], list(columns), "column_name", "raw_value")
        .filter(F.col("raw_value").isNotNull())
        .join(
            F.broadcast(candidates_df),
            F.xxhash64("raw_value") == F.col("candidate"),
            "left_semi",
        )
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("rows_estimate"))
        .withColumn("total_rows", values_df.agg(F.count("*")).scalar())
        .filter(100 * F.col("rows_estimate") >= min_share_pct * F.col("total_rows"))
    )


def _hash_or_null(name: str) -> Column:
    value = as_column(name)
    return F.when(F.isnotnull(value), F.xxhash64(value))


def _estimate_column_quantiles(
    numeric_df: DataFrame, levels_pct: Sequence[int]
) -> DataFrame:
    """Return a quantile `estimate` per column (`metric`) and `level_pct`. All-null columns produce no rows."""
    probabilities = [level / 100 for level in levels_pct]
    findings = [
        {
            "metric": name,
            "value_count": F.count(name),
            "estimates": F.percentile_approx(name, probabilities, _QUANTILE_ACCURACY),
        }
        for name in numeric_df.columns
    ]
    estimates_by_level = F.map_from_arrays(F.lit(list(levels_pct)), "estimates")
    return (
        aggregate_findings(numeric_df, findings)
        .select(
            "metric",
            "value_count",
            F.explode(estimates_by_level).alias("level_pct", "estimate"),
        )
        .select("metric", "level_pct", "value_count", "estimate")
    )
