"""Exact counts of distinct accidents.

The input has one row per person record, with the accident's `id` and a boolean `fatal`, or is the result of
`collapse_duplicates`. The output has, per group, `accidents` (distinct ids), `fatal_accidents` (those with a fatal row
in the group) and `involved` (record count).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.functions.columns import ColumnOrName, sum_if, sum_or_zero


def collapse_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on `columns`, recording the number of original rows in `copies`."""
    return df.groupBy(*columns).agg(F.count("*").alias("copies"))


def get_row_weight(df: DataFrame) -> Column:
    """Return the number of records each row represents: `copies` if present, otherwise 1."""
    return F.col("copies") if "copies" in df.columns else F.lit(1)


def count_rows_by_group(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Count total records (`involved`) and fatal records (`fatal_rows`) per group."""
    weight = get_row_weight(df)
    agg_exprs = sum_or_zero(weight).alias("involved"), sum_if(
        F.col("fatal"), weight
    ).alias("fatal_rows")
    return df.groupBy(*keys).agg(*agg_exprs)


def count_accidents(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count distinct accidents grouped by `keys`. The first shuffle includes `id` to avoid skew from large groups."""
    accidents = _aggregate_by_accident(df, keys)
    return accidents.groupBy(*keys).agg(
        F.count("*").alias("accidents"),
        F.count_if("fatal").alias("fatal_accidents"),
        sum_or_zero("involved").alias("involved"),
    )


def preaggregate_accidents(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Pre-aggregate accidents so that overlapping groups can count them without duplicating each accident per group.

    `dimensions` names coarse-grained columns, such as year and state, that determine group membership. Each
    combination of their values is a cell, and accidents with identical per-cell aggregates share a `footprint`.
    Returns one row per footprint and cell, with the footprint's number of `accidents`. Replicate each row for every
    group that includes its cell, then call `count_preaggregated_accidents`.
    """
    cells = F.sort_array(F.collect_list(F.struct(*dimensions, "fatal", "involved")))
    return (
        _aggregate_by_accident(df, dimensions)
        .groupBy("id")
        .agg(cells.alias("cells"))
        .groupBy("cells")
        .agg(F.min("id").alias("footprint"), F.count("*").alias("accidents"))
        .select("footprint", "accidents", F.inline("cells"))
    )


def count_preaggregated_accidents(
    preaggregated_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the same result as `count_accidents` from `preaggregate_accidents` rows that have the grouping `keys`."""
    accident_count = F.col("accidents")
    return (
        preaggregated_df.groupBy(*keys, "footprint", "accidents")
        .agg(F.bool_or("fatal").alias("fatal"), F.sum("involved").alias("involved"))
        .groupBy(*keys)
        .agg(
            F.sum(accident_count).alias("accidents"),
            sum_if(F.col("fatal"), accident_count).alias("fatal_accidents"),
            F.sum(accident_count * F.col("involved")).alias("involved"),
        )
    )


def _aggregate_by_accident(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys, "id").agg(
        F.bool_or("fatal").alias("fatal"), F.sum(get_row_weight(df)).alias("involved")
    )
