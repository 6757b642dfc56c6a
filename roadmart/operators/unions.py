"""Helpers for unioning DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    unioned = first
    for df in others:
        unioned = unioned.unionByName(df, allowMissingColumns=True)
    return unioned


def labelled_union(dfs_by_name: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, adding the name of each row's source DataFrame as the leading column `label_col`."""
    return union_all(
        *(
            df.select(F.lit(name).alias(label_col), "*")
            for name, df in dfs_by_name.items()
        )
    )


def combine_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row without a cross join. Their column names must not overlap."""
    unioned = union_all(*single_row_dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))
