"""Helpers for document DataFrames: null-safe text access, row keys, and joining results back to documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_to_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def row_key() -> Column:
    """Return a deterministic, non-null join key, shared only by rows with the same `doc_id` and `text`."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text"))


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    return "_" * (1 + max(map(len, df.columns)))


def join_results(
    docs_df: DataFrame,
    results_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join `results_df` on the row key and add the columns returned by `build_columns`.

    `build_columns` receives the matching row as a struct, or null if there is no match. `results_df` must be
    materialized with one row per `key`. Spark then knows its size, broadcasts it only if it is small, and can
    otherwise split partitions skewed by duplicate documents.
    """
    temp_col = unused_column_name(docs_df)
    joined_df = docs_df.join(
        results_df.select(F.struct("*").alias(temp_col)),
        row_key() == F.col(temp_col)["key"],
        "left",
    )
    return joined_df.withColumns(build_columns(F.col(temp_col))).drop(temp_col)


def filter_by_key(docs_df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Keep (`left_semi`) or drop (`left_anti`) documents whose row key is a `key` in the materialized `keys_df`."""
    temp_col = unused_column_name(docs_df)
    return docs_df.join(
        keys_df.select(F.col("key").alias(temp_col)), row_key() == F.col(temp_col), how
    )


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once per row even if `func` references it for every array element."""
    return F.transform(F.array(expr), lambda x: func(x))[0]


def with_struct_fields(docs_df: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct into columns, evaluating it once per row regardless of downstream use."""
    temp_col = unused_column_name(docs_df)
    # Spark inlines a projected expression into every filter that references it, but never inlines a generator.
    exploded_df = docs_df.withColumn(temp_col, F.explode_outer(F.array(struct)))
    return exploded_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in exploded_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
