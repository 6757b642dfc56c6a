"""Idempotent, key-based merges into the tables of a layer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.operators.joins import size_aware_join
from roadmart.sources import files
from roadmart.sources.layers import Layer

# Up to this many keys are pushed down as an IN list, to use file statistics, dictionaries and Bloom filters.
MAX_IN_LIST_KEYS = 200


def semi_join_on_key(table_df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of a stored table whose non-null `key` occurs in `keys_df`, which must be materialized.

    Small key sets are pushed down as an IN list and large ones as a range filter, so the scan can skip data.
    """
    key_values = [
        row[0] for row in keys_df.select(key).distinct().take(MAX_IN_LIST_KEYS + 1)
    ]
    if len(key_values) <= MAX_IN_LIST_KEYS:
        return table_df.filter(F.col(key).isin(key_values))
    in_range = table_df.filter(
        F.col(key).between(*keys_df.agg(F.min(key), F.max(key)).first())
    )
    return _filter_by_keys(in_range, keys_df, key, "left_semi")


def anti_join_on_key(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` does not occur in `keys_df`, which must be stored or materialized."""
    return _filter_by_keys(rows, keys_df, key, "left_anti")


def _filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: str, how: str
) -> DataFrame:
    # The hint adds a shuffle between the aggregate and the join, so Spark can still split a hot key of `rows`.
    return size_aware_join(
        rows, keys_df.select(key).distinct().hint("rebalance"), [key], how
    ).select(rows.columns)


def append_new_rows(
    layer: Layer, table: str, rows: DataFrame, key: str, partition_by: str | None = None
) -> None:
    """Append the rows whose unique `key` is not already in the table."""
    if table in layer:
        existing_keys = semi_join_on_key(
            layer.read(table, rows.schema).select(key), rows, key
        )
        rows = rows.join(existing_keys, key, "left_anti").select(rows.columns)
    layer.append(table, rows, partition_by, [key])


def upsert(
    layer: Layer,
    table: str,
    rows: DataFrame,
    keys: Sequence[str],
    partition_by: str | None = None,
    dropped: DataFrame | None = None,
) -> None:
    """Replace all stored rows for each key in `rows` across partitions, insert new keys and delete keys in `dropped`.

    The first of `keys` is the merge key; the others support later lookups. Only files containing a changed key are
    rewritten, so new keys cost no more than an append. `rows` must have the table's columns and be materialized.
    """
    key, affected_files = keys[0], []
    changed_keys = (
        rows.select(key)
        if dropped is None
        else rows.select(key).union(dropped.select(key))
    )
    if table in layer:
        existing_keys = layer.read(table, rows.schema).select(
            key, "_metadata.file_path"
        )
        matches = (
            semi_join_on_key(existing_keys, changed_keys, key)
            .select("file_path")
            .distinct()
            .collect()
        )
        affected_files = files.relative_paths(
            layer.spark, layer.path(table), [row.file_path for row in matches]
        )
    if affected_files:
        reader = layer.spark.read.schema(rows.schema).option(
            "basePath", layer.path(table)
        )
        existing_rows = reader.parquet(
            *(f"{layer.path(table)}/{path}" for path in affected_files)
        )
        rows = rows.unionByName(anti_join_on_key(existing_rows, changed_keys, key))
    layer.replace_files(table, affected_files, rows, partition_by, keys)
