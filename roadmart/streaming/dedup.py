"""Streaming deduplication without a watermark, so duplicates are dropped however late they arrive."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate on `key_cols` over the lifetime of the stream.

    Spark's streaming deduplication has no map-side step and would send all rows of a hot key to one task. To limit
    skew, duplicates are first dropped within each Arrow batch; only the key columns leave the JVM for that step.
    """
    is_first = F.arrow_udf(_is_first_in_batch, "boolean").asNondeterministic()
    return stream_df.filter(is_first(F.struct(*key_cols))).dropDuplicates(
        list(key_cols)
    )


def _is_first_in_batch(keys: pa.Array) -> pa.Array:
    key_table = pa.Table.from_struct_array(keys)
    row_indices = np.arange(len(key_table))
    grouped = key_table.append_column("_place", [row_indices]).group_by(
        key_table.column_names, use_threads=False
    )
    return pa.array(
        np.isin(row_indices, grouped.aggregate([("_place", "min")])["_place_min"])
    )
