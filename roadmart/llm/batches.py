"""Helpers for running NumPy code in Spark tasks on Arrow batches of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.llm.arrays import slice_by_size, run_offsets

# Avoid a `type` statement: it is pickled by reference, and executors may not have this package installed.
Batches = Iterator[pa.RecordBatch]

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_CHUNK_SIZE = 2**21


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless a limit is already set. Results are unaffected.

    Text columns fill the default 64 MB batch, and both the JVM and Python hold several copies of it. Spark reads the
    setting at execution time, so it must remain set on the session.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "4m")


def apply_arrow_udf(
    df: DataFrame, func: Callable[..., pa.Array], return_type: str, *input_cols: Column
) -> Column:
    """Return a column for `df` that applies `func` to Arrow arrays, in chunks of a few MB of the first input.

    The first input must be a string, binary or array column without nulls. Individual values are never split.
    """

    def apply_in_chunks(*arrays: pa.Array) -> pa.Array:
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(arrays[0].type)
            else pc.binary_length
        )
        chunks = slice_by_size(length_fn(arrays[0]).to_numpy(), _CHUNK_SIZE)
        return pa.concat_arrays(
            [func(*(array[chunk] for array in arrays)) for chunk in chunks]
        )

    limit_arrow_batch_size(df.sparkSession)
    return F.arrow_udf(apply_in_chunks, return_type)(*input_cols)


def rebatch_by_key(batches: Batches, key: str, batch_size: int) -> Batches:
    """Rebatch input sorted by the integer `key` to about `batch_size` rows, keeping each key in a single batch."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        if len(buffer) > batch_size:
            offsets = run_offsets(buffer[key].to_numpy())
            *full_slices, last_slice = slice_by_size(np.diff(offsets), batch_size)
            yield from (
                buffer[offsets[groups.start] : offsets[groups.stop]]
                for groups in full_slices
            )
            buffer = buffer[offsets[last_slice.start] :]
    if buffer:
        yield buffer


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
