"""Parse CSV files stored in a binary column, each with its own header.

Files are read in two steps. The first only splits each file into chunks at record boundaries, which is about as fast as
reading its bytes. Spark then rebalances the chunks across the cluster, and the second step parses them. This avoids
skew: a file that holds much of the data is still parsed, cleaned and written by many tasks.
"""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from roadmart.layouts import RAW_COLUMNS
from roadmart.sources.csv_text import Records, split_csv
from roadmart.sources.drift import resolve_source_column

PIECE_BYTES = 2**20

CHUNK_SCHEMA = pa.schema(
    {"header": pa.list_(pa.string()), "piece_no": pa.int32(), "text": pa.binary()}
)

_RAW_ARROW_SCHEMA = pa.schema(dict.fromkeys(RAW_COLUMNS, pa.string()))

# Limits memory usage per task.
_CHUNKS_PER_BATCH = 16


def decode_csv(files_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Parse the CSV files in `content` into one row per record, with the key columns `keep`, then the raw columns.

    Columns are matched by header name or alias. Unknown columns are dropped; missing columns and empty fields are null.
    """
    contents_df = files_df.select(*keep, "content")
    chunks_df = map_contents(
        contents_df,
        lambda content: split_csv(io.BytesIO(content), PIECE_BYTES),
        CHUNK_SCHEMA,
    )
    return decode_chunks(chunks_df, keep)


def map_contents(
    files_df: DataFrame,
    read_fn: Callable[[bytes | None], Iterable[dict]],
    result_schema: pa.Schema,
) -> DataFrame:
    """Flat-map `read_fn` over the `content` column, replacing it with the columns in `result_schema`."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = (
                (i, result)
                for i, content in enumerate(batch["content"])
                for result in read_fn(content.as_py())
            )
            for result_group in batched(results, _CHUNKS_PER_BATCH):
                row_indices, values = zip(*result_group, strict=True)
                result_batch = pa.RecordBatch.from_pylist(list(values), result_schema)
                yield _concat_columns(
                    batch.drop_columns("content").take(list(row_indices)), result_batch
                )

    return files_df.mapInArrow(
        read_batches, _extend_schema(files_df.drop("content").schema, result_schema)
    )


def decode_chunks(
    chunks_df: DataFrame, keep: Sequence[str], metadata_cols: Sequence[str] = ()
) -> DataFrame:
    """Rebalance chunks across partitions, regardless of source file, and parse them into `keep` and the raw columns.

    If `metadata_cols` is given, each file also gets one metadata row whose raw columns are null. The metadata columns
    are populated only in that row.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _CHUNKS_PER_BATCH):
                yield _decode_batch(
                    batch[start : start + _CHUNKS_PER_BATCH], keep, metadata_cols
                )

    rebalanced_df = chunks_df.hint("rebalance", *map(F.col, [*keep, "piece_no"]))
    return rebalanced_df.mapInArrow(
        decode_batches,
        _extend_schema(
            chunks_df.select(*keep, *metadata_cols).schema, _RAW_ARROW_SCHEMA
        ),
    )


def _decode_batch(
    chunks: pa.RecordBatch, keep: Sequence[str], metadata_cols: Sequence[str]
) -> pa.RecordBatch:
    headers, texts = (
        chunks[name].to_numpy(zero_copy_only=False) for name in ("header", "text")
    )
    parsed = [
        _parse_raw_records(header.tolist(), text)
        for header, text in zip(headers, texts, strict=True)
    ]
    first_chunk_indices = np.flatnonzero(
        (chunks["piece_no"].to_numpy() == 0) & bool(metadata_cols)
    )
    null_records = pa.record_batch(
        [pa.nulls(len(first_chunk_indices), pa.string())] * len(RAW_COLUMNS),
        schema=_RAW_ARROW_SCHEMA,
    )
    chunk_indices = np.concatenate(
        [first_chunk_indices, np.repeat(np.arange(len(parsed)), list(map(len, parsed)))]
    )
    metadata_indices = pa.array(
        chunk_indices, mask=np.arange(len(chunk_indices)) >= len(first_chunk_indices)
    )
    file_cols = {
        name: chunks[name].take(chunk_indices if name in keep else metadata_indices)
        for name in (*keep, *metadata_cols)
    }
    return _concat_columns(
        pa.record_batch(file_cols), pa.concat_batches([null_records, *parsed])
    )


def _parse_raw_records(header: list[str], text: bytes) -> pa.RecordBatch:
    source_cols = (resolve_source_column(column, header) for column in RAW_COLUMNS)
    column_indices = [
        header.index(source) if source else None for source in source_cols
    ]
    return pa.record_batch(
        Records(text).columns(column_indices), schema=_RAW_ARROW_SCHEMA
    )


def _extend_schema(schema: StructType, extra_fields: pa.Schema) -> StructType:
    return StructType([*schema.toNullable(), *from_arrow_schema(extra_fields)])


def _concat_columns(left: pa.RecordBatch, right: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        [*left.columns, *right.columns], names=[*left.schema.names, *right.schema.names]
    )
