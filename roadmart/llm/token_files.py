"""Read and write a tokenized corpus as ORC files sorted by ascending `doc_id`.

`documents/` has one file per shard (a `doc_id` range) and one row per document. ORC run-length encodes the integers and
splits each file into stripes that tasks read in parallel. The row index and a Bloom filter on `doc_id` let lookups skip
files, stripes and row groups. `shards/` is written last and records each shard's global token offset, so tasks only
compute offsets within their own shard.
"""

from collections.abc import Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadmart.llm.batches import Batches, limit_arrow_batch_size, to_list_array
from roadmart.llm.documents import null_to_empty
from roadmart.llm.word_encoder import WordEncoder

_DOCUMENT_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
)
_SHARD_SCHEMA = "shard int, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint, start bigint"


def write_tokens(
    docs: DataFrame,
    corpus_dir: str,
    tokenizer_file: str,
    end_id: int,
    stripe_bytes: int = 2**24,
    row_index_stride: int = 1_000,
) -> None:
    """Tokenize each full text without special tokens, append `end_id`, and write the token ids to a new `corpus_dir`.

    Null or empty text produces only `end_id`. Null `doc_id` values sort first, ties are broken by a hash of the text,
    and duplicate rows are kept. Other columns are ignored, and empty input produces an empty corpus. An existing
    corpus is never overwritten. `tokenizer_file` is read on the driver.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        null_to_empty().alias("text"),
        F.xxhash64(null_to_empty()).alias("tie"),
        # Salt with the input partition id so that even identical rows can be spread across shards.
        F.spark_partition_id().alias("origin"),
    )
    sorted_df = texts.repartitionByRange(
        "doc_id", "tie", "origin"
    ).sortWithinPartitions("doc_id", "tie")
    sharded_df = sorted_df.select(
        "doc_id", F.spark_partition_id().alias("shard"), "text"
    )
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 1_000,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded_df = sharded_df.mapInArrow(
        partial(_encode_shard, shared=broadcast, end_id=end_id), _DOCUMENT_SCHEMA
    )
    encoded_df.write.options(**orc_options).orc(f"{corpus_dir}/documents")
    _summarize_shards(_scan_documents(spark, corpus_dir)).write.orc(
        f"{corpus_dir}/shards"
    )


def read_tokens(
    spark: SparkSession, corpus_dir: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read each document's `doc_id`, `start` (its global token offset), `n_tokens` and `ids`.

    If `doc_ids` is given, return only those documents, using predicate pushdown to skip data that cannot match.
    """
    documents = _scan_documents(spark, corpus_dir)
    if doc_ids is not None:
        documents = documents.filter(F.col("doc_id").isin(list(doc_ids)))
    # Safe to broadcast: there is at most one shard per shuffle partition.
    joined_df = documents.join(
        F.broadcast(read_shards(spark, corpus_dir).select("shard", "start")), "shard"
    )
    return joined_df.select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids"
    )


def read_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read each shard's metadata: its `doc_id` range, document and token counts, and global token offset (`start`)."""
    return spark.read.schema(_SHARD_SCHEMA).orc(f"{corpus_dir}/shards")


def _scan_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return spark.read.schema(_DOCUMENT_SCHEMA).orc(f"{corpus_dir}/documents")


def _summarize_shards(documents: DataFrame) -> DataFrame:
    shards = documents.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return shards.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    )


def _encode_shard(batches: Batches, shared: Broadcast, end_id: int) -> Batches:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    encoder = shared.value.setdefault(
        "encoder", WordEncoder(shared.value["definition"])
    )
    tokens_written = 0
    for batch in batches:
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": batch["shard"],
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_list_array(ids, offsets),
            }
        )
        tokens_written += offsets[-1]
