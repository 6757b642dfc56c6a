"""Checksums of operator output, used to compare two runs or to validate a run against its input."""

import zlib
from collections.abc import Iterable
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roadmart.llm import chat_template
from roadmart.llm.batches import Batches, apply_arrow_udf

_CONVERSATION_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "rewrites_history": pa.bool_(),
    }
)


def compute_token_digests(tokens_df: DataFrame) -> DataFrame:
    """Replace `ids` in the output of `read_tokens` with `ids_crc32`, their CRC-32 as little-endian 32-bit integers."""

    def compute_crc32(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in id_lists],
            pa.int64(),
        )

    return tokens_df.withColumn(
        "ids_crc32", apply_arrow_udf(tokens_df, compute_crc32, "bigint", F.col("ids"))
    ).drop("ids")


def compute_conversation_digests(parts_df: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's turns and loss text. Assumes the default template.

    Turns are parsed from `formatted` and hashed as role, line feed, text, line feed. The loss text is the unescaped
    text covered by the loss mask. Unsplit conversations are hashed without a shuffle. Digests cannot be merged, so
    the parts of a split conversation are streamed in order through a single task.
    """
    sorted_parts_df = (
        parts_df.where(~F.col("is_whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    combined_df = parts_df.where("is_whole").union(sorted_parts_df)
    return combined_df.mapInArrow(
        _digest_conversations, from_arrow_schema(_CONVERSATION_DIGEST_SCHEMA)
    )


def _digest_conversations(batches: Batches) -> Batches:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        {"conv_id": conv_id} | _digest_conversation(conv_parts)
        for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
    )
    for digest_batch in batched(digests, 10_000):
        yield pa.RecordBatch.from_pylist(
            list(digest_batch), _CONVERSATION_DIGEST_SCHEMA
        )


def _digest_conversation(parts: Iterable[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    totals = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for part in parts:
        formatted = part["formatted"]
        for role, text in chat_template.parse_turns(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for span in filter(itemgetter("loss"), part["turns"]):
            loss_text = chat_template.unescape(
                formatted[span["text_start"] : span["text_end"]]
            )
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(formatted)
        totals["rewrites_history"] |= part["rewrites_history"]
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
