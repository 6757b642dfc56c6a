"""Near-duplicate detection using SimHash fingerprints, bucketed by the anchors of a covering code.

Fingerprints are deduplicated first. Each is assigned to its home anchor as a "host" row and to nearby anchors as a
"guest" (probe) row (`anchor_code`). Hosts are compared with guests per anchor, emitting only a spanning forest of the
matches. Skewed anchors are salted into host-by-guest tiles, so no task processes an unbounded group.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.llm.anchor_code import GOLAY_23, HAMMING_7, HAMMING_15, AnchorCode
from roadmart.llm.arrays import slice_by_size, expand_ranges
from roadmart.llm.batches import Batches, apply_arrow_udf, rebatch_by_key
from roadmart.llm.components import LINK_SCHEMA, find_component_roots, build_star_edges
from roadmart.llm.documents import filter_by_key, null_to_empty, row_key
from roadmart.operators.joins import get_shuffle_partitions
from roadmart.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Codes with 2**24, 2**28 and 2**35 anchors. More anchors mean more probes but fewer comparisons, so each code is keyed
# by the minimum number of distinct fingerprints it is used for. All of them find the same matches.
ANCHOR_CODES = {
    0: (GOLAY_23, GOLAY_23),
    2**30: (GOLAY_23, GOLAY_23, HAMMING_7),
    2**34: (GOLAY_23, GOLAY_23, HAMMING_15),
}

# Approximate maximum number of host rows, and of guest rows, per tile.
TILE_ROWS = 4_096

_SEED = 42
_HASH_BATCH_SIZE = 2**16
_ANCHOR_BATCH_SIZE = 2**10
_COMPARE_BATCH_SIZE = 2**18


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's `doc_id`, 64-bit `fingerprint` and `component_id` (its connected component's minimum id).

    Fingerprints are linked if their Hamming distance is at most `max_distance`. A null or blank text has fingerprint 0
    and is linked as usual. Duplicate rows are preserved. Documents with a null id are linked too, but `component_id`
    is null only if every id in the component is null. Texts are never truncated.
    """
    clusters = _assign_duplicate_classes(docs, shingle_words, max_distance)
    return clusters.select(
        "doc_id", "fingerprint", F.col("head.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component of `near_duplicate_classes`, with all its columns.

    The row with the smallest `doc_id` is kept, ordering nulls last. Ties are broken by a hash of the text, then by the
    remaining columns.
    """
    is_head = (F.col("key") == F.col("head.key")).alias("is_head")
    key_counts = (
        _assign_duplicate_classes(docs, shingle_words, max_distance)
        .groupBy("key", is_head)
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter(~F.col("is_head") | (F.col("count") > 1))
    )
    unique_docs = filter_by_key(docs, duplicate_keys, "left_anti")
    tied_heads = duplicate_keys.filter("is_head")
    if tied_heads.isEmpty():
        return unique_docs
    rows = filter_by_key(docs, tied_heads, "left_semi").select(
        row_key().alias("key"), F.struct("*").alias("row")
    )
    return unique_docs.union(
        rows.groupBy("key")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a UTF-8 text as a signed integer: the bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than a shingle forms one shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _HASH_BATCH_SIZE):
        shifted_words = (
            words[start + offset : start + offset + _HASH_BATCH_SIZE]
            for offset in range(width)
        )
        shingles = map(b" ".join, zip(*shifted_words, strict=False))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges connecting all distinct fingerprints within `max_distance` bits, without listing every pair."""
    n_fingerprints = fingerprints.count()
    codes = ANCHOR_CODES[
        max(threshold for threshold in ANCHOR_CODES if threshold <= n_fingerprints)
    ]
    assign_anchors = partial(_assign_anchors, code=AnchorCode(codes, max_distance))
    schema = "anchor bigint, fingerprint bigint, is_host boolean"

    # The sample is only used to size the tiles. A full tile contributes about 64 sampled rows.
    fraction = min(1.0, 64 / TILE_ROWS)
    sampled = (
        fingerprints.select("fingerprint")
        .sample(fraction, _SEED)
        .mapInArrow(assign_anchors, schema)
    )
    sides = {"hosts": F.col("is_host"), "guests": ~F.col("is_host")}
    salt_counts = {
        name: F.ceil(F.count_if(condition) / (fraction * TILE_ROWS))
        for name, condition in sides.items()
    }
    anchor_salts = sampled.groupBy("anchor").agg(
        *(count.alias(name) for name, count in salt_counts.items())
    )
    skewed = materialize(anchor_salts.filter(F.greatest(*sides) > 1))

    # An explicit partition count stops Spark from coalescing partitions whose rows are about to fan out.
    anchored = (
        fingerprints.select("fingerprint")
        .repartition(get_shuffle_partitions(fingerprints), "fingerprint")
        .mapInArrow(assign_anchors, schema)
    )
    by_tile = (
        _assign_tiles(anchored.join(skewed, "anchor", "left"))
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return by_tile.mapInArrow(
        partial(_compare_fingerprints, max_distance=max_distance), LINK_SCHEMA
    )


def _assign_duplicate_classes(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's `key`, `doc_id`, `fingerprint` and `head` (its cluster representative's key and id)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    simhash = apply_arrow_udf(
        docs, compute_fingerprints, "bigint", null_to_empty().cast("binary")
    )
    hashed_docs = materialize(
        docs.select(row_key().alias("key"), "doc_id", simhash.alias("fingerprint"))
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "key")
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("head"))
    )

    roots = find_component_roots(
        link_fingerprints(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = fingerprints.join(roots, "fingerprint", "left")
    members = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    heads = materialize(members.groupBy("root").agg(F.min("head").alias("head")))
    return hashed_docs.join(members.drop("head").join(heads, "root"), "fingerprint")


def _assign_tiles(anchored: DataFrame) -> DataFrame:
    """Salt each row on its own side and replicate it to every salt of the other side. Null salt counts default to 1."""
    is_host, (host_salts, guest_salts) = F.col("is_host"), (
        F.greatest(name, F.lit(1)) for name in ("hosts", "guests")
    )
    salt = F.pmod(
        F.xxhash64("fingerprint"), F.when(is_host, host_salts).otherwise(guest_salts)
    )
    replicated = anchored.withColumn(
        "other",
        F.explode(
            F.sequence(F.lit(0), F.when(is_host, guest_salts).otherwise(host_salts) - 1)
        ),
    )
    tile = F.when(is_host, F.xxhash64("anchor", salt, "other")).otherwise(
        F.xxhash64("anchor", "other", salt)
    )
    return replicated.select(tile.alias("tile"), "fingerprint", "is_host")


def _assign_anchors(batches: Batches, code: AnchorCode) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), _ANCHOR_BATCH_SIZE):
            fingerprints = batch["fingerprint"].to_numpy()[
                start : start + _ANCHOR_BATCH_SIZE
            ]
            home_anchors, guest_indices, guest_anchors = code.anchors(fingerprints)
            yield pa.record_batch(
                {
                    "anchor": np.concatenate([home_anchors, guest_anchors]),
                    "fingerprint": np.concatenate(
                        [fingerprints, fingerprints[guest_indices]]
                    ),
                    "is_host": np.arange(len(home_anchors) + len(guest_anchors))
                    < len(home_anchors),
                }
            )


def _compare_fingerprints(batches: Batches, max_distance: int) -> Batches:
    for batch in rebatch_by_key(batches, "tile", _COMPARE_BATCH_SIZE):
        tiles, fingerprints, is_host = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        hosts = fingerprints[is_host]
        guests = fingerprints[~is_host]
        start, stop = (
            np.searchsorted(tiles[~is_host], tiles[is_host], side)
            for side in ("left", "right")
        )
        nodes = parents = hosts[:0]
        for chunk in slice_by_size(stop - start, _COMPARE_BATCH_SIZE):
            host_idx, guest_idx = expand_ranges(
                start[chunk], stop[chunk] - start[chunk]
            )
            left = hosts[chunk][host_idx]
            right = guests[guest_idx]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            nodes, parents = build_star_edges(
                np.concatenate([nodes, left[is_match]]),
                np.concatenate([parents, right[is_match]]),
            )
        yield pa.record_batch({"node": nodes, "parent": parents})
