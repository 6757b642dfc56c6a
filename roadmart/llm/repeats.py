"""Exact substring deduplication using a suffix array sharded by minimizer.

1. Split texts into segments, so that identical windows of `min_bytes` always map to the same bucket (`minimizers`).
2. Shuffle only hashes to find buckets that may contain a duplicate window, and extract only those buckets' segments.
3. Deduplicate segments into one row with a count, so even a passage in a third of all documents is sorted once.
4. Sort each bucket's suffixes and scan them for maximal repeats (`suffix_array`).
5. Split buckets with too many distinct segments again using a longer gram. At the last level the gram is the whole
   window and a bucket holds one string, so no task ever processes an unbounded group.

Repeats are verified against the actual bytes, so minimizer collisions cost time but do not affect the result.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.llm.arrays import flatten_bytes
from roadmart.llm.batches import (
    Batches,
    apply_arrow_udf,
    to_list_array,
    to_struct_array,
    rebatch_by_key,
)
from roadmart.llm.documents import (
    bind_once,
    null_to_empty,
    row_key,
    unused_column_name,
    join_results,
)
from roadmart.llm.minimizers import split_into_segments
from roadmart.llm.repeat_extension import extend_repeats
from roadmart.llm.steps import Store, stored_steps
from roadmart.llm.suffix_array import find_repeats
from roadmart.sources.scratch import materialize

MIN_BYTES = 200

# Buckets above roughly this many distinct segments are split again. Bounds task memory; the same bytes are removed.
BUCKET_SEGMENTS = 200

_SORT_BATCH_SIZE = 100
_SEGMENTS_TYPE = (
    "array<struct<start: int, length: int, bucket: bigint, periodic: boolean>>"
)


def find_repeat_groups(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return `group_id`, `length`, `doc_id` and `start` for each occurrence of a maximal repeat of `min_bytes` or more.

    Offsets are zero-based UTF-8 byte positions, and `group_id` is a hash of the repeated bytes. The groups cover every
    repeated byte. A repeat that only concatenates more frequent repeats may be omitted, as may overlapping occurrences
    within periodic text. Null and empty texts have no repeats, and duplicate rows each get their own occurrences.
    """
    with stored_steps(docs.sparkSession) as store:
        occurrences = store(
            _find_occurrences(docs, min_bytes, store, nested=True).distinct()
        )
        extended = materialize(
            extend_repeats(occurrences, _to_keyed_texts(docs), store)
        )
    keys = docs.select(row_key().alias("key"), "doc_id")
    return keys.join(extended, "key").select("group_id", "length", "doc_id", "start")


def mark_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Mark each byte covered by a substring of `min_bytes` that also occurs elsewhere in this or another document.

    Adds `spans` (maximal covered ranges, as UTF-8 byte offsets `start` and `end`) and `kept` (the remaining bytes).
    All occurrences are marked, including the first, and matches never cross documents. Null text is treated as empty,
    a null `doc_id` gets no special handling, and duplicate rows are separate documents that match each other. Texts
    are never truncated.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        spans = F.coalesce(result["spans"], F.array())
        return {
            "spans": spans,
            "kept": bind_once(
                _text_bytes(), lambda data: _remove_spans(data, spans)
            ).cast("binary"),
        }

    return join_results(docs, _find_repeat_spans(docs, min_bytes), build_columns)


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, length_column: str | None = None
) -> DataFrame:
    """Remove the spans found by `mark_repeats` from `text`, and drop documents that become empty.

    Partially covered characters are removed entirely to keep texts valid UTF-8, and `length_column` is set to the new
    character count. Documents without repeats, including those with a null or empty text, are unchanged.
    """
    emptied_col = unused_column_name(docs) + "emptied"

    def build_columns(result: Column) -> dict[str, Column]:
        remaining = bind_once(
            _text_bytes(),
            lambda data: _remove_spans(
                data, _align_to_char_boundaries(data, result["spans"])
            ),
        )
        new_values = {"text": remaining} | (
            {length_column: F.length(remaining)} if length_column else {}
        )
        updates = {
            name: F.when(result.isNull(), F.col(name)).otherwise(value)
            for name, value in new_values.items()
        }
        return updates | {emptied_col: result.isNotNull() & (remaining == "")}

    return (
        join_results(docs, _find_repeat_spans(docs, min_bytes), build_columns)
        .filter(~F.col(emptied_col))
        .drop(emptied_col)
    )


def _text_bytes() -> Column:
    return null_to_empty().cast("binary")


def _to_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        row_key().alias("key"),
        _text_bytes().alias("bytes"),
        F.lit(1).cast("bigint").alias("copies"),
    )


def _owner() -> Column:
    """Hash `key` to a compact join key. Among billions of texts a few collide and also receive each other's `cuts`."""
    return F.xxhash64("key")


def _gram_sizes(window: int) -> list[int]:
    """Return the gram size per level. A third of the window rarely matches by chance but still gives long segments."""
    if window < 1:
        raise ValueError("min_bytes must be positive")
    return sorted({max(1, window // 3), window - window // 10, window})


def _find_repeat_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Compute and materialize the `spans` of each `key` that has repeats."""
    with stored_steps(docs.sparkSession) as store:
        return materialize(
            _merge_spans(_find_occurrences(docs, min_bytes, store, nested=False))
        )


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent occurrences into `spans` for each `key`."""
    intervals = F.collect_set(
        _span_struct(F.col("start"), F.col("start") + F.col("length"))
    )
    sorted_bounds = occurrences.groupBy("key").agg(
        *(F.sort_array(intervals[name]).alias(name) for name in ("start", "end"))
    )
    # With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    starts = F.filter(
        "start", lambda start, i: (i == 0) | (start > F.get("end", i - 1))
    )
    ends = F.filter(
        "end", lambda end, i: (i == F.size("end") - 1) | (F.get("start", i + 1) > end)
    )
    return sorted_bounds.select(
        "key", F.zip_with(starts, ends, _span_struct).alias("spans")
    )


def _span_struct(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans into a string."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(parts, "")


def _align_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Expand each span outward to the nearest UTF-8 character boundaries."""

    def find_boundary(position: Column, direction: int) -> Column:
        candidates = F.sequence(position, position + 3 * direction)
        return F.get(
            F.filter(
                candidates,
                lambda pos: ~F.substring(data, pos + 1, 1).between(b"\x80", b"\xbf"),
            ),
            0,
        )

    return F.transform(
        spans,
        lambda span: _span_struct(
            find_boundary(span["start"], -1), find_boundary(span["end"], 1)
        ),
    )


def _find_occurrences(
    docs: DataFrame, window: int, store: Store, nested: bool
) -> DataFrame:
    """Return `key`, `start`, `length` and `group_id` for each occurrence of a repeat that is maximal in its bucket."""
    gram, *longer_grams = _gram_sizes(window)
    texts = (
        _to_keyed_texts(docs)
        .filter(F.length("bytes") >= window)
        .withColumn("owner", _owner())
    )
    candidates = texts.join(
        _find_candidate_segments(texts, window, gram, store), "owner"
    )
    return _search_segments(candidates, window, longer_grams, store, nested)


def _with_segments(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Add a `cuts` column listing all segment ranges of each text's `bytes`."""

    def segment_texts(values: pa.Array) -> pa.Array:
        text_idx, start, length, bucket, periodic = split_into_segments(
            *flatten_bytes(values), window, gram
        )
        fields = {
            "start": start.astype(np.int32),
            "length": length.astype(np.int32),
            "bucket": bucket,
        }
        return to_list_array(
            to_struct_array(**fields, periodic=periodic),
            np.searchsorted(text_idx, np.arange(len(values) + 1)),
        )

    return texts.withColumn(
        "cuts", apply_arrow_udf(texts, segment_texts, _SEGMENTS_TYPE, F.col("bytes"))
    )


def _find_candidate_segments(
    texts: DataFrame, window: int, gram: int, store: Store
) -> DataFrame:
    """Return the `cuts` that may contain a repeat for each `owner`. Shuffles one row per segment in the corpus."""
    with stored_steps(texts.sparkSession) as temp_store:
        segments = temp_store(
            _with_segments(texts, window, gram).select(
                "owner", "copies", F.inline_outer("cuts")
            )
        )
        buckets = segments.groupBy("bucket").agg(
            ((F.sum("copies") > 1) | F.bool_or("periodic")).alias("is_shared")
        )
        candidates = segments.join(
            temp_store(buckets.filter("is_shared")), "bucket", "left_semi"
        ).groupBy("owner")
        return store(
            candidates.agg(
                F.sort_array(
                    F.collect_set(F.struct("start", "length", "bucket"))
                ).alias("cuts")
            )
        )


def _search_segments(
    texts: DataFrame,
    window: int,
    longer_grams: Sequence[int],
    store: Store,
    nested: bool,
) -> DataFrame:
    """Find repeat occurrences within each text's `cuts`. `texts` must also have `key`, `bytes` and `copies`."""
    segments = store(_extract_segments(texts))
    bucket_sizes = segments.groupBy("bucket").agg(
        F.approx_count_distinct("segment", rsd=0.2).alias("segments")
    )
    skewed = (
        store(bucket_sizes.filter(F.col("segments") > BUCKET_SEGMENTS))
        if longer_grams
        else None
    )
    if skewed is None or skewed.isEmpty():
        matches = _scan_buckets(_deduplicate_segments(segments), window, nested)
    else:
        small, large = (
            _deduplicate_segments(segments.join(skewed, "bucket", how))
            for how in ("left_anti", "left_semi")
        )
        skewed_matches = _search_segments(
            _with_segments(large, window, longer_grams[0]),
            window,
            longer_grams[1:],
            store,
            nested,
        )
        if not nested:
            # Merge first to avoid joining many short matches to every copy of a segment.
            skewed_matches = (
                _merge_spans(skewed_matches)
                .select("key", F.inline("spans"))
                .selectExpr("key", "start", "end - start", "NULL")
            )
        matches = _scan_buckets(small, window, nested).union(skewed_matches)
    joined = segments.join(
        store(matches).withColumnsRenamed({"key": "segment", "start": "offset"}),
        "segment",
    )
    return joined.select(
        "key", (F.col("start") + F.col("offset")).alias("start"), "length", "group_id"
    )


def _extract_segments(texts: DataFrame) -> DataFrame:
    """Explode `cuts` into segments with their position, `bucket`, `bytes` and a `segment` id based on the last two."""
    content = F.substring("bytes", F.col("start") + 1, F.col("length"))
    segment_id = F.concat_ws(":", "bucket", F.xxhash64(content))
    # The arrays are never empty. With plain `inline`, Spark would evaluate each a second time to check that.
    exploded = texts.select("key", "bytes", "copies", F.inline_outer("cuts"))
    # After an `owner` hash collision, a range from another text may be out of bounds for this one.
    in_bounds = exploded.filter(F.col("start") + F.col("length") <= F.length("bytes"))
    return in_bounds.select(
        "key",
        "start",
        "bucket",
        "copies",
        content.alias("bytes"),
        segment_id.alias("segment"),
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return the distinct segments as texts keyed by segment id, summing their `copies`."""
    return segments.groupBy(F.col("segment").alias("key"), "bucket", "bytes").agg(
        F.sum("copies").alias("copies")
    )


def _scan_buckets(segments: DataFrame, window: int, nested: bool) -> DataFrame:
    by_bucket = segments.repartition("bucket").sortWithinPartitions("bucket")
    schema = "key string, start int, length int, group_id bigint"
    return by_bucket.mapInArrow(
        partial(_scan_batches, window=window, nested=nested), schema
    )


def _scan_batches(batches: Batches, window: int, nested: bool) -> Batches:
    for segments in rebatch_by_key(batches, "bucket", _SORT_BATCH_SIZE):
        data, offsets = flatten_bytes(segments["bytes"])
        matches = find_repeats(
            data, offsets, segments["copies"].to_numpy(), window, nested
        )
        ranges = zip(
            (offsets[matches.segment] + matches.offset).tolist(),
            matches.length.tolist(),
            strict=True,
        )
        group_ids = [
            xxhash.xxh3_64_intdigest(data[start : start + length])
            for start, length in ranges
        ]
        yield pa.record_batch(
            {
                "key": segments["key"].take(matches.segment),
                "start": matches.offset.astype(np.int32),
                "length": matches.length.astype(np.int32),
                "group_id": np.array(group_ids, np.uint64).view(np.int64),
            }
        )
