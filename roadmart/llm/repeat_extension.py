"""Extend repeats that are maximal within one bucket to repeats that are maximal across the corpus."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadmart.llm.steps import Store
from roadmart.operators.unions import union_all

# Bytes initially compared on each side of an occurrence, and the multiplier for groups that match up to that limit.
_INITIAL_SEARCH_BYTES = 2**10
_SEARCH_GROWTH_FACTOR = 2**5


def extend_repeats(occurrences: DataFrame, texts: DataFrame, store: Store) -> DataFrame:
    """Extend each repeat group in both directions while all its occurrences match, then deduplicate the groups.

    `occurrences` is materialized and has `key`, `start`, `length` and `group_id`. `texts` maps each `key` to `bytes`.
    """
    runs = store(_merge_overlapping_groups(occurrences, store))
    extensions = _compute_extensions(runs, texts, store)
    start = F.col("start") - F.col("left")
    length = F.col("left") + F.col("length") + F.col("right")
    extended = runs.join(extensions, "group_id").select(
        "key", start.alias("start"), length.alias("length")
    )
    content_hash = F.xxhash64(F.substring("bytes", F.col("start") + 1, F.col("length")))
    return (
        extended.join(texts, "key")
        .select(*extended.columns, content_hash.alias("group_id"))
        .distinct()
    )


def _compute_extensions(runs: DataFrame, texts: DataFrame, store: Store) -> DataFrame:
    """For each `group_id`, count the bytes to the `left` and `right` that match across all its occurrences."""
    resolved, max_bytes = [], _INITIAL_SEARCH_BYTES
    while True:
        extensions = store(
            _compute_bounded_extensions(runs.join(texts, "key"), max_bytes)
        )
        at_limit = F.greatest("left", "right") == max_bytes
        resolved.append(extensions.filter(~at_limit))
        if extensions.filter(at_limit).isEmpty():
            return union_all(*resolved)
        runs = runs.join(extensions.filter(at_limit), "group_id", "left_semi")
        max_bytes = max_bytes * _SEARCH_GROWTH_FACTOR


def _compute_bounded_extensions(runs_with_text: DataFrame, max_bytes: int) -> DataFrame:
    """Compute extensions up to `max_bytes`. The common prefix of a set of strings is that of its min and max."""
    start = F.col("start")
    left_bytes = F.least("start", F.lit(max_bytes))
    sides = {
        "left": F.reverse(
            F.hex(F.substring("bytes", start - left_bytes + 1, left_bytes))
        ),
        "right": F.hex(F.substring("bytes", start + F.col("length") + 1, max_bytes)),
    }
    min_max = (
        F.array(F.min(side), F.max(side)).alias(name) for name, side in sides.items()
    )
    return (
        runs_with_text.groupBy("group_id")
        .agg(*min_max)
        .withColumns({name: _common_prefix_bytes(name) for name in sides})
    )


def _merge_overlapping_groups(occurrences: DataFrame, store: Store) -> DataFrame:
    """Merge overlapping groups with the same occurrence pattern, so that a long passage is extended only once."""
    first_starts = store(
        occurrences.groupBy("group_id").agg(
            F.min(F.struct("key", "start"))["start"].alias("first")
        )
    )
    pattern = F.bit_xor(F.xxhash64("key", F.col("start") - F.col("first")))
    groups = (
        occurrences.join(first_starts, "group_id")
        .groupBy("group_id", "first", "length")
        .agg(pattern.alias("pattern"))
    )

    # Groups with the same pattern all have their first occurrence in the same document.
    window_spec = Window.partitionBy("pattern").orderBy("first", "group_id")
    end = F.col("first") + F.col("length")
    after_gap = F.col("first") > F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_ids = groups.withColumn("after_gap", after_gap).withColumn(
        "run", F.count_if("after_gap").over(window_spec)
    )
    first_group_id = F.min(F.struct("first", "group_id"))["group_id"].alias("group_id")
    runs = with_run_ids.groupBy("pattern", "run").agg(
        first_group_id, (F.max(end) - F.min("first")).alias("length")
    )
    return occurrences.drop("length").join(
        store(runs.select("group_id", "length")), "group_id"
    )


def _common_prefix_bytes(pair_column: str) -> Column:
    """Return the common prefix length of two hex strings in whole bytes, using binary search."""
    first = F.col(pair_column)[0]
    second = F.col(pair_column)[1]

    def extend_prefix(size: Column, step: Column) -> Column:
        digits = 2 * (size + step)
        return F.when(
            (digits <= F.length(first)) & second.startswith(F.left(first, digits)),
            size + step,
        ).otherwise(size)

    return F.aggregate(
        F.lit([2**power for power in range(29, -1, -1)]), F.lit(0), extend_prefix
    )
