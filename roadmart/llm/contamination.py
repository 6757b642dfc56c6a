"""Detect documents that contain benchmark passages, including reformatted or lightly edited ones.

The benchmark is sent to the executors in blocks of bounded size, and each task searches its own documents (`qgrams`).
A single block needs only a projection: one scan of the documents and no shuffle. With multiple blocks, the matches
are materialized, merged and joined back, giving the same result.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, reduce
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.llm.arrays import run_offsets
from roadmart.llm.batches import apply_arrow_udf, to_list_array, to_struct_array
from roadmart.llm.documents import (
    null_to_empty,
    row_key,
    unused_column_name,
    join_results,
)
from roadmart.llm.qgrams import QGramIndex, MatchRule
from roadmart.llm.steps import stored_steps
from roadmart.sources.scratch import materialize

DEFAULT_RULE = MatchRule()

# Target size of a benchmark block in characters. Each block requires one scan of the documents.
BLOCK_CHARS = 2**20

_LEAKS_TYPE = (
    "array<struct<item_id: bigint, start: bigint, end: bigint, edits: bigint>>"
)

_Items = list[tuple[int | None, str]]


def mark_contamination(
    docs_df: DataFrame, benchmark: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Add a `contaminated` flag and a `leaks` array with `item_id`, `start`, `end` and `edits` per matched item.

    `benchmark` has an integer `item_id` and a `text`. `start` and `end` are code point offsets in the document that
    span all of the item's matching windows, and `edits` is their minimum edit distance. Null texts are treated as
    empty in both inputs, and null ids as ordinary ids. Benchmark items are deduplicated, but duplicate documents are
    kept. Texts are never truncated. If the benchmark is empty, every document is clean.
    """
    return _with_leaks(
        docs_df,
        benchmark,
        rule,
        lambda leaks: {"contaminated": F.size(leaks) > 0, "leaks": leaks},
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Drop the rows that `mark_contamination` would flag, leaving the rest unchanged."""
    is_clean_col = unused_column_name(docs_df) + "is_clean"
    flagged_df = _with_leaks(
        docs_df, benchmark, rule, lambda leaks: {is_clean_col: F.size(leaks) == 0}
    )
    return flagged_df.filter(F.col(is_clean_col)).drop(is_clean_col)


def _with_leaks(
    docs_df: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule,
    columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Call `columns` on each document's array of leaks and add the columns it returns."""
    search_exprs = (
        apply_arrow_udf(
            docs_df, _BenchmarkBlock(items, rule).search, _LEAKS_TYPE, null_to_empty()
        )
        for items in _blocks(benchmark)
    )
    first_exprs = list(islice(search_exprs, 2))
    if len(first_exprs) == 1:
        return docs_df.withColumns(columns(first_exprs[0]))
    leaks_df = _collect_merged_leaks(docs_df, chain(first_exprs, search_exprs))
    return join_results(
        docs_df,
        leaks_df,
        lambda result: columns(F.coalesce(result["leaks"], F.array())),
    )


def _collect_merged_leaks(
    docs_df: DataFrame, search_exprs: Iterable[Column]
) -> DataFrame:
    """Merge and materialize the `leaks` of each `key` with at least one match.

    The searches run sequentially, so a task holds only one block in memory at a time.
    """
    with stored_steps(docs_df.sparkSession) as store_step:
        match_dfs = (
            store_step(docs_df.select(row_key().alias("key"), F.inline(expr)))
            for expr in search_exprs
        )
        by_item = reduce(DataFrame.union, match_dfs).groupBy("key", "item_id")
        merged_df = by_item.agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("edits").alias("edits"),
        )
        leaks = F.sort_array(
            F.collect_list(F.struct("item_id", "start", "end", "edits"))
        )
        return materialize(merged_df.groupBy("key").agg(leaks.alias("leaks")))


def _blocks(benchmark: DataFrame) -> Iterator[_Items]:
    """Yield the distinct benchmark items in one or more blocks, fetching one partition at a time."""
    block, block_chars = [], 0
    for item_id, text in (
        benchmark.select("item_id", null_to_empty()).distinct().toLocalIterator()
    ):
        if block and block_chars + len(text) > BLOCK_CHARS:
            yield block
            block, block_chars = [], 0
        block.append((item_id, text))
        block_chars += len(text) + 1
    yield block


class _BenchmarkBlock:
    """A block of benchmark items. The index is much larger than the items, so each task builds it lazily."""

    def __init__(self, items: _Items, rule: MatchRule):
        self._rule = rule
        self._texts = [text for _, text in items]
        ids = sorted(
            {item_id for item_id, _ in items},
            key=lambda item_id: (item_id is not None, item_id),
        )
        ranks = {item_id: rank for rank, item_id in enumerate(ids)}
        self._ids = pa.array(ids, pa.int64())
        self._ranks = np.array([ranks[item_id] for item_id, _ in items], np.int64)

    @cached_property
    def _index(self) -> QGramIndex:
        return QGramIndex(pa.array(self._texts, pa.string()), self._rule)

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the leaks in each text, sorted by `item_id` with nulls first."""
        matches = self._index.search(texts)
        text_idx = matches["text"]
        item_ranks = self._ranks[matches["item"]]
        group_keys = text_idx * len(self._ids) + item_ranks
        order = np.argsort(group_keys)
        group_starts = run_offsets(group_keys[order])[:-1]
        reducers = {"start": np.minimum, "end": np.maximum, "edits": np.minimum}
        fields = {
            name: reducer.reduceat(matches[name][order], group_starts)
            for name, reducer in reducers.items()
        }
        leaks = to_struct_array(
            item_id=self._ids.take(item_ranks[order[group_starts]]), **fields
        )
        return to_list_array(
            leaks,
            np.searchsorted(text_idx[order[group_starts]], np.arange(len(texts) + 1)),
        )
