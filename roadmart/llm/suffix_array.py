"""Find maximal repeats in short segments using the LCP (longest common prefix) interval tree of their suffix array.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from roadmart.llm.arrays import expand_ranges

# Sentinel preceding byte. Marks a segment start, which never matches another, or an interval that is left-diverse.
_DIVERSE = -1


class EnhancedSuffixArray(NamedTuple):
    """Sorted suffixes, each with its preceding byte (`before`) and its LCP length with the next suffix (`common`)."""

    segment: np.ndarray
    offset: np.ndarray
    before: np.ndarray
    common: np.ndarray


class Occurrences(NamedTuple):
    """Positions and lengths of maximal repeats."""

    segment: np.ndarray
    offset: np.ndarray
    length: np.ndarray


def find_repeats(
    data: np.ndarray,
    offsets: np.ndarray,
    counts: np.ndarray,
    min_len: int,
    nested: bool,
) -> Occurrences:
    """Return all occurrences of maximal repeats of at least `min_len` bytes.

    Segments must be distinct, with `counts` giving the number of copies of each. Unless `nested` is set, occurrences
    contained in another are omitted; the remaining ones cover the same bytes.
    """
    suffixes = _filter_left_diverse_subtrees(
        sort_suffixes(data, offsets, counts, min_len)
    )
    intervals = list(
        iter_maximal_intervals(suffixes.common.tolist(), suffixes.before.tolist())
    )
    if nested:
        length, start, stop = np.array(intervals, np.int64).reshape(-1, 3).T
        interval_idx, suffix_idx = expand_ranges(start, stop - start)
        occurrences = np.stack(
            [
                suffixes.segment[suffix_idx],
                suffixes.offset[suffix_idx],
                length[interval_idx],
            ]
        )
        return Occurrences(*np.unique(occurrences, axis=1))
    max_lengths = np.zeros(len(suffixes.segment), np.int64)
    for length, start, stop in reversed(intervals):
        max_lengths[start:stop] = length
    positions = offsets[suffixes.segment] + suffixes.offset
    text_order = np.argsort(positions)
    running_max_end = np.maximum.accumulate((positions + max_lengths)[text_order])
    outermost = text_order[np.diff(running_max_end, prepend=0) > 0]
    return Occurrences(
        suffixes.segment[outermost], suffixes.offset[outermost], max_lengths[outermost]
    )


def sort_suffixes(
    data: np.ndarray, offsets: np.ndarray, counts: np.ndarray, min_len: int
) -> EnhancedSuffixArray:
    """Build the enhanced suffix array of all suffixes of at least `min_len` bytes. Shorter LCP lengths are set to 0.

    A duplicated segment adds just one extra full-length suffix, since any other match could be extended to the left.
    """
    sizes = np.diff(offsets)
    segment, offset = expand_ranges(0, sizes - min_len + 1)
    duplicated = np.flatnonzero(counts > 1)
    segment = np.concatenate([segment, duplicated])
    offset = np.concatenate([offset, np.zeros_like(duplicated)])

    # The sort key is the zero-padded suffix followed by its length, so that a suffix sorts before its extensions.
    width = int(sizes.max()) + 4
    padded = np.zeros((len(sizes), 2 * width), np.uint8)
    padded[np.arange(2 * width) < sizes[:, None]] = data
    keys = sliding_window_view(padded, width, axis=1)[segment, offset]
    keys[:, -4:] = (sizes[segment] - offset).astype(">u4")[:, None].view(np.uint8)
    order = np.argsort(keys.view(f"S{width}").ravel())
    keys = keys[order]
    segment = segment[order]
    offset = offset[order]

    mismatches = keys[1:] != keys[:-1]
    mismatches[:, -1] = True
    lcp = np.append(
        np.minimum(mismatches.argmax(axis=1), (sizes[segment] - offset)[:-1]), 0
    )
    prev_bytes = np.where(
        offset > 0, padded[segment, offset - 1].astype(np.int16), _DIVERSE
    )
    return EnhancedSuffixArray(
        segment, offset, prev_bytes, np.where(lcp >= min_len, lcp, 0)
    )


def iter_maximal_intervals(
    lcp: list[int], prev_bytes: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up, yielding (length, start, stop) for each left-diverse interval.

    An interval's common prefix is always right-maximal. It is a maximal repeat if the preceding bytes also differ.
    """
    stack = [(0, 0, _DIVERSE)]
    for position, (depth, prev_byte) in enumerate(zip(lcp, prev_bytes, strict=True)):
        start = position
        while stack and depth <= stack[-1][0]:
            length, start, interval_prev_byte = stack.pop()
            prev_byte = prev_byte if prev_byte == interval_prev_byte else _DIVERSE
            if length > depth and prev_byte == _DIVERSE:
                yield length, start, position + 1
        stack.append((depth, start, prev_byte))


def _filter_left_diverse_subtrees(suffixes: EnhancedSuffixArray) -> EnhancedSuffixArray:
    """Drop singletons and subtrees whose suffixes all share a preceding byte, as neither can start a maximal repeat."""
    has_lcp = suffixes.common[:-1] > 0
    prev_bytes = suffixes.before
    subtree_ids = np.concatenate([[0], np.cumsum(~has_lcp)])
    is_diverse = np.zeros(subtree_ids[-1] + 1, bool)
    is_diverse[
        subtree_ids[1:][
            has_lcp
            & ((prev_bytes[1:] != prev_bytes[:-1]) | (prev_bytes[1:] == _DIVERSE))
        ]
    ] = True
    return EnhancedSuffixArray(
        *(column[is_diverse[subtree_ids]] for column in suffixes)
    )
