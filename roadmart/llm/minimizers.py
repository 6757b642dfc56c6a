"""Split texts into segments so that identical windows always map to the same bucket.

A window's bucket is its minimizer (its minimum n-gram hash), which depends only on the window's bytes.
Adjacent windows usually share a minimizer, so a run of them is shuffled as a single segment.
"""

from typing import NamedTuple

import numpy as np

from roadmart.llm.arrays import (
    expand_ranges,
    hash_ngrams,
    find_sequence_indices,
    run_offsets,
)

# Number of windows hashed per block. Fits in the CPU cache and bounds memory use regardless of text length.
_BLOCK_SIZE = 2**15


class Segments(NamedTuple):
    """Byte ranges within texts. Every window belongs to exactly one segment.

    A segment can contain duplicate windows only if it is `periodic`, meaning its minimizer occurs more than once.
    """

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    bucket: np.ndarray
    periodic: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, ngram_size: int
) -> Segments:
    """Split texts of at least `window` bytes each into segments of at most `window - ngram_size + 1` windows."""
    max_windows = window - ngram_size + 1
    run_starts, minimizers, ties = _find_minimizer_runs(data, window, ngram_size)
    boundaries = np.unique(
        np.concatenate([run_starts, offsets[:-1], offsets[1:] - window + 1])
    )
    text_idx = find_sequence_indices(boundaries[:-1], offsets)
    is_within_text = boundaries[:-1] + window <= offsets[text_idx + 1]
    run_idx, segment_idx = expand_ranges(
        0, np.where(is_within_text, -(-np.diff(boundaries) // max_windows), 0)
    )
    starts = boundaries[run_idx] + segment_idx * max_windows
    stops = np.minimum(starts + max_windows, boundaries[run_idx + 1])
    periodic = np.searchsorted(ties, stops) > np.searchsorted(ties, starts)
    buckets = minimizers[find_sequence_indices(starts, run_starts)]
    return Segments(
        text_idx[run_idx],
        starts - offsets[text_idx[run_idx]],
        stops - starts + window - 1,
        buckets,
        periodic,
    )


def _find_minimizer_runs(
    data: np.ndarray, window: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first window of each minimizer run, each run's minimizer, and the windows where a tie occurs.

    A tie occurs when a window's minimizer is its first n-gram and the next window has the same one at another position.
    There is always a tie between two identical windows in the same run.
    """
    run_starts, values, ties = [], [], []
    for start in range(0, len(data) - window + 1, _BLOCK_SIZE):
        hashes = hash_ngrams(data[start : start + _BLOCK_SIZE + window], ngram_size)
        minimizers = _sliding_minimum(hashes, window - ngram_size + 1)
        change_idx = run_offsets(minimizers)[:-1]
        evicted_idx = np.flatnonzero(hashes[: len(minimizers) - 1] == minimizers[:-1])
        run_starts.append(start + change_idx)
        values.append(minimizers[change_idx].view(np.int64))
        ties.append(
            start + evicted_idx[minimizers[evicted_idx] == minimizers[evicted_idx + 1]]
        )
    run_starts = np.concatenate(run_starts)
    values = np.concatenate(values)
    change_idx = run_offsets(values)[:-1]
    return run_starts[change_idx], values[change_idx], np.concatenate(ties)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
