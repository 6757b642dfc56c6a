"""Approximate matching of benchmark passages: a q-gram filter over diagonal bands, then banded alignment.

By the q-gram lemma, a window of m characters that matches with at most k edits shares at least m + 1 - q (k + 1)
q-grams with the text, and they lie on k + 1 adjacent diagonals. Bands overlap by k diagonals, so one band contains them
all and the filter has no false negatives. See Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all
epsilon-matches over a given length" (2006).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from roadmart.llm import letters
from roadmart.llm.arrays import (
    slice_by_size,
    expand_ranges,
    hash_ngrams,
    sizes_to_offsets,
    find_sequence_indices,
    run_offsets,
)

# Number of diagonals between the starts of consecutive bands.
_BAND_STEP = 16

# Batch limits that bound task memory, regardless of how long or repetitive a text is.
_SCANNED_TOGETHER = 2**16
_HITS_TOGETHER = 2**19
_MAX_BATCH_CELLS = 2**20


@dataclass(frozen=True)
class MatchRule:
    """Match criteria for normalized text (case-folded, with non-alphanumeric runs collapsed to one space).

    Each item is split into windows of `window` characters, one every `stride` and one at its end; a shorter item is a
    single window. A window matches with at most `error_rate` edits per character, capped so that at least one q-gram
    of length `gram` stays intact. Items shorter than `min_chars` are not evidence of contamination and never match.
    """

    window: int = 64
    stride: int = 16
    error_rate: float = 0.1
    min_chars: int = 24
    gram: int = 8

    def __post_init__(self):
        if (
            not 0 < self.gram <= self.min_chars <= self.window
            or self.stride < 1
            or self.error_rate < 0
        ):
            raise ValueError(
                "a rule needs 0 < gram <= min_chars <= window, a positive stride and no negative rate"
            )

    def edits(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each window size."""
        return np.minimum(
            sizes * self.error_rate + 1e-9, sizes // self.gram - 1
        ).astype(np.int64)

    def shared_grams(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-grams a match must share for each window size."""
        return sizes + 1 - self.gram * (self.edits(sizes) + 1)


class NormalizedTexts(NamedTuple):
    """Flattened, case-folded characters (0 for a space), with the index of each one's source code point."""

    chars: np.ndarray
    offsets: np.ndarray
    sources: np.ndarray
    source_offsets: np.ndarray


def normalize(texts: pa.Array) -> NormalizedTexts:
    """Normalize each text to lowercase words separated by single spaces."""
    code_points, offsets = letters.array_to_code_points(texts)
    folded = letters.fold_case(code_points)
    is_letter = folded != 0
    sources = np.flatnonzero(is_letter | letters.is_prev_flagged(is_letter, offsets))
    ends = np.unique(np.searchsorted(sources, offsets))[1:] - 1
    sources = np.delete(sources, ends[~is_letter[sources[ends]]])
    return NormalizedTexts(
        folded[sources], np.searchsorted(sources, offsets), sources, offsets
    )


class QGramIndex:
    """Inverted index from q-grams to their positions in the windows of benchmark items."""

    def __init__(self, items: pa.Array, rule: MatchRule):
        self._rule = rule
        self._chars, offsets, _, _ = normalize(items)
        sizes = np.diff(offsets)
        max_start = np.maximum(sizes - rule.window, 0)
        self._item, step = expand_ranges(
            0, np.where(sizes >= rule.min_chars, -(-max_start // rule.stride) + 1, 0)
        )
        self._start = offsets[self._item] + np.minimum(
            step * rule.stride, max_start[self._item]
        )
        self._size = np.minimum(sizes[self._item], rule.window)
        self._needed = rule.shared_grams(self._size)
        self._overlap = int(rule.edits(rule.window))

        # Each q-gram position belongs to a contiguous range of windows.
        hashes = hash_ngrams(self._chars, rule.gram)
        positions = np.arange(len(hashes))
        self._first_window = np.searchsorted(
            self._start + self._size, positions + rule.gram
        )
        self._windows = (
            np.searchsorted(self._start, positions, side="right") - self._first_window
        )
        positions = positions[self._windows > 0]

        # Hash collisions only add false positives, which alignment then rejects.
        self._shift = 64 - min(22, 6 + len(positions).bit_length())
        slots = (hashes[positions] >> self._shift).view(np.int64)
        self._postings = positions[np.argsort(slots)]
        self._slot_offsets = sizes_to_offsets(
            np.bincount(slots, minlength=1 << 64 - self._shift)
        ).astype(np.int32)
        self._is_used = np.diff(self._slot_offsets) > 0

    def search(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return the `text` and `item` indices, `start` and `end` offsets, and `edits` of each window match."""
        corpus = normalize(texts)
        text, window, band = np.concatenate(
            [np.zeros((3, 0), np.int64), *self._candidates(corpus)], axis=1
        )
        alignments = [np.zeros((3, 0), np.int64)]
        for batch in slice_by_size(self._size[window], _MAX_BATCH_CELLS):
            alignments.append(
                self._align(corpus, text[batch], window[batch], band[batch])
            )
        edits, start, end = np.concatenate(alignments, axis=1)
        is_match = edits <= self._rule.edits(self._size[window])
        text_offset = corpus.source_offsets[text[is_match]]
        return {
            "text": text[is_match],
            "item": self._item[window[is_match]],
            "start": corpus.sources[start[is_match]] - text_offset,
            "end": corpus.sources[end[is_match] - 1] + 1 - text_offset,
            "edits": edits[is_match],
        }

    def _candidates(self, corpus: NormalizedTexts) -> list[np.ndarray]:
        """Find candidates in chunks that overlap by the maximum match length, halving chunks with too many hits."""
        max_match_len = self._rule.window + self._overlap
        candidates = []
        chunks = [
            (start, _SCANNED_TOGETHER)
            for start in range(0, len(corpus.chars), _SCANNED_TOGETHER)
        ]
        while chunks:
            start, size = chunks.pop()
            hashes = hash_ngrams(
                corpus.chars[start : start + size + max_match_len], self._rule.gram
            )
            slots = (hashes >> self._shift).view(np.int64)
            positions = np.flatnonzero(self._is_used[slots])
            first_posting = self._slot_offsets[slots[positions]]
            counts = self._slot_offsets[slots[positions] + 1] - first_posting
            if counts.sum() > _HITS_TOGETHER and size > max_match_len:
                chunks += [(start, size // 2), (start + size // 2, size // 2)]
            elif len(positions):
                gram, posting = expand_ranges(first_posting, counts)
                candidates.append(
                    self._full_bands(
                        start + positions[gram], self._postings[posting], corpus.offsets
                    )
                )
        return candidates

    def _full_bands(
        self, corpus_pos: np.ndarray, item_pos: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each (text, window, band) with enough q-gram hits, given the hits' corpus and item positions."""
        min_band = (corpus_pos - item_pos - self._overlap) // _BAND_STEP
        max_band = (corpus_pos - item_pos) // _BAND_STEP
        hit, band = expand_ranges(min_band, max_band - min_band + 1)

        # Prefilter on hashed per-item counts, which discards nearly all hits. Collisions can only overcount.
        slot = (band + self._item[self._first_window[item_pos]][hit] * 40_503) & (
            4 << len(hit).bit_length()
        ) - 1
        is_candidate = (
            np.bincount(slot)[slot] >= self._needed[self._first_window[item_pos]][hit]
        )
        corpus_pos = corpus_pos[hit[is_candidate]]
        item_pos = item_pos[hit[is_candidate]]
        band = band[is_candidate]

        hit, window = expand_ranges(
            self._first_window[item_pos], self._windows[item_pos]
        )
        group_keys = band[hit] * len(self._start) + window
        order = np.argsort(group_keys, kind="stable")
        group_keys = group_keys[order]
        hit = hit[order]
        window = window[order]
        text = find_sequence_indices(corpus_pos, offsets)[hit]
        runs = np.union1d(run_offsets(group_keys), run_offsets(text))
        selected = runs[:-1][np.diff(runs) >= self._needed[window[runs[:-1]]]]
        return np.stack([text[selected], window[selected], band[hit[selected]]])

    def _align(
        self,
        corpus: NormalizedTexts,
        text: np.ndarray,
        window: np.ndarray,
        band: np.ndarray,
    ) -> np.ndarray:
        """Return each candidate's minimum edit distance within its band, and the start and end of that alignment.

        Vectorized across candidates, processing one window character at a time. Each dynamic programming cell packs
        the edit count into its high bits and the alignment's starting diagonal into its low bits.
        """
        width = _BAND_STEP + self._overlap
        sizes = self._size[window]
        edit_cost = 1 << width.bit_length()
        diagonals = np.arange(width, dtype=np.int32)[:, None]
        text_start = corpus.offsets[text]
        text_end = corpus.offsets[text + 1]
        band_start = band * _BAND_STEP + self._start[window]
        pos = band_start + np.arange(sizes.max() + width)[:, None]
        passage = np.where(
            (text_start <= pos) & (pos < text_end),
            corpus.chars.view(np.int32).take(pos, mode="clip"),
            -1,
        )

        cells = np.repeat(diagonals, len(text), axis=1)
        final_cells = cells.copy()
        for row in range(sizes.max()):
            window_chars = self._chars.view(np.int32).take(
                self._start[window] + row, mode="clip"
            )
            is_mismatch = passage[row : row + width] != window_chars
            after_deletion = cells[1:] + edit_cost
            cells += is_mismatch * np.int32(edit_cost)
            np.minimum(cells[:-1], after_deletion, out=cells[:-1])
            for diagonal in range(1, width):
                np.minimum(
                    cells[diagonal],
                    cells[diagonal - 1] + edit_cost,
                    out=cells[diagonal],
                )
            finished = np.flatnonzero(sizes == row + 1)
            final_cells[:, finished] = cells[:, finished]
        edits, start_diagonal = np.divmod(final_cells.min(axis=0), edit_cost)
        start = band_start + start_diagonal
        end = band_start + sizes + final_cells.argmin(axis=0)
        return np.stack(
            [edits, np.maximum(start, text_start), np.minimum(end, text_end)]
        )
