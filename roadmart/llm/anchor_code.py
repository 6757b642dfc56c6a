"""A covering code over 64-bit fingerprints whose codewords (anchors) are the bucket keys for a similarity join.

The code is a direct sum of perfect codes, each on its own block of bits; the remaining bits of a codeword are zero.
In each block, a fingerprint is within the covering radius of exactly one codeword, and these codewords together form
its home anchor. The home anchor of any neighbour within Hamming distance d is then within the covering radii plus d of
the fingerprint, with d split across the blocks.

See Afrati, Das Sarma, Rajaraman, Rule, Salihoglu and Ullman, "Anchor-points algorithms for Hamming and edit distances
using MapReduce" (2014).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from roadmart.llm.arrays import expand_ranges, sizes_to_offsets


class PerfectCode(NamedTuple):
    """A cyclic code whose Hamming balls of `radius` cover every word of `length` bits exactly once."""

    length: int
    generator: int
    radius: int

    def syndromes(self, words: np.ndarray) -> np.ndarray:
        """Return each word's remainder modulo the generator polynomial. Codewords have a zero syndrome."""
        degree = self.generator.bit_length() - 1
        for bit in range(self.length - 1, degree - 1, -1):
            words = words ^ (words >> bit & 1) * (self.generator << (bit - degree))
        return words


GOLAY_23 = PerfectCode(23, 0b1100_0111_0101, 3)
HAMMING_15 = PerfectCode(15, 0b1_0011, 1)
HAMMING_7 = PerfectCode(7, 0b1011, 1)


class _SyndromeTable:
    """Lookup table of the bit flips that turn a word into a codeword, indexed by syndrome with fewest flips first."""

    def __init__(self, code: PerfectCode, shift: int, distance: int):
        flips = np.zeros(1, np.int64)
        for bit in range(code.length):
            flips = np.concatenate(
                [
                    flips,
                    flips[np.bitwise_count(flips) < code.radius + distance] | 1 << bit,
                ]
            )
        excess = np.maximum(np.bitwise_count(flips).astype(np.int8) - code.radius, 0)
        sort_keys = code.syndromes(flips) * (distance + 1) + excess
        counts = np.bincount(
            sort_keys, minlength=(distance + 1) << (code.generator.bit_length() - 1)
        )
        order = np.argsort(sort_keys)
        self.code = code
        self.shift = shift
        self.flips = flips[order]
        self.excess = excess[order]
        self.within = counts.reshape(-1, distance + 1).cumsum(axis=1)
        self.first = sizes_to_offsets(self.within[:, -1])


class AnchorCode:
    """Assigns fingerprints to anchors so that any two within `distance` bits share the home anchor of one of them."""

    def __init__(self, codes: Sequence[PerfectCode], distance: int):
        shifts = sizes_to_offsets([code.length for code in codes]).tolist()
        if shifts[-1] > 64 or distance < 0:
            raise ValueError(
                "the codes must fit into 64 bits and the distance must not be negative"
            )
        self._blocks = [
            _SyndromeTable(code, shift, distance)
            for code, shift in zip(codes, shifts, strict=False)
        ]
        self._distance = distance

    def anchors(
        self, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each fingerprint's home anchor, then the fingerprint index and anchor of every assignment.

        Assignments include the home anchor. Lower anchors are skipped, because a pair only needs to be compared at the
        greater of its two home anchors.
        """
        indices, anchors, slack = self._in_reach(fingerprints)
        home_anchors = anchors[slack == self._distance]
        keep_mask = anchors >= home_anchors[indices]
        return home_anchors, indices[keep_mask], anchors[keep_mask]

    def _in_reach(
        self, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the fingerprint index, anchor and remaining distance budget of every candidate assignment."""
        indices = np.arange(len(fingerprints))
        anchors = np.zeros_like(indices)
        slack = np.full_like(indices, self._distance)
        for block in self._blocks:
            words = fingerprints >> block.shift & (1 << block.code.length) - 1
            syndromes = block.code.syndromes(words)[indices]
            parent_indices, flip_indices = expand_ranges(
                block.first[syndromes], block.within[syndromes, slack]
            )
            indices = indices[parent_indices]
            slack = slack[parent_indices] - block.excess[flip_indices]
            anchors = (
                anchors[parent_indices]
                | (words[indices] ^ block.flips[flip_indices]) << block.shift
            )
        return indices, anchors, slack
