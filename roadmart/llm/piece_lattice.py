"""Sample segmentations from a SentencePiece lattice, vectorized over a batch of texts.

The lattice has a node at each byte boundary and an arc for each matching piece. The forward pass sums the weights
of all paths into each node. The backward pass starts at the end and samples each arc in proportion to the weight of
the paths arriving through it, so a segmentation's probability is exactly its normalized weight. See Kudo,
"Subword regularization" (2018).
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from roadmart.llm.arrays import (
    to_binary_array,
    slice_by_size,
    deduplicate_sequences,
    expand_ranges,
    flatten_bytes,
    run_offsets,
    splitmix64,
)

# Force a piece boundary after this many bytes without a natural split point, such as in a run of one repeated letter.
MAX_WORD_LENGTH = 1_024

_SAMPLE_BATCH_SIZE = 3 * 2**20
_SPACE = ord(" ")


class _Arcs(NamedTuple):
    """Incoming arcs, stored contiguously from `first[node]`. `share` is an arc's probability given its end node."""

    first: np.ndarray
    piece: np.ndarray
    length: np.ndarray
    share: np.ndarray


class PieceLattice:
    """A byte-fallback vocabulary that weights segmentations by their piece probabilities raised to the power `alpha`.

    BPE models score pieces by rank, so their probabilities are derived from Zipf's law. Text is not normalized, and a
    literal SentencePiece whitespace marker is encoded as bytes, so every text round-trips exactly.
    """

    def __init__(self, model: bytes, alpha: float = 1.0):
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(map(processor.is_byte, self._byte_ids.tolist())):
            raise ValueError("lossless encoding needs a model with byte fallback")
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        regular_ids = [
            piece for piece in ids if not any(check(piece) for check in special_checks)
        ]
        piece_bytes = {
            piece: processor.id_to_piece(piece).replace("▁", " ").encode()
            for piece in regular_ids
        }
        all_piece_bytes = piece_bytes | {
            piece: bytes([byte]) for byte, piece in enumerate(self._byte_ids.tolist())
        }
        self._spellings = pa.array(
            [all_piece_bytes.get(piece, b"") for piece in ids], pa.large_binary()
        )

        scores = np.array([processor.get_score(piece) for piece in regular_ids])
        if (scores == np.round(scores)).all():
            zipf_weights = 1 / np.arange(1, len(regular_ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        self._weights = np.full(len(ids), alpha * scores.min())
        self._weights[regular_ids] = alpha * scores
        self._index_pieces(piece_bytes)

    def _index_pieces(self, piece_bytes: dict[int, bytes]) -> None:
        """Build a trie in which edge n leads to node n + 1, and record which byte pairs occur within a piece."""
        edges, terminals = {}, {}
        self._joins = np.zeros((256, 256), bool)
        self._joins[:, 0x80:0xC0] = True
        for piece, encoded in piece_bytes.items():
            node = 0
            for byte in encoded:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            terminals[node] = piece
        for byte_pair in {
            pair for encoded in piece_bytes.values() for pair in pairwise(encoded)
        }:
            self._joins[byte_pair] = True
        self._edges = pd.Index(list(edges))
        self._piece_at = np.full(len(edges) + 1, -1, np.int32)
        self._piece_at[list(terminals)] = list(terminals.values())

    def sample(
        self, texts: pa.Array, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids and offsets of one sampled segmentation per text, determined by the text and its seed."""
        data, offsets = flatten_bytes(texts)
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], _SPACE)
        offsets = offsets + np.concatenate([[0], np.cumsum(is_nonempty)])
        word_offsets = self._word_cuts(data, offsets)

        # Each random draw is a hash of the text's seed and the node's position in the text.
        salts = np.repeat(
            seeds - offsets[:-1], np.diff(np.searchsorted(word_offsets, offsets))
        )
        sampled_ids = np.empty(len(data), np.int32)
        for batch in slice_by_size(np.diff(word_offsets), _SAMPLE_BATCH_SIZE):
            start = word_offsets[batch.start]
            stop = word_offsets[batch.stop]
            batch_offsets = word_offsets[batch.start : batch.stop + 1] - start
            sampled_ids[start:stop] = self._sample_words(
                data[start:stop], batch_offsets, salts[batch] + start
            )
        starts = np.flatnonzero(sampled_ids >= 0)
        return sampled_ids[starts], np.searchsorted(starts, offsets)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each list of ids to bytes and strip one leading space. Control ids produce no output."""
        data, piece_offsets = flatten_bytes(self._spellings.take(ids))
        offsets = piece_offsets[offsets]
        text_starts = offsets[:-1][np.diff(offsets) > 0]
        leading_spaces = text_starts[data[text_starts] == _SPACE]
        return to_binary_array(
            np.delete(data, leading_spaces),
            offsets - np.searchsorted(leading_spaces, offsets),
        )

    def _word_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find the boundaries that no piece spans. Every path visits them, so words can be sampled independently."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joins.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        word_idx, chunk_idx = expand_ranges(
            1, (np.diff(word_offsets) - 1) // MAX_WORD_LENGTH
        )
        forced_splits = word_offsets[word_idx] + chunk_idx * MAX_WORD_LENGTH
        for _ in range(3):
            forced_splits -= data[forced_splits] & 0xC0 == 0x80
        return np.insert(word_offsets, word_idx + 1, forced_splits)

    def _sample_words(
        self, data: np.ndarray, word_offsets: np.ndarray, salts: np.ndarray
    ) -> np.ndarray:
        """Return the sampled piece id starting at each byte, or -1. The forward pass runs once per distinct word."""
        unique_words, unique_offsets, word_idx = deduplicate_sequences(
            data, word_offsets
        )
        arcs = self._filter_forward(unique_words, unique_offsets)
        sampled_ids = np.full(len(data), -1, np.int32)
        node = unique_offsets[word_idx + 1]
        starts = word_offsets[:-1]
        pos = word_offsets[1:]
        while len(pos):
            arc = _sample_arcs(arcs, node, (splitmix64(salts + pos) >> 11) * 2.0**-53)
            node = node - arcs.length[arc]
            pos = pos - arcs.length[arc]
            sampled_ids[pos] = arcs.piece[arc]
            active = np.flatnonzero(pos > starts)
            node = node[active]
            starts = starts[active]
            pos = pos[active]
            salts = salts[active]
        return sampled_ids

    def _find_arcs(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return each arc's end, length and piece, longest first. Out-of-vocabulary characters get one arc per byte."""
        is_word_boundary = np.zeros(len(data) + 1, bool)
        is_char_boundary = np.append(data & 0xC0 != 0x80, True)
        is_word_boundary[offsets] = True
        char_idx = np.cumsum(is_char_boundary, dtype=np.int32)
        is_piece = np.zeros(char_idx[-1] + 1, bool)
        pos = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        arcs_by_length = []
        while len(pos):
            node = self._edges.get_indexer(node << 8 | data[pos]) + 1
            pos, length = pos + 1, len(arcs_by_length) + 1
            matches = np.flatnonzero(self._piece_at[node] >= 0)
            arcs_by_length.append(
                (
                    pos[matches],
                    np.full(len(matches), length, np.int16),
                    self._piece_at[node[matches]],
                )
            )
            if length <= 4:
                first_char = char_idx[pos[matches] - length]
                is_piece[first_char[char_idx[pos[matches]] == first_char + 1]] = True
            active = np.flatnonzero((node > 0) & ~is_word_boundary[pos])
            pos, node = pos[active], node[active]
        unknown_pos = np.flatnonzero(~is_piece[char_idx[:-1]])
        fallback_arcs = (
            unknown_pos + 1,
            np.ones(len(unknown_pos), np.int16),
            self._byte_ids[data[unknown_pos]],
        )
        return [
            np.concatenate(column)
            for column in zip(*reversed(arcs_by_length), fallback_arcs, strict=True)
        ]

    def _filter_forward(self, data: np.ndarray, offsets: np.ndarray) -> _Arcs:
        """Run the forward pass, summing the path weights into each node one depth at a time across all words."""
        end, length, piece = self._find_arcs(data, offsets)
        node_depths = np.arange(1, len(data) + 1) - np.repeat(
            offsets[:-1], np.diff(offsets)
        )
        order = np.argsort(end, kind="stable")
        arc_depths = node_depths.astype(np.min_scalar_type(node_depths.max(initial=0)))[
            end[order] - 1
        ]
        order = order[np.argsort(arc_depths, kind="stable")]
        end = end[order]
        length = length[order]
        piece = piece[order]

        arc_offsets = run_offsets(end)
        nodes = end[arc_offsets[:-1]]
        in_degrees = np.diff(arc_offsets)
        level_offsets = run_offsets(node_depths[nodes - 1])
        log_forward = np.zeros(len(data) + 1)
        arc_probs = np.empty(len(end))
        for low, high in pairwise(level_offsets):
            arcs = slice(arc_offsets[low], arc_offsets[high])
            group_starts = arc_offsets[low:high] - arc_offsets[low]
            is_word_start = length[arcs] == node_depths[nodes[low] - 1]
            scores = (
                np.where(is_word_start, 0, log_forward[end[arcs] - length[arcs]])
                + self._weights[piece[arcs]]
            )
            max_scores = np.maximum.reduceat(scores, group_starts)
            weights = np.exp(scores - np.repeat(max_scores, in_degrees[low:high]))
            totals = np.add.reduceat(weights, group_starts)
            log_forward[nodes[low:high]] = max_scores + np.log(totals)
            arc_probs[arcs] = weights / np.repeat(totals, in_degrees[low:high])

        # Each node's last arc absorbs any rounding error.
        arc_probs[arc_offsets[1:] - 1] = np.inf
        first_arc = np.zeros(len(data) + 1, np.int64)
        first_arc[nodes] = arc_offsets[:-1]
        return _Arcs(first_arc, piece, length, arc_probs)


def _sample_arcs(arcs: _Arcs, nodes: np.ndarray, uniform: np.ndarray) -> np.ndarray:
    """Select one incoming arc per node by inverse CDF sampling, given uniform draws in [0, 1)."""
    sampled_arcs = arcs.first[nodes]
    pending, arc = np.arange(len(nodes)), sampled_arcs
    while len(pending):
        uniform = uniform - arcs.share[arc]
        active = np.flatnonzero(uniform >= 0)
        pending = pending[active]
        uniform = uniform[active]
        arc = arc[active] + 1
        sampled_arcs[pending] = arc
    return sampled_arcs
