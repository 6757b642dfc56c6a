"""Fuzzy-match lexicon terms in texts and weight each hit by its context.

Each distinct word gets a Levenshtein automaton, simulated with one bit vector per edit count as in Wu and Manber,
"Fast text searching allowing errors" (1992). The automata traverse the lexicon trie in batches, and a branch is
pruned as soon as its automaton has no active state.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadmart.llm import letters
from roadmart.llm.arrays import (
    to_binary_array,
    deduplicate_sequences,
    expand_ranges,
    sizes_to_offsets,
    find_sequence_indices,
)

# A term with this suffix is a stem: it matches any longer word with that exact prefix, with no edits allowed.
STEM_WILDCARD = "*"
MAX_TERM_LENGTH = 60

# Minimum term lengths that allow one and two edits, respectively.
_EDIT_LENGTH_THRESHOLDS = (4, 9)

# Treated as a letter when between two letters, to catch obfuscated spellings.
_MASK_CHARS = "!$*@"

# All quotation marks, and the subset that opens a quotation regardless of position.
_QUOTES = "\"'«»‘’‚“”„"
_OPENING_QUOTES = "«„"

_MASK_CELLS = 2**18


@dataclass(frozen=True)
class ContextRule:
    """Weight multipliers for hits that are quoted or near cue words in English, German, French and Spanish.

    Both quotation marks must be within `quote_window` words of the hit, and a cue within `cue_window` words.
    """

    quote_window: int = 16
    cue_window: int = 4
    quoted: float = 0.15
    reported: float = 0.5
    addressed: float = 2.0
    reporting_words: str = """
        said says wrote writes called calls quoted quote word term insult slur
        sagte schrieb nannte zitiert wort dit écrit traité cité mot dijo escribió llamó citó palabra"""
    addressing_words: str = (
        "you your yourself dich dir dein bist tu toi vous tú eres usted"
    )


class Hits(NamedTuple):
    """Parallel arrays with one entry per match between a word in a text and a lexicon term."""

    text: np.ndarray
    word: np.ndarray
    term: np.ndarray
    edits: np.ndarray
    context: np.ndarray


def edit_budget(term: str) -> int:
    """Return the maximum edit distance at which a word matches the term."""
    return (
        0
        if term.endswith(STEM_WILDCARD)
        else sum(len(term) >= length for length in _EDIT_LENGTH_THRESHOLDS)
    )


class Trie:
    """Prefix tree of distinct lowercase terms. Nodes are numbered breadth-first so that siblings are contiguous."""

    def __init__(self, terms: Sequence[str]):
        literals = [term.removesuffix(STEM_WILDCARD) for term in terms]
        if not all(0 < len(literal) <= MAX_TERM_LENGTH for literal in literals):
            raise ValueError(
                f"a term must have between 1 and {MAX_TERM_LENGTH} letters"
            )
        prefixes = {
            "",
            *(
                literal[:length]
                for literal in literals
                for length in range(1, len(literal) + 1)
            ),
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(prefixes, key=lambda x: (len(x), x)))
        }
        last_letters = letters.string_to_code_points(
            "".join(prefix[-1:] or "\0" for prefix in nodes)
        )
        self._alphabet, self._letter = np.unique(last_letters, return_inverse=True)
        self._children = np.bincount(
            [nodes[prefix[:-1]] for prefix in nodes], minlength=len(nodes)
        )
        self._children[0] -= 1
        self._first_child = 1 + sizes_to_offsets(self._children)
        self._budget = np.zeros(len(nodes), np.int64)
        self._whole, self._stem = np.full((2, len(nodes)), -1)
        self._term_budget = np.array([*map(edit_budget, terms)], np.int64)
        for term_idx, (term, literal) in enumerate(zip(terms, literals, strict=True)):
            (self._stem if term != literal else self._whole)[nodes[literal]] = term_idx
            path = [nodes[literal[:length]] for length in range(len(literal) + 1)]
            self._budget[path] = np.maximum(self._budget[path], edit_budget(term))

    def lookup(self, chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Match words against the terms, within each term's edit budget.

        Returns an array with three rows (word index, term index, edit distance), sorted by word index.
        """
        matches = [np.zeros((3, 0), np.int64)]
        batch_size = max(1, _MASK_CELLS // len(self._alphabet))
        for start in range(0, len(offsets) - 1, batch_size):
            matches += (
                chunk + [[start], [0], [0]]
                for chunk in self._walk(chars, offsets[start : start + batch_size + 1])
            )
        matches = np.concatenate(matches, axis=1)
        return matches[:, np.lexsort(matches[::-1])]

    def _walk(self, chars: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Traverse the trie breadth-first and collect the matches for a batch of words.

        Bit j of `states[e]` is set if the current trie path is within e edits of the word's first j letters.
        """
        word_lengths = np.diff(offsets)
        masks = self._letter_masks(chars, offsets)
        word_idx, node_idx = np.arange(len(word_lengths)), np.zeros(
            len(word_lengths), np.int64
        )
        states = [
            np.full(len(word_lengths), (2 << edits) - 1, np.uint64)
            for edits in range(self._budget[0] + 1)
        ]
        matches, depth = [], 0
        while len(word_idx):
            parent_idx, node_idx = expand_ranges(
                self._first_child[node_idx], self._children[node_idx]
            )
            word_idx, depth = word_idx[parent_idx], depth + 1
            states = _advance_states(
                [state[parent_idx] for state in states],
                masks[word_idx, self._letter[node_idx]],
            )
            active = np.flatnonzero(np.choose(self._budget[node_idx], states))
            word_idx, node_idx, states = (
                word_idx[active],
                node_idx[active],
                [state[active] for state in states],
            )

            stem_hits = np.flatnonzero(
                (self._stem[node_idx] >= 0)
                & (states[0] != 0)
                & (word_lengths[word_idx] > depth)
            )
            matches.append(
                np.stack(
                    [
                        word_idx[stem_hits],
                        self._stem[node_idx[stem_hits]],
                        np.zeros_like(stem_hits),
                    ]
                )
            )
            terminals = np.flatnonzero(self._whole[node_idx] >= 0)
            edits = sum(
                state[terminals] >> word_lengths[word_idx[terminals]].astype(np.uint64)
                & 1
                == 0
                for state in states
            )
            candidates = np.stack(
                [word_idx[terminals], self._whole[node_idx[terminals]], edits]
            )
            matches.append(candidates[:, edits <= self._term_budget[candidates[1]]])
        return matches

    def _letter_masks(self, chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build a bitmask per word and alphabet letter, marking the letter's 1-based positions in the word."""
        word_idx, char_idx = expand_ranges(
            offsets[:-1], np.minimum(np.diff(offsets), 63)
        )
        letter_idx = np.minimum(
            np.searchsorted(self._alphabet, chars[char_idx]), len(self._alphabet) - 1
        )
        bits = (self._alphabet[letter_idx] == chars[char_idx]).astype(np.uint64) << (
            char_idx - offsets[word_idx] + 1
        ).astype(np.uint64)
        masks = np.zeros((len(offsets) - 1, len(self._alphabet)), np.uint64)
        np.add.at(masks.ravel(), word_idx * len(self._alphabet) + letter_idx, bits)
        return masks


def _advance_states(
    states: list[np.ndarray], match_masks: np.ndarray
) -> list[np.ndarray]:
    """Advance the automata by one letter: a match costs no edits; an insertion, substitution or deletion costs one."""
    next_states = [states[0] << 1 & match_masks]
    for lower_state, state in pairwise(states):
        next_states.append(
            state << 1 & match_masks
            | lower_state
            | (lower_state | next_states[-1]) << 1
        )
    return next_states


def find_hits(texts: pa.Array, trie: Trie, rule: ContextRule) -> Hits:
    """Return all lexicon hits in the texts, in order. Words are alphanumeric runs, matched case-insensitively."""
    code_points, offsets = letters.array_to_code_points(texts)
    chars = letters.fold_case(code_points)
    is_between_letters = letters.is_prev_flagged(
        chars != 0, offsets
    ) & letters.is_next_flagged(chars != 0, offsets)
    mask_positions = np.flatnonzero(
        is_between_letters
        & np.isin(code_points, letters.string_to_code_points(_MASK_CHARS), kind="sort")
    )
    chars[mask_positions] = code_points[mask_positions]
    is_letter = chars != 0
    word_starts = np.flatnonzero(
        is_letter & ~letters.is_prev_flagged(is_letter, offsets)
    )
    last_char_idx = np.flatnonzero(
        is_letter & ~letters.is_next_flagged(is_letter, offsets)
    )
    vocab_chars, vocab_offsets, vocab_ids = deduplicate_sequences(
        chars[is_letter], sizes_to_offsets(last_char_idx + 1 - word_starts)
    )

    matched_vocab_ids, term_idx, edits = trie.lookup(vocab_chars, vocab_offsets)
    match_counts = np.bincount(matched_vocab_ids, minlength=len(vocab_offsets))
    word_idx, match_idx = expand_ranges(
        sizes_to_offsets(match_counts)[vocab_ids], match_counts[vocab_ids]
    )
    text_idx = find_sequence_indices(word_starts[word_idx], offsets)
    first_word_idx = np.searchsorted(word_starts, offsets)

    def get_window_bounds(radius: int) -> tuple[np.ndarray, np.ndarray]:
        return np.maximum(word_idx - radius, first_word_idx[text_idx]), np.minimum(
            word_idx + radius + 1, first_word_idx[text_idx + 1]
        )

    def has_cue(cues: str) -> np.ndarray:
        encoded_cues = pa.array(
            [cue.encode("utf-32-le") for cue in cues.split()], pa.large_binary()
        )
        is_cue = pc.is_in(
            to_binary_array(vocab_chars, vocab_offsets), encoded_cues
        ).to_numpy(zero_copy_only=False)
        low, high = np.searchsorted(
            np.flatnonzero(is_cue[vocab_ids]), get_window_bounds(rule.cue_window)
        )
        return high > low

    # A hit is quoted if the nearest preceding quotation mark is an opening quote and another mark follows the hit.
    quote_positions = np.flatnonzero(
        ~is_between_letters
        & np.isin(code_points, letters.string_to_code_points(_QUOTES), kind="sort")
    )
    is_opening = letters.is_next_flagged(is_letter, offsets)[quote_positions] | np.isin(
        code_points[quote_positions], letters.string_to_code_points(_OPENING_QUOTES)
    )
    low, high = get_window_bounds(rule.quote_window + 1)
    search_start = np.where(
        low == word_idx - rule.quote_window - 1, last_char_idx[low], offsets[text_idx]
    )
    search_end = np.where(
        high == word_idx + rule.quote_window + 2,
        word_starts[high - 1],
        offsets[text_idx + 1],
    )
    first_quote, next_quote, quote_stop = np.searchsorted(
        quote_positions, [search_start, word_starts[word_idx], search_end]
    )
    is_quoted = (
        (first_quote < next_quote)
        & (next_quote < quote_stop)
        & np.append(is_opening, False)[next_quote - 1]
    )

    context_weights = np.select(
        [is_quoted, has_cue(rule.addressing_words)], [rule.quoted, rule.addressed], 1.0
    )
    context_weights *= np.where(has_cue(rule.reporting_words), rule.reported, 1.0)
    return Hits(
        text_idx,
        word_idx - first_word_idx[text_idx],
        term_idx[match_idx],
        edits[match_idx],
        context_weights,
    )
