"""Helpers for converting text to flat code point arrays and case folding them."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadmart.llm.arrays import flatten_bytes, sizes_to_offsets

# All letters and digits are in the first four Unicode planes.
_CASE_FOLD_TABLE = np.array(
    [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else 0
        for char in map(chr, range(0x40000))
    ],
    np.uint32,
)


def array_to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points and offsets of a string array, which must not contain nulls."""
    return string_to_code_points(
        flatten_bytes(texts)[0].tobytes().decode()
    ), sizes_to_offsets(pc.utf8_length(texts).to_numpy())


def string_to_code_points(text: str) -> np.ndarray:
    """Return the code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def fold_case(code_points: np.ndarray) -> np.ndarray:
    """Lowercase letters, marks and digits, and map all other characters to 0."""
    return _CASE_FOLD_TABLE.take(code_points, mode="clip")


def is_prev_flagged(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return, for each character, whether the previous character in the same text is flagged."""
    shifted = np.concatenate([[False], flags])
    shifted[offsets] = False
    return shifted[:-1]


def is_next_flagged(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return, for each character, whether the next character in the same text is flagged."""
    shifted = np.concatenate([flags, [False]])
    shifted[offsets] = False
    return shifted[1:]
