"""Encode text using a `tokenizers` definition, caching token ids per word when the tokenizer allows it."""

import re
from array import array
from functools import cached_property
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from roadmart.llm.arrays import flatten_bytes

# ASCII and Latin-1 letters.
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([!#$%&*,.:;?]*)")

# Synthetic text that exercises every assumption made by per-word encoding.
_PROBE_TEXT = f" {_LETTERS}  It's\tof the\nThe\r\nend. End,\x0bso?!\x0c#$%&* a#$%&*:; 12 é ́x ΟΔΟΣ "

# Cache limits that bound memory usage per Python worker.
_REMEMBERED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 40


class WordEncoder:
    """Caching encoder that matches `Tokenizer.encode(text, add_special_tokens=False)` but is several times faster."""

    def __init__(self, definition: str):
        self._definition = definition

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for non-null strings. Encode whole texts if tokenization spans word boundaries."""
        if self._words.are_separable:
            words = pc.ascii_split_whitespace(texts)
            dict_array = words.flatten().dictionary_encode()
            encoded_words = list(
                map(
                    self._words.__getitem__,
                    dict_array.dictionary.to_numpy(zero_copy_only=False),
                )
            )
            data, offsets = flatten_bytes(
                pa.array(encoded_words, pa.large_binary()).take(dict_array.indices)
            )
            offsets = offsets[words.offsets.to_numpy()]
        else:
            data, offsets = flatten_bytes(
                pa.array(
                    map(self._words.from_library, texts.to_pylist()), pa.large_binary()
                )
            )
        return data.view(np.int32), offsets // 4

    @cached_property
    def _words(self) -> "_Words":
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return _Words(tokenizer)


class _Words(dict):
    """Lazily populated cache mapping each word to its token ids, packed as 32-bit integers."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        self._model = tokenizer.model

    @cached_property
    def are_separable(self) -> bool:
        """Whether encoding each word separately gives the same token ids as encoding the whole text."""
        end_of_word_suffix = getattr(self._model, "end_of_word_suffix", None)
        required = (
            end_of_word_suffix,
            self._tokenizer.normalizer,
            self._tokenizer.pre_tokenizer,
        )
        return all(required) and b"".join(
            self[word] for word in _PROBE_TEXT.split()
        ) == self.from_library(_PROBE_TEXT)

    def from_library(self, text: str) -> bytes:
        return array(
            "i", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def __missing__(self, word: str) -> bytes:
        match = _PLAIN_WORD_PATTERN.fullmatch(word)
        if not match:
            ids = self.from_library(word)
        elif match[2] or not word.islower():
            ids = self[match[1].lower()] + self[match[2]]
        else:
            tokens = self._model.tokenize(
                word if word.isascii() else word.translate(self._spelling)
            )
            ids = array("i", [token.id for token in tokens]).tobytes()
        if len(self) >= _REMEMBERED_WORDS:
            # Frequent words tend to be cached early, so evict the newest entries first.
            for _ in range(_REMEMBERED_WORDS // 8):
                self.popitem()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Per-letter translation table that lets alphabetic words bypass the normalizer and pre-tokenizer."""
        normalize = self._tokenizer.normalizer.normalize_str
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return {
            ord(letter): "".join(part for part, _ in split(normalize(letter)))
            for letter in _LETTERS
        }
