"""Parse the bytes of a CSV extract into records and fields, one chunk of complete records at a time."""

import csv
import io
import re
from collections.abc import Iterator, Sequence
from typing import BinaryIO, TypedDict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATOR = ";"
ENCODING = "ISO-8859-1"

# Sentinel: a private-use character that cannot occur in a Latin-1 file.
NOT_LATIN_1 = chr(0xE000)

_QUOTE, _SEMICOLON, _CR, _LF = b'";\r\n'

# Match text up to the first unclosed quoted field. A quote only opens a quoted field at the start of that field.
_CLOSED_QUOTES_PATTERN = re.compile(
    rb"""(?: [^"]++                               # no quote at all
           | (?<![^;\n]) (?:"[^"]*+")++ (?!")     # a quoted field, in which quotes are doubled
           | (?<=[^;\n]) "                        # a quote in the middle of a field
         )*+""",
    re.VERBOSE,
)

# Only LF and CRLF terminate a record, so a lone CR is masked before the text reaches the csv module.
_LONE_CR_PATTERN = re.compile(r"\r(?!\n|\Z)")


class CsvChunk(TypedDict):
    """A chunk of complete CSV records. `text` excludes the header. Every file has a chunk with `piece_no` 0."""

    header: list[str]
    piece_no: int
    text: bytes


def split_csv(stream: BinaryIO, chunk_bytes: int) -> Iterator[CsvChunk]:
    """Split a CSV stream into chunks at record boundaries, holding only one chunk in memory at a time."""
    header, _ = read_header(stream)
    yield CsvChunk(
        header=header, piece_no=0, text=_read_complete_records(stream, chunk_bytes)
    )
    for chunk_index, text in enumerate(
        iter(lambda: _read_complete_records(stream, chunk_bytes), b""), start=1
    ):
        yield CsvChunk(header=header, piece_no=chunk_index, text=text)


def read_header(stream: BinaryIO) -> tuple[list[str], str]:
    """Consume the first record and return its column names and line ending. An empty file has no column names."""
    while text := _read_complete_records(stream, 0):
        if header := next(_parse_leniently(text), None):
            return header, "\r\n" if text.endswith(b"\r\n") else "\n"
    return [], "\n"


class Records:
    """Field offsets for a chunk of complete CSV records, computed with vectorized operations over its bytes."""

    def __init__(self, text: bytes):
        # Pad with newlines so that every field has a separator before and after it.
        data = np.frombuffer(f"\n{text.decode(ENCODING)}\n\n".encode(), np.uint8)
        if not _is_well_quoted(data):
            data = np.frombuffer(f"\n{_repair_quotes(text)}\n\n".encode(), np.uint8)
        quote_offsets = np.flatnonzero(data == _QUOTE)
        separator_offsets = np.flatnonzero((data == _SEMICOLON) | (data == _LF))
        separator_offsets = separator_offsets[
            np.searchsorted(quote_offsets, separator_offsets) & 1 == 0
        ]
        starts = separator_offsets[:-1] + 1
        ends = separator_offsets[1:].copy()
        last_field_indices = np.flatnonzero(data[ends] == _LF)
        ends[last_field_indices] -= data[ends[last_field_indices] - 1] == _CR
        field_counts = np.diff(last_field_indices, prepend=-1)
        is_nonempty = (field_counts > 1) | (
            ends[last_field_indices] > starts[last_field_indices]
        )
        self._first = (last_field_indices - field_counts + 1)[is_nonempty]
        self._width = field_counts[is_nonempty]
        is_quoted = data[starts] == _QUOTE
        self._data = data
        self._starts = starts + is_quoted
        self._ends = ends - is_quoted
        self._has_doubled_quotes = (
            quote_offsets[2::2] == quote_offsets[1:-1:2] + 1
        ).any()

    def __len__(self) -> int:
        return len(self._first)

    def columns(self, column_indices: Sequence[int | None]) -> list[pa.Array]:
        """Return one array per column index. Values are null for empty or missing fields, or if the index is None."""
        positions = np.array(
            [-1 if index is None else index for index in column_indices]
        )[:, None]
        field_indices = np.minimum(self._first + positions, len(self._starts) - 1)
        is_null = (
            (positions < 0)
            | (positions >= self._width)
            | (self._starts == self._ends)[field_indices]
        )
        # Even-indexed strings are fields; odd-indexed strings are the separators and quotes between them.
        offsets = np.column_stack([self._starts, self._ends]).astype(np.int32)
        strings = pa.StringArray.from_buffers(
            offsets.size - 1, pa.py_buffer(offsets), pa.py_buffer(self._data)
        )
        values = strings.take(pa.array(2 * field_indices.ravel(), mask=is_null.ravel()))
        if self._has_doubled_quotes:
            values = pc.replace_substring(values, '""', '"')
        return [
            values.slice(i * len(self), len(self)) for i in range(len(column_indices))
        ]


def _is_well_quoted(data: np.ndarray) -> bool:
    """Check that quotes only enclose whole fields or are doubled inside them, so quote parity identifies quoted text."""
    quote_offsets = np.flatnonzero(data == _QUOTE)
    before_open = data[quote_offsets[::2] - 1]
    after_close = data[quote_offsets[1::2] + 1]
    after_close = np.where(
        (after_close == _CR) & (data[quote_offsets[1::2] + 2] == _LF), _LF, after_close
    )
    return (
        len(before_open) == len(after_close)
        and np.isin(
            [before_open, after_close], (_SEMICOLON, _LF, _QUOTE), kind="sort"
        ).all()
    )


def _repair_quotes(text: bytes) -> str:
    """Rewrite text containing stray or unclosed quotes as correctly quoted CSV."""
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=SEPARATOR, quoting=csv.QUOTE_ALL).writerows(
        _parse_leniently(text)
    )
    return buffer.getvalue()


def _parse_leniently(text: bytes) -> Iterator[list[str]]:
    """Yield the fields of each record, skipping empty lines."""
    csv.field_size_limit(2**31 - 1)
    lines = io.StringIO(
        _LONE_CR_PATTERN.sub(NOT_LATIN_1, text.decode(ENCODING)), newline="\n"
    )
    for record in filter(None, csv.reader(lines, delimiter=SEPARATOR)):
        yield [field.replace(NOT_LATIN_1, "\r") for field in record]


def _read_complete_records(stream: BinaryIO, size: int) -> bytes:
    """Read `size` bytes, then continue to a line ending outside quotes. Returns empty bytes at EOF."""
    text = stream.read(size) + stream.readline()
    scan_offset = 0
    while (scan_offset := _CLOSED_QUOTES_PATTERN.match(text, scan_offset).end()) < len(
        text
    ):
        # Double the buffered part of the open field to keep the work linear even if its quote is never closed.
        # Headers are read line by line.
        next_bytes = (
            stream.read(len(text) - scan_offset if size else 0) + stream.readline()
        )
        if not next_bytes:
            break
        text += next_bytes
    return text
