"""Vectorised words and hashes over the UTF-8 bytes of an Arrow text column.

Spark hands each task its rows as Arrow batches. These helpers view the text
buffer as one numpy byte array and find every word, word shingle or byte gram
of many documents at once, so a task spends a few array operations per byte
instead of Python calls per word. Slices hold whole documents and about
``SLICE_BYTES`` bytes, which bounds a task's memory whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
# Documents per slice: their number fits the upper 12 bits of a sort key.
SLICE_DOCUMENTS = 1 << 12

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240430).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {m: np.ones(1, np.uint64) for m in (_MULTIPLIER, _INVERSE)}


def _table_of_powers(base: int, length: int) -> np.ndarray:
    table = _powers[base]
    while len(table) < length:
        step = np.uint64(pow(base, len(table), 1 << 64))
        table = np.concatenate([table, table * step])
    _powers[base] = table
    return table[:length]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every result bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@dataclass
class TextSlice:
    """Whole documents: their bytes one after another and where each starts."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def prefix_hashes(self, byte_values: np.ndarray) -> np.ndarray:
        """Running polynomial hashes; ``gram_hashes`` takes differences of them."""
        return running_hashes(byte_values[self.data])


def running_hashes(values: np.ndarray) -> np.ndarray:
    """Running polynomial hashes of 64-bit values, for ``gram_hashes``."""
    running = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _table_of_powers(_MULTIPLIER, len(values)), out=running[1:])
    return running


def gram_hashes(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the strings [start, end), equal for equal strings."""
    inverse = _table_of_powers(_INVERSE, len(running))
    return mix((running[ends] - running[starts]) * inverse[starts])


def text_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[TextSlice]:
    """Cut a text column into slices of whole documents; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), row + SLICE_DOCUMENTS, len(column))
        yield TextSlice(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def folded_bytes() -> np.ndarray:
    """Byte values for hashing that treat A-Z as a-z."""
    values = _BYTE_VALUES.copy()
    values[65:91] = values[97:123]
    return values


FOLDED = folded_bytes()
EXACT = _BYTE_VALUES


def byte_class(characters: bytes) -> np.ndarray:
    """A lookup table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


WHITE_SPACE = byte_class(b"\x20\x09\x0a\x0b\x0c\x0d")


@dataclass
class Words:
    """Words of a slice: byte range, document number and hash of each."""

    starts: np.ndarray
    ends: np.ndarray
    documents: np.ndarray
    hashes: np.ndarray


def find_words(piece: TextSlice, separators: np.ndarray = WHITE_SPACE, kinds: np.ndarray | None = None,
               byte_values: np.ndarray = FOLDED) -> Words:
    """Maximal runs of bytes that are no separators; no word crosses documents.

    With ``kinds`` (a number per byte value) a word also ends where the kind
    changes, unless one of the two kinds is 0. ``byte_values`` decides which
    words are hashed alike, by default those that differ in ASCII case only.
    """
    inside = np.zeros(len(piece.data) + 1, bool)
    inside[:-1] = ~separators[piece.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = piece.offsets[:-1]
    firsts = firsts[firsts < len(piece.data)]
    begins[firsts] = inside[firsts]
    if kinds is not None and len(piece.data):
        kind = kinds[piece.data]
        begins[1:-1] |= inside[:-2] & inside[1:-1] & (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
    finishes = np.zeros(len(inside), bool)
    finishes[1:] = inside[:-1] & (~inside[1:] | begins[1:])
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes)
    documents = np.searchsorted(piece.offsets, starts, side="right") - 1
    return Words(starts, ends, documents, gram_hashes(piece.prefix_hashes(byte_values), starts, ends))


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of one document and the
    number of the first word. A document of fewer words has one shingle, its
    whole word sequence; one without words has none."""
    count = len(words.hashes)
    total = np.zeros(count, np.uint64)
    lengths = np.zeros(count, np.uint64)
    for step in range(size):
        upto = count - step
        if upto <= 0:
            break
        same = words.documents[step:] == words.documents[:upto]
        total[:upto] += np.where(same, words.hashes[step:] * np.uint64(pow(0xBF58476D1CE4E5B9, step + 1, 1 << 64)), 0)
        lengths[:upto] += same
    first = np.ones(count, bool)
    first[1:] = words.documents[1:] != words.documents[:-1]
    kept = np.flatnonzero((lengths == size) | first)
    return mix(total[kept] + lengths[kept]), kept
