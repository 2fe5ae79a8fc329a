"""Words of whole Arrow text columns as numpy arrays, without a Python string per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Words and word sequences get 64-bit keys from prefix
sums of a polynomial hash, so any span costs two lookups whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at a time. A longer document is handled alone and whole.
# Keys take some 50 bytes of memory for each of them.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20240229).integers(1, 2**64 - 1, size=256, dtype=np.uint64)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.bases = np.array([base, pow(base, -1, 2**64)], dtype=np.uint64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            factors = np.repeat(self.bases[:, None], max(n, SLICE_BYTES + 1), axis=1)
            factors[:, 0] = 1
            self.up, self.down = np.cumprod(factors, axis=1, dtype=np.uint64)
        return self.up, self.down


_POWERS = _Powers(_BASE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_keys(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit key of ``values[start:end]`` for each span; equal spans get equal keys."""
    up, down = _POWERS.get(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """The words of some documents, one after another.

    ``bounds[i]:bounds[i + 1]`` are the words of document ``i``; word ``w`` is
    ``data[starts[w]:ends[w]]`` and ``keys[w]`` identifies its bytes."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def sequence_keys(self, n: int) -> np.ndarray:
        """Keys of the ``n``-word sequences starting at each word; shorter by ``n - 1``.
        Sequences that cross into the next document are included; see ``inside``."""
        size = max(0, len(self.keys) - n + 1)
        at = np.arange(size)
        return span_keys(self.keys, at, at + n)

    def inside(self, n: int) -> np.ndarray:
        """For each entry of ``sequence_keys(n)``: does it stay within one document?"""
        ok = np.ones(max(0, len(self.keys) - n + 1), dtype=bool)
        ends = self.bounds[1:]
        for back in range(1, n):
            at = ends - back
            ok[at[(at >= 0) & (at < len(ok))]] = False
        return ok


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null reads as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or len(at) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``SLICE_BYTES`` of text, at least one row."""
    for batch in batches:
        _, at = column_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            stop = int(np.searchsorted(at, at[row] + SLICE_BYTES, side="right")) - 1
            stop = min(max(stop, row + 1), batch.num_rows)
            yield batch.slice(row, stop - row)
            row = stop


def split_words(column: pa.Array, lower: bool = False) -> Words:
    """Find and key the words of every row; ``lower`` turns A-Z into a-z first."""
    data, at = column_bytes(column)
    if lower:
        data = _LOWER[data]
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(data, none, none, none.astype(np.uint64), np.zeros(len(at), dtype=np.int64))
    space = _SPACE[data]
    before = np.empty(len(data), dtype=bool)
    before[0], before[1:] = True, space[:-1]
    before[at[:-1][at[:-1] < len(data)]] = True
    after = np.empty(len(data), dtype=bool)
    after[-1], after[:-1] = True, space[1:]
    after[at[1:][at[1:] > 0] - 1] = True
    starts = np.flatnonzero(before & ~space)
    ends = np.flatnonzero(after & ~space) + 1
    return Words(data, starts, ends, span_keys(_CODES[data], starts, ends), np.searchsorted(starts, at))


def cut_at_words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts (``data[at[i]:at[i + 1]]``) after words: before white space that follows another
    ASCII character, and before an ASCII character other than a letter that follows a letter up
    to U+00FF. (start, end, key) of the pieces, which leave out nothing."""
    space, letter = _SPACE[data], _LETTER[data]
    ends_letter = letter.copy()
    # The letters from U+00C0 on are C3 and a second byte; two of these are signs.
    ends_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    ascii_char = data < 0x80
    begins = np.zeros(len(data), dtype=bool)
    begins[1:] = (space[1:] & ~space[:-1] & ascii_char[:-1]) | (ascii_char[1:] & ~letter[1:] & ends_letter[:-1])
    begins[at[:-1][at[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    return starts, ends, span_keys(_CODES[data], starts, ends)
