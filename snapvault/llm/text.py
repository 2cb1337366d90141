"""Vectorised helpers over Arrow text columns: slices of bounded size, words and their hashes.

A word is a run of characters other than the ASCII white space ``\\x20`` and
``\\x09``-``\\x0D``.  All of these are single bytes in UTF-8, so words are found on the
raw bytes of a whole column at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2_000_000

_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``limit`` bytes of ``column``; a longer text stands alone."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0))
    if not len(sizes):
        return
    group = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    edges = np.flatnonzero(np.diff(group, prepend=-1))
    for a, b in zip(edges, [*edges[1:], len(sizes)], strict=True):
        yield batch.slice(a, b - a)


def raw_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and the offsets of its rows; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data and len(column) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


@dataclass
class Words:
    """Words of several texts: byte range and row of each, and where each row's words begin."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """One 64-bit hash for each word, equal for equal bytes wherever the word stands."""
        n = len(self.data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * powers(_BASE, n)[:n], out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * powers(_BASE_INVERSE, n)[self.start]) if n else sums[:0]


def words(column: pa.Array, lower: bool = False, space: np.ndarray = _IS_SPACE) -> Words:
    """Find the words of every row; ``lower`` maps A-Z to a-z first, ``space`` tells for each byte if it parts words."""
    data, offsets = raw_bytes(column)
    if lower:
        data = _LOWER[data]
    solid = ~space[data]
    head = np.zeros(len(data) + 1, bool)
    head[offsets] = True
    begins = solid & (head[:-1] | ~np.concatenate([[False], solid[:-1]])) if len(data) else solid
    ends = solid & (head[1:] | ~np.concatenate([solid[1:], [False]])) if len(data) else solid
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(data, start, end, row, np.searchsorted(row, np.arange(len(offsets))))
