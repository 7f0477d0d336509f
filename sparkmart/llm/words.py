"""Words of whole texts as numpy arrays, read straight from Arrow buffers.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return; A-Z count as a-z.  Texts are taken
in slices of about 256 KB, so memory stays small and close to the processor.  A text
longer than a slice is a slice by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
_PRIME = 0x9E3779B97F4A7C15 | 1
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD_BYTE = np.ones(256, dtype=bool)
_WORD_BYTE[[32, 9, 10, 11, 12, 13]] = False


class Words(NamedTuple):
    first_row: int  # of the batch
    rows: int
    row: np.ndarray  # of each word, counted from first_row
    start: np.ndarray  # byte offsets into data
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray  # lower-case bytes
    raw: np.ndarray  # bytes as they are
    bounds: np.ndarray  # byte offsets of the texts
    sums: np.ndarray  # running hash sums, for hashes of parts of words
    down: np.ndarray

    def part_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from start to end, wherever they stand."""
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0x7FB5D329728EA185)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for hashes, faster than ``np.unique``."""
    ordered = np.sort(values)
    first = np.ones(len(ordered), dtype=bool)
    first[1:] = ordered[1:] != ordered[:-1]
    return ordered[first]


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES)
            tables = []
            for base in (_PRIME, pow(_PRIME, -1, 1 << 64)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                tables.append(np.cumprod(steps, dtype=np.uint64))
            if size > SLICE_BYTES:  # a very long text: don't keep its tables
                return tables[0][:n], tables[1][:n]
            self.up, self.down = tables
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets and bytes of a string column; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    return offsets, np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)


def byte_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, row bounds (from 0) and bytes of consecutive slices of whole texts."""
    offsets, data = _buffers(column)
    row, n = 0, len(offsets) - 1
    while row < n:
        stop = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), n)
        yield row, offsets[row: stop + 1] - offsets[row], data[offsets[row]: offsets[stop]]
        row = stop


def words_of(column: pa.Array) -> Iterator[Words]:
    for first, bounds, raw in byte_slices(column):
        data = _LOWER[raw]
        inside = _WORD_BYTE[data]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = bounds[(bounds > 0) & (bounds < len(data))]
        before[edges] = False
        after[edges - 1] = False
        start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        up, down = _POWERS.get(len(data) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_CODES[data] * up[:-1], out=sums[1:])
        hashes = mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))
        yield Words(first, len(bounds) - 1, np.searchsorted(bounds[1:], start, side="right"),
                    start, end, hashes, data, raw, bounds, sums, down)


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct word-shingle hashes of every text.

    A text of fewer words than ``width`` has its whole sequence as one shingle;
    a text without words has none.
    """
    weights = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for w in words_of(column):
        bounds = np.searchsorted(w.row, np.arange(w.rows + 1))
        full = np.zeros(max(len(w.hash) - width + 1, 0), dtype=np.uint64)
        for k in range(width):
            full += w.hash[k: k + len(full)] * weights[k]
        full = mix(full)
        for r in range(w.rows):
            a, b = bounds[r], bounds[r + 1]
            if b - a >= width:
                yield w.first_row + r, distinct(full[a: b - width + 1])
            elif b > a:
                short = (w.hash[a:b] * weights[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield w.first_row + r, mix(np.array([short], dtype=np.uint64))
            else:
                yield w.first_row + r, np.zeros(0, dtype=np.uint64)
