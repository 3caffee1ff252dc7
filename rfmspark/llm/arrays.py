"""Numpy helpers shared by the operators: packed texts, words and window hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Base of the polynomial window hash and its inverse modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15
HASH_INVERSE = pow(HASH_BASE, -1, 2**64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class WindowHash:
    """64-bit hashes of any windows of a sequence, each in constant time."""

    def __init__(self) -> None:
        self.power = self.inverse = np.ones(1, np.uint64)

    def load(self, symbols: np.ndarray) -> WindowHash:
        """Take the sequence whose windows ``of`` hashes."""
        n = len(symbols) + 1
        if n > len(self.power):
            for name, base in (("power", HASH_BASE), ("inverse", HASH_INVERSE)):
                steps = np.full(2 * n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(symbols * self.power[: n - 1], out=self.sums[1:])
        return self

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the windows [start, end)."""
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def all_of(self, length: int) -> np.ndarray:
        """Hashes of the windows of one length at every start."""
        starts = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:starts]) * self.inverse[:starts])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text or binary column and the row offsets in them (null: empty)."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Batches cut to rows whose texts hold about ``size`` bytes; a longer text stays whole."""
    for batch in batches:
        lengths = text_bytes(batch.column(column))[1][1:]
        start = 0
        while start < batch.num_rows:
            base = lengths[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(lengths, base + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the runs outside space and U+0009 to U+000D, of packed texts.

    Returns each word's start and end byte and, for each text, the number of
    words before it (one entry more than texts).
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = (data != 32) & ((data < 9) | (data > 13))
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[edges] = inside[edges]
    last = inside[:-1] & (~inside[1:] | first[1:])
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)
