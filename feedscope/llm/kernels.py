"""Vectorised text helpers that run inside Spark tasks on one Arrow batch at a time."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
SPACES = b"\t\n\v\f\r "
IS_SPACE = np.isin(np.arange(256), list(SPACES))

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def release_memory() -> None:
    """Gives memory that this worker no longer uses back to the system, for its neighbours."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def slices(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of items of at most ``limit`` in total size, or one larger item."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, stop
        start = stop


def word_bounds(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs without ASCII white space, and each text's first word number."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(at), np.int64)
    solid = ~IS_SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    edges = at[:-1][at[:-1] < at[1:]]
    first[edges] = solid[edges]
    ends = at[1:][at[:-1] < at[1:]] - 1
    last[ends] = solid[ends]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, at)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class SpanHasher:
    """64-bit hashes of any spans of one buffer, each from two entries of a running sum."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(SpanHasher._powers) < n:
            inverse = pow(_MULTIPLIER, -1, 2**64)
            for name, base in (("_powers", _MULTIPLIER), ("_inverses", inverse)):
                table = np.full(n, base, np.uint64)
                table[0] = 1
                setattr(SpanHasher, name, np.multiply.accumulate(table))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(_BYTE_CODES[data] * self._powers[:n - 1], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self._inverses[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hashes of every span of ``width`` bytes, by start."""
        n = len(self.sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[width:] - self.sums[:n]) * self._inverses[:n])


class KeyIndex:
    """Finds the row numbers of distinct 64-bit keys, by open addressing."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys.astype(np.uint64, copy=False)
        bits = max(4, (2 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.table = np.full(1 << bits, -1, np.int32)
        rows, slot = np.arange(len(keys), dtype=np.int32), self._slot(self.keys)
        while len(rows):
            free = self.table[slot] < 0
            self.table[slot[free]] = rows[free]
            left = self.table[slot] != rows
            rows, slot = rows[left], (slot[left] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(_MULTIPLIER)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1, np.int32)
        slot = self._slot(keys)
        rows = self.table[slot]
        other = np.flatnonzero((self.keys[rows] != keys) & (rows >= 0))
        while len(other):
            slot[other] = (slot[other] + 1) & self.mask
            rows[other] = self.table[slot[other]]
            now = rows[other]
            other = other[(now >= 0) & (self.keys[now] != keys[other])]
        return rows


def counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs."""
    keys = np.sort(keys)
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.diff(np.r_[first, len(keys)])


class KeyCounts:
    """Adds up counts by key, merging as it goes so that repeated keys take no room."""

    def __init__(self):
        self.parts, self.waiting, self.known = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0, 0

    def add(self, keys: np.ndarray, n: np.ndarray) -> None:
        self.parts.append((keys, n))
        self.waiting += len(keys)
        if self.waiting > max(1 << 19, self.known):
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct keys in order, and their counts."""
        keys, n = (np.concatenate(x) for x in zip(*self.parts))
        self.parts.clear()
        order = np.argsort(keys)
        keys, n = keys[order], n[order]
        if len(keys):
            first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            keys, n = keys[first], np.add.reduceat(n, first)
        self.parts, self.waiting, self.known = [(keys, n)], 0, len(keys)
        return keys, n
