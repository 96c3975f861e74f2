"""Whole batches of texts as NumPy arrays, so that per-word work needs no Python loop."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32  # A-Z only; all other bytes stay as they are

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
SLICE_BYTES = 1 << 20


def utf8(column) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column laid end to end, and where each text starts (one more
    entry than rows). A null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]


def slices(starts: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows [first, last) of at most ``limit`` bytes, or one longer text alone."""
    first, rows = 0, len(starts) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + limit, "right")) - 1)
        yield first, last
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * _MIX
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    """Powers 0 … n-1 of the hash base, and of its inverse (modulo 2^64)."""
    global _TABLES
    if len(_TABLES[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        tables = []
        for base in (_BASE, inverse):
            t = np.full(size, base, np.uint64)
            t[0] = 1
            tables.append(np.multiply.accumulate(t))
        if size > SLICE_BYTES + 1:
            return tables
        _TABLES = tables
    return _TABLES


_TABLES = [np.zeros(0, np.uint64)] * 2


def run_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the runs values[begin[k]:end[k]], alike wherever a run stands."""
    n = len(values)
    up, down = _powers(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:n], out=total[1:])
    return mix((total[end] - total[begin]) * down[begin])


def words(data: np.ndarray, starts: np.ndarray, spaces: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words (runs of bytes other than ``spaces``, by default the six of ASCII) of the texts laid end to end:
    start, end and 64-bit hash of each, and the first word's index of each text (plus the total)."""
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~spaces[data]
    change = inside[1:] != inside[:-1]
    change[starts] |= inside[1:][starts] & inside[:-1][starts]  # a text ends inside a run
    edges = np.flatnonzero(change)
    if len(starts) > 2:
        # Where one text's last word touches the next text's first, the edge closes and opens.
        joined = starts[1:-1]
        joined = np.unique(joined[inside[1:][joined] & inside[:-1][joined]])
        edges = np.sort(np.concatenate([edges, joined]))
    begin, end = edges[0::2], edges[1::2]
    return begin, end, run_hashes(data, begin, end), np.searchsorted(begin, starts)


def shingles(h: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; entry i covers words i … i+size-1."""
    n = len(h) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = h[:n].copy()
    for k in range(1, size):
        out = out * _BASE + h[k:k + n]
    return mix(out)


def shingle_sets(data: np.ndarray, starts: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its word shingles, ASCII case ignored. A text of
    fewer words has its whole sequence as its one shingle; one without words has none."""
    _, _, h, first = words(LOWER[data], starts)
    runs = shingles(h, size)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            yield np.unique(runs[a:b - size + 1])
        elif b > a:
            yield shingles(h[a:b], b - a) ^ np.uint64(b - a)
        else:
            yield runs[:0]
