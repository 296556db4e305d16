"""Vectorised word and shingle hashing over Arrow string columns.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; only A-Z are lower-cased.  Every function works
on the UTF-8 bytes of a whole column in pieces of bounded size, so one very
long text needs no more memory than many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
PIECE_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_rng = np.random.default_rng(20240607)
_BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_PLACES = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd multiplier and of its inverse modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        inverse = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
        size = max(n, PIECE_BYTES + 1)
        _powers[:] = [
            np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)], dtype=np.uint64)
            for base in (_MULTIPLIER, inverse)
        ]
    return _powers[0], _powers[1]


def utf8_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than rows) and bytes of a string column; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    kind = np.int64 if wide else np.int32
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1]
    starts = starts.astype(np.int64) if len(starts) else np.zeros(1, np.int64)
    body = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return starts, body


def pieces(starts: np.ndarray, body: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Byte ranges of about ``limit`` bytes that never cut a word."""
    at, end = int(starts[0]), int(starts[-1])
    while at < end:
        to, step = min(end, at + limit), limit
        while to < end:
            border = int(starts[np.searchsorted(starts, to, "right") - 1])
            if border > at:
                to = border
                break
            spaces = np.flatnonzero(IS_SPACE[body[at + 1 : to]])
            if len(spaces):
                to = at + 1 + int(spaces[-1])
                break
            step *= 2
            to = min(end, at + step)
        yield at, to
        at = to


def word_spans(starts: np.ndarray, body: np.ndarray, at: int, to: int) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word in ``body[at:to]``, relative to ``at``."""
    solid = ~IS_SPACE[body[at:to]]
    n = to - at
    fresh = np.zeros(n + 1, dtype=bool)  # positions where a text begins
    low, high = np.searchsorted(starts, [at, to])
    fresh[starts[low:high] - at] = True
    fresh[0] = fresh[n] = True
    before = np.r_[False, solid[:-1]]
    first = np.flatnonzero(solid & (~before | fresh[:n]))
    after = np.r_[solid[1:], False]
    last = np.flatnonzero(solid & (~after | fresh[1:])) + 1
    return first, last


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and each text's first word position
    (one more entry than texts)."""
    starts, body = utf8_buffers(column)
    found, places = [], []
    for at, to in pieces(starts, body):
        up, down = _power_tables(to - at + 1)
        values = _BYTE_VALUES[body[at:to]]
        values *= up[: to - at]
        total = np.zeros(to - at + 1, np.uint64)
        np.cumsum(values, out=total[1:])
        first, last = word_spans(starts, body, at, to)
        sums = (total[last] - total[first]) * down[first]
        found.append(mix(sums + (last - first).astype(np.uint64)))
        places.append(first + at)
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    return np.concatenate(found), np.searchsorted(np.concatenate(places), starts)


def shingle_hashes(
    words: np.ndarray, bounds: np.ndarray, size: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and each text's first one.

    A text with fewer words has its whole sequence as one run; a text without
    words has none.
    """
    counts = np.diff(bounds)
    sizes = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.r_[0, np.cumsum(sizes)]
    out = np.empty(out_bounds[-1], np.uint64)
    if len(words) >= size:
        n = len(words) - size + 1
        runs = words[:n] * _PLACES[0]
        for j in range(1, size):
            runs += words[j : j + n] * _PLACES[j]
        inside = np.zeros(len(words) + 1, np.int64)  # +1 where a text's runs begin, -1 past them
        full = counts >= size
        np.add.at(inside, bounds[:-1][full], 1)
        np.add.at(inside, bounds[1:][full] - size + 1, -1)
        keep = np.cumsum(inside[:n]) > 0
        target = np.repeat(full, sizes)
        out[target] = runs[keep]
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        if len(short):
            total = np.full(len(short), length, np.uint64)
            for j in range(length):
                total += words[bounds[short] + j] * _PLACES[j]
            out[out_bounds[short]] = total
    return mix(out), out_bounds


def distinct_per_text(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of every text, and each text's first one."""
    parts = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    sizes = np.fromiter((len(p) for p in parts), np.int64, len(parts))
    joined = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return joined, np.r_[0, np.cumsum(sizes)]
