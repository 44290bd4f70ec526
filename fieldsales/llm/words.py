"""Words of many texts at once, as arrays of 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Hashes depend on the word's bytes alone, so they
agree across tasks and machines.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

# Odd multipliers of the polynomial word hashes; two give 128 bits together.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_KEPT = 1 << 21     # powers that stay in memory, enough for slices of 2 MB

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of ``base`` and of its inverse.

    Ordinary slices of texts share one table; that of a longer text is not kept.
    """
    return _kept_powers(base) if size <= _KEPT else _count_powers(base, size)


def _count_powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(b: int) -> np.ndarray:
        steps = np.full(size, b, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return run(base), run(pow(base, -1, 1 << 64))


@lru_cache(maxsize=len(BASES))
def _kept_powers(base: int) -> tuple[np.ndarray, np.ndarray]:
    return _count_powers(base, _KEPT)


def word_starts(data: np.ndarray) -> np.ndarray:
    """Whether a word begins at each byte of one text; its first byte always counts."""
    inside = ~_SEPARATOR[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[:1] = True
    return starts


class Words:
    """The words of an Arrow string column.

    ``first[d]:first[d + 1]`` are the words of row ``d``; ``start`` and ``end``
    are their byte positions in ``data``.  A null row has no words.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = texts.cast(pa.large_string())
        buffers = texts.buffers()
        offsets = np.frombuffer(buffers[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        low, high = int(offsets[0]), int(offsets[-1])
        data = np.frombuffer(buffers[2], np.uint8)[low:high] if buffers[2] else np.zeros(0, np.uint8)
        offsets = offsets - low
        if texts.null_count:
            valid = np.asarray(texts.is_valid())
            data = data.copy()
            for d in np.flatnonzero(~valid):
                data[offsets[d]:offsets[d + 1]] = 0x20
        self.data = _LOWER[data] if lower else data
        inside = ~_SEPARATOR[self.data]
        edge = np.zeros(len(inside) + 1, bool)
        edge[offsets] = True
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1] | edge[1:-1]
        ends[:-1] &= ~inside[1:] | edge[1:-1]
        self.start, self.end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, offsets)

    def hashes(self, which: int = 0) -> np.ndarray:
        if not len(self.data):
            return np.zeros(0, np.uint64)
        up, down = _powers(BASES[which], len(self.data))
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data + np.uint64(1)) * up[:len(self.data)], out=total[1:])
        return mix((total[self.end] - total[self.start]) * down[self.start])


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on (order counts); shorter by n - 1."""
    m = len(words) - n + 1
    if m <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(m, np.uint64)
    for k in range(n):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += words[k:k + m]
    return mix(out)


def span_hashes(words: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Hash of each span ``words[low:high]``; equal word sequences give equal hashes."""
    up, down = _powers(BASES[1], len(words) + 1)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:len(words)], out=total[1:])
    return mix((total[high] - total[low]) * down[low] + (high - low).astype(np.uint64))
