"""Word shingles of a text as sorted arrays of 64-bit hashes.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
A shingle is `width` words in a row; a shorter text is one shingle of all its
words, and a text without words has none.  The hash of a shingle is a
difference of two running polynomial hashes, so one pass over the text's
bytes hashes all of its shingles, whatever their length.
"""

from __future__ import annotations

import numpy as np

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20).integers(1, _MASK, 256, dtype=np.uint64, endpoint=True)


class _Powers:
    """Powers of a number modulo 2**64, grown to the longest text seen."""

    def __init__(self, base: int):
        self._base = np.uint64(base)
        self._table = np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if n > len(self._table):
            steps = np.full(max(n, 1 << 16), self._base, np.uint64)
            steps[0] = 1
            self._table = np.cumprod(steps, dtype=np.uint64)
        return self._table[:n]


_powers, _inverse_powers = _Powers(_BASE), _Powers(_INVERSE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (in place)."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h ^= h >> np.uint64(shift)
        h *= np.uint64(factor)
    h ^= h >> np.uint64(31)
    return h


def sequence_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the parts codes[start:end] of a sequence of 64-bit numbers."""
    n = len(codes)
    running = np.empty(n + 1, np.uint64)
    running[0] = 0
    np.cumsum(codes * _powers.upto(n), out=running[1:])
    return mix((running[ends] - running[starts]) * _inverse_powers.upto(n + 1)[starts])


def substring_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the substrings data[start:end] of a byte array."""
    return sequence_hashes(_BYTE_CODES[data], starts, ends)


def shingle_hashes(text: str | None, width: int = 5) -> np.ndarray:
    """The distinct shingles of a text, as sorted unsigned 64-bit hashes."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    data = np.frombuffer(b" ".join(words), np.uint8)
    gaps = np.flatnonzero(data == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(data)]))
    last = min(width, len(words)) - 1
    return np.unique(substring_hashes(data, starts[: len(starts) - last], ends[last:]))
