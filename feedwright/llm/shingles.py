"""Sets of 5-word shingles as sorted 64-bit hashes, computed for whole texts at once."""

from __future__ import annotations

import numpy as np

WORDS = 5

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_BYTE = np.random.default_rng(5).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_CHUNK = 1 << 16


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP = _powers(_BASE, _CHUNK)
_DOWN = _powers(pow(_BASE, -1, 2**64), _CHUNK)


def _scaled(powers: np.ndarray, base: int, size: int) -> np.ndarray:
    """Powers 0 to ``size`` - 1, from the table where it reaches."""
    if size <= len(powers):
        return powers[:size]
    return _powers(base, size)


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """The distinct shingles of a text, sorted.

    Words are runs of characters other than ASCII white space, A-Z in lower case.  A text with fewer
    than ``words`` words has one shingle, all of it; one without words has none.  A shingle's hash is
    a polynomial over its bytes, read off running sums over the whole text.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not parts:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(b" ".join(parts), dtype=np.uint8)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * _scaled(_UP, _BASE, len(data)), out=sums[1:])
    gaps = np.flatnonzero(data == 32)
    starts, ends = np.concatenate([[0], gaps + 1]), np.append(gaps, len(data))
    span = min(words, len(parts))
    starts, ends = starts[:len(parts) - span + 1], ends[span - 1:]
    hashes = (sums[ends] - sums[starts]) * _scaled(_DOWN, pow(_BASE, -1, 2**64), len(data) + 1)[starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    return np.unique(hashes)
