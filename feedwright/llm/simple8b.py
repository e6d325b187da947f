"""Simple-8b coding of unsigned integers: 4 selector bits and 60 data bits in each 64-bit word.

A selector says how many values share the word and how many bits each has.  Values of more than
60 bits are escapes: their word has selector 0 and their values are kept apart, in order.
Coding works on blocks of values side by side and decoding on all words with one selector at
once, so neither loops over single values.
"""

from __future__ import annotations

import numpy as np

#: Values per word and bits per value, for selectors 1 to 14.
COUNTS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BLOCK = 4096


def _selectors(values: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and selector of each word, taking as many values into a word as fit.

    The best selector at every place follows from running maxima of the values' widths.  The words
    of all blocks are then stepped through together.
    """
    size, room = len(values), int(COUNTS.max())
    blocks = -(-size // block)
    width = np.full(blocks * block, 255, dtype=np.uint8)
    width[:size] = np.maximum(np.frexp(values.astype(np.float64))[1], 1)
    width = np.hstack([width.reshape(blocks, block), np.full((blocks, room), 255, np.uint8)]).ravel()  # no word crosses a block
    highest = {1: width}  # of as many widths from each place on
    for n in (1, 2, 4, 8, 16):
        highest[2 * n] = np.maximum(highest[n][:-n], highest[n][n:])
    best = np.zeros(len(width), dtype=np.uint8)
    for s in range(14, 0, -1):
        count = int(COUNTS[s])
        half = 1 << (count.bit_length() - 1)
        top = highest[half]
        top = np.maximum(top[:len(top) - count + half], top[count - half:])
        best[:len(top)][top <= BITS[s]] = s
    steps = np.maximum(COUNTS, 1)
    at, end = np.arange(blocks) * (block + room), np.minimum(np.arange(1, blocks + 1) * block, size) - np.arange(blocks) * block
    end = at + end
    found = []
    while len(at):
        found.append(at)
        at = at + steps[best[at]]
        if (at >= end).any():
            at, end = at[at < end], end[at < end]
    found = np.sort(np.concatenate(found))
    return found - found // (block + room) * room, best[found].astype(np.int64)


def encode(values: np.ndarray, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code ``values``: the words, the first word of each block of ``block`` values, and the escaped values."""
    values = np.ascontiguousarray(values, dtype=np.uint64)
    if not len(values):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts, selectors = _selectors(values, block)
    words = selectors.astype(np.uint64) << np.uint64(60)
    for s in np.unique(selectors):
        at = np.flatnonzero(selectors == s)
        if s:
            for i in range(COUNTS[s]):
                words[at] |= values[starts[at] + i] << np.uint64(i * BITS[s])
    return words, np.searchsorted(starts, np.arange(0, len(values), block)), values[starts[selectors == 0]]


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The values behind ``words``; ``escapes`` holds those of their selectors 0, in order."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = np.maximum(COUNTS[selectors], 1)
    starts = np.cumsum(counts) - counts
    values = np.empty(int(counts.sum()), dtype=np.uint64)
    for s in np.unique(selectors):
        at = np.flatnonzero(selectors == s)
        if s == 0:
            values[starts[at]] = escapes
        else:
            mask = np.uint64((1 << int(BITS[s])) - 1)
            for i in range(COUNTS[s]):
                values[starts[at] + i] = (words[at] >> np.uint64(i * BITS[s])) & mask
    return values
