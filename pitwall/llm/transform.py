"""Equal windows of bytes through a Burrows-Wheeler transform.

The transform holds the symbol before every suffix, in the order of the suffixes. Suffixes that
start with the same string form an interval of that order, and the transform tells the intervals of
all strings that are one symbol longer to the left. Starting from the empty string, each step
extends all intervals at once. The end of an interval that is reached for the first time after k
steps separates suffixes that share k - 1 symbols. After as many steps as a window is long, the
borders found are those between different windows, whatever longer repeats there are.
"""

from __future__ import annotations

import numpy as np

# Nine bits hold a byte or an end mark; seven of them fit into one sorting key.
SYMBOL_BITS, PACKED = 9, 7


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Start of every suffix, sorted by at least the first ``depth`` symbols."""
    n = len(symbols)
    key = np.zeros(n, np.int64)
    for k in range(PACKED):
        key[:max(n - k, 0)] |= symbols[k:].astype(np.int64) << (SYMBOL_BITS * (PACKED - 1 - k))
    reach = PACKED
    while True:
        order = np.argsort(key)
        if reach >= depth:
            return order
        ranked = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        if rank[order[-1]] == n:
            return order
        key = rank * (n + 1)
        key[:max(n - reach, 0)] += rank[reach:]
        reach *= 2


def shared_prefixes(symbols: np.ndarray, length: int) -> np.ndarray:
    """A number for every position, equal where the next ``length`` symbols are equal.

    Symbol 0 ends a string; positions with fewer than ``length`` symbols before the next 0 have numbers
    without meaning. The last symbol has to be 0."""
    n = len(symbols)
    order = suffix_order(symbols, length)
    before = symbols[order - 1]
    grouped = np.argsort(before, kind="stable")
    longer = np.empty(n, np.int32)  # where the suffix that starts one symbol earlier stands
    longer[grouped] = np.arange(n)
    same = before[grouped][1:] == before[grouped][:-1]
    earlier, later = np.full(n, -1, np.int32), np.full(n, n, np.int32)  # the same symbol's neighbours
    earlier[grouped[1:][same]] = grouped[:-1][same]
    later[grouped[:-1][same]] = grouped[1:][same]

    border = np.zeros(n + 1, bool)
    border[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        size = high - low
        at = np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)
        text = before[at] != 0
        # The first and the last place of a symbol in an interval give both ends of the longer string's interval.
        low = np.sort(longer[at[text & (earlier[at] < np.repeat(low, size))]])
        high = np.sort(longer[at[text & (later[at] >= np.repeat(high, size))]]) + 1
        new = ~border[high]
        low, high = low[new].astype(np.int64), high[new].astype(np.int64)
        if not len(low):
            break
        border[high] = True
    out = np.empty(n, np.int64)
    out[order] = np.cumsum(border[:n])
    return out


def equal_windows(values: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """``shared_prefixes`` of every byte of strings stored one after another, which have ``sizes`` bytes."""
    place = np.arange(len(values)) + np.repeat(np.arange(len(sizes)), sizes)
    symbols = np.zeros(len(values) + len(sizes), np.uint16)
    symbols[place] = values.astype(np.uint16) + 1
    return shared_prefixes(symbols, length)[place]
