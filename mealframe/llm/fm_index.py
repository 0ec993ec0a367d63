"""An FM-index over word numbers: which windows of a text occur more than once.

The index is the Burrows-Wheeler transform of the sequence in a wavelet tree, whose
levels are bit arrays with a running count for every 64 bits. Backward search walks many
patterns at once, one word a step, with a few array operations per level.
"""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


def _order(symbols: np.ndarray, context: int) -> np.ndarray:
    """Suffixes sorted by their first `context` symbols at least, by ranks of ever longer prefixes."""
    ranks, length = symbols.astype(np.int64), 1
    while True:
        bits = max(1, int(ranks.max()).bit_length())
        joined = min(3, 63 // bits)
        keys = ranks.copy()
        for i in range(1, joined):
            keys <<= bits
            if i * length < len(ranks):
                keys[:-i * length] |= ranks[i * length:]
        length *= joined
        if length >= context:
            return np.argsort(keys, kind="stable")
        ranks = np.unique(keys, return_inverse=True)[1]


class FMIndex:
    """Counts of patterns in `symbols`, numbers from 0 on, for patterns shorter than `context`."""

    def __init__(self, symbols: np.ndarray, context: int):
        last = symbols[_order(symbols, context) - 1]
        self.size, n_symbols = len(symbols), int(symbols.max()) + 1
        self.levels = []
        for bit in reversed(range(max(1, (n_symbols - 1).bit_length()))):
            ones = (last >> bit) & 1 == 1
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)))[:-1]
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            last = np.concatenate((last[~ones], last[ones]))
        # From a place at the bottom of the tree to one among the sorted suffixes.
        starts = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=n_symbols))))[:-1]
        every = np.arange(n_symbols)
        self.shift = np.zeros(n_symbols, np.int64)
        self.shift = starts - self.extended(np.zeros(n_symbols, np.int64), every)

    def extended(self, at: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Where suffixes that begin with `symbols` and go on from `at` are in the order."""
        for bit, packed, before, zeros in self.levels:
            block, rest = at >> 6, (at & 63).astype(np.uint64)
            ones = before[block] + np.bitwise_count(packed[block] & ((_ONE << rest) - _ONE))
            at = np.where((symbols >> bit) & 1 == 1, zeros + ones, at - ones)
        return at + self.shift[symbols]


def repeated_windows(index: FMIndex, symbols: np.ndarray, begins: np.ndarray, windows: np.ndarray,
                     window: int) -> np.ndarray:
    """For each passage, a bit for every window of it that occurs at least twice in the index.

    `symbols` is the indexed sequence, in which passage `i` begins at `begins[i]` and has
    `windows[i]` windows, 63 at most. A passage is matched backwards from its end first,
    which settles all windows inside the match. The others are tried from the front: the
    word that ends a match rules out every window up to it.
    """
    found = np.zeros(len(begins), np.int64)
    who = np.arange(len(begins))
    first, last = begins.copy(), begins + windows - 1
    at, whole = last + window - 1, np.ones(len(begins), bool)
    low, high = np.zeros(len(begins), np.int64), np.full(len(begins), index.size)
    while len(who):
        both = index.extended(np.concatenate((low, high)), np.tile(symbols[at], 2))
        low, high = both[:len(who)], both[len(who):]
        fails = high - low < 2
        ends = fails | (at == first)
        if ends.any():
            done = np.flatnonzero(ends)
            start = at[done] + fails[done]
            own_first, own_last, own_whole = first[done], last[done], whole[done]
            until = np.where(own_whole, own_last, own_first)
            matched = np.maximum(until - start + 1, 0)
            place = np.where(matched > 0, start - begins[who[done]], 0)
            found[who[done]] |= ((1 << matched) - 1) << place
            last[done] = np.where(own_whole, np.minimum(own_last, start) - 1, own_last)
            first[done] = np.where(own_whole, own_first, np.maximum(start, own_first + 1))
            whole[done], low[done], high[done] = False, 0, index.size
        at = np.where(ends, first + window - 1, at - 1)
        going = first <= last
        if not going.all():
            who, first, last, at, whole, low, high = (x[going] for x in (who, first, last, at, whole, low, high))
    return found
