"""The best-ranked items inside a range of values, for many ranges over one fixed list.

Items are sorted by value and cut into leaves. A binary tree over the leaves keeps, for
every node, the best ranks below it. A range is made up of two partly covered leaves and a
few whole nodes, so a query looks at a number of items that hardly grows with the list.
"""

from __future__ import annotations

import numpy as np

LEAF = 512


def _best(ranks: np.ndarray, k: int) -> np.ndarray:
    """The `k` smallest ranks of every row."""
    return ranks if ranks.shape[1] <= k else np.partition(ranks, k - 1, axis=1)[:, :k]


class RangeIndex:
    """`values` of items that are given in rank order, best first; null values as NaN are in no range."""

    def __init__(self, values: np.ndarray, k: int, leaf: int = LEAF):
        known = np.flatnonzero(~np.isnan(values))
        self.order = known[np.argsort(values[known], kind="stable")]
        self.values, self.k, self.leaf = values[self.order], k, leaf
        self.none = len(values)
        leaves = -(-len(self.order) // leaf)
        level = np.full(leaves * leaf, self.none)
        level[:len(self.order)] = self.order
        self.levels = [_best(level.reshape(leaves, leaf), k)]
        while len(self.levels[-1]) > 1:
            below = self.levels[-1]
            if len(below) % 2:
                below = np.vstack([below, np.full((1, below.shape[1]), self.none)])
            self.levels.append(_best(below.reshape(len(below) // 2, -1), k))

    def top(self, low: float, high: float) -> np.ndarray:
        """Ranks of the best `k` items with `low` <= value <= `high`, in order."""
        start = int(np.searchsorted(self.values, low, side="left"))
        end = int(np.searchsorted(self.values, high, side="right"))
        first, last = -(-start // self.leaf), end // self.leaf
        if first >= last:
            found = [self.order[start:end]]
        else:
            found = [self.order[start:first * self.leaf], self.order[last * self.leaf:end]]
            for level in self.levels:
                if first >= last:
                    break
                if first % 2:
                    found.append(level[first])
                    first += 1
                if last % 2:
                    last -= 1
                    found.append(level[last])
                first, last = first // 2, last // 2
        ranks = np.sort(np.concatenate(found))[:self.k]
        return ranks[ranks < self.none]


def reachable(values: np.ndarray, k: int, spread: float, bins: int = 64) -> np.ndarray:
    """The ranks of all items that can be among the best `k` of some range that ends at `spread` times its start or later.

    Such a range holds all values up to the root of `spread` above an item in it, or as far
    below. So an item with `k` better ones on either side is never wanted. They are counted
    in `bins` steps of equal ratio a side. `values` come in rank order, as for `RangeIndex`.
    """
    known = np.flatnonzero(values > 0)
    zeros = np.flatnonzero(values == 0)[:k]
    if not len(known):
        return zeros
    step = np.log(spread) / 2 / (bins + 1) * (1 - 1e-9)
    at = np.floor(np.log(values[known]) / step).astype(np.int64)
    at += bins - at.min()
    order = np.argsort(at, kind="stable")
    place = np.arange(len(order)) - np.searchsorted(at[order], at[order])
    first = order[place < k]
    best = np.full((at.max() + 2, k), len(values))
    best[at[first], place[place < k]] = known[first]
    width = 1
    while width < bins:
        after = np.vstack([best[width:], np.full((width, k), len(values))])
        best = _best(np.hstack([best, after]), k)
        width *= 2
    last = best.max(axis=1)
    return np.sort(np.concatenate([zeros, known[known <= np.maximum(last[at + 1], last[at - bins])]]))
