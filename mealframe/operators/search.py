"""Exact best-set search for one meal slot, used inside grouped pandas tasks.

Penalty of a set with summed kcal K, protein P, fat F and carbs C against slot
targets k, p, f, c:

    2*max(0, K - 1.1k) + 2*max(0, 0.9k - K) + 1.5*max(0, 0.85p - P)
      + max(0, F - 1.2f) + max(0, C - 1.2c)

The winner has the least penalty rounded to 1e-6; ties go to the set whose
ascending candidate ranks are lexicographically smallest.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np


def penalty(K, P, Fat, C, k, p, f, c):
    """Vectorised slot penalty of summed nutrients (numpy arrays or floats)."""
    return (2.0 * np.maximum(0.0, K - 1.1 * k) + 2.0 * np.maximum(0.0, 0.9 * k - K)
            + 1.5 * np.maximum(0.0, 0.85 * p - P) + np.maximum(0.0, Fat - 1.2 * f)
            + np.maximum(0.0, C - 1.2 * c))


@lru_cache(maxsize=64)
def _pairs(n: int) -> tuple[np.ndarray, np.ndarray]:
    """All (j, l) with 0 <= j < l < n, in lexicographic order."""
    j, l = np.triu_indices(n, k=1)
    return j.astype(np.int32), l.astype(np.int32)


def best_set(kcal: np.ndarray, protein: np.ndarray, fat: np.ndarray, carbs: np.ndarray,
             m: int, k: float, p: float, f: float, c: float) -> tuple[list[int], float]:
    """Positions (ascending) of the best m-subset and its penalty.

    Inputs are ordered by candidate rank; positions index into them.
    """
    n = len(kcal)
    m = min(m, n)
    if m <= 0:
        return [], 0.0
    X = np.stack([kcal, protein, fat, carbs]).astype(np.float64)
    if m == n:
        s = X.sum(axis=1)
        return list(range(n)), float(penalty(s[0], s[1], s[2], s[3], k, p, f, c))
    if m == 1:
        pen = penalty(X[0], X[1], X[2], X[3], k, p, f, c)
        i = int(np.argmin(np.round(pen, 6)))
        return [i], float(pen[i])
    if m == 2:
        _, pair, pen = _best_pair(X, 0, np.zeros(4), _extremes(X), np.inf, k, p, f, c)
        return list(pair), pen
    if m == 3:
        return _best_triple(X, k, p, f, c)
    return _best_general(X, m, k, p, f, c)


def _extremes(X):
    """Least and greatest nutrients of one food, then of two together, from each position on."""
    back = X[:, ::-1]
    low, high = np.minimum.accumulate(back, axis=1), np.maximum.accumulate(back, axis=1)
    low2 = low[:, 1:] + np.minimum.accumulate(np.maximum(back[:, 1:], low[:, :-1]), axis=1)
    high2 = high[:, 1:] + np.maximum.accumulate(np.minimum(back[:, 1:], high[:, :-1]), axis=1)
    return [x[:, ::-1] for x in (low, high, low2, high2)]


def _bound(S, low, high, k, p, f, c):
    """A penalty that no set is below whose foods add up to `S` and something from `low` to `high`."""
    low, high = S + low, S + high
    return (2.0 * np.maximum(0.0, low[0] - 1.1 * k) + 2.0 * np.maximum(0.0, 0.9 * k - high[0])
            + 1.5 * np.maximum(0.0, 0.85 * p - high[1]) + np.maximum(0.0, low[2] - 1.2 * f)
            + np.maximum(0.0, low[3] - 1.2 * c))


def _best_pair(X, start, base, extremes, most, k, p, f, c):
    """The best two foods from `start` on to go with nutrients `base`: rounded penalty, positions, penalty.

    One row of pairs, that of the first food with the least bound, sets a mark; then only
    first foods whose bound is within it are looked at. None if nothing is within `most`.
    """
    n = X.shape[1]
    low, high = extremes[0][:, start + 1:], extremes[1][:, start + 1:]
    bounds = _bound(base[:, None] + X[:, start:n - 1], low, high, k, p, f, c) - 1e-6
    lead = int(np.argmin(bounds))
    if bounds[lead] > most:
        return None

    def best(j, l):
        S = base[:, None] + (X[:, j] + X[:, l])
        pen = penalty(S[0], S[1], S[2], S[3], k, p, f, c)
        r = np.round(pen, 6)
        a = int(np.argmin(r))
        return float(r[a]), (int(j[a]), int(l[a])), float(pen[a])

    l = np.arange(start + lead + 1, n)
    mark = best(np.full(len(l), start + lead), l)
    open_ = bounds <= min(mark[0], most)
    open_[lead] = False
    if mark[0] <= 0.0:
        open_[lead:] = False
    if not open_.any():
        return mark
    first = np.zeros(n, bool)
    first[start:n - 1] = open_
    j, l = _pairs(n)
    rows = np.flatnonzero(first[j])
    return min(mark, best(j[rows], l[rows]))


def _best_triple(X, k, p, f, c):
    """Exact best triple by a search in the order of bounds.

    The extremes of two foods from a position on give a lower bound on the penalty of
    every triple starting before it. First members are visited in ascending bound
    order and the search stops once a bound exceeds the best penalty; candidates are
    compared on the full key (rounded penalty, ranks), so the visiting order cannot
    change the winner.
    """
    n = X.shape[1]
    extremes = _extremes(X)
    bounds = _bound(X[:, :n - 2], extremes[2][:, 1:], extremes[3][:, 1:], k, p, f, c)
    best_key, best = (np.inf, ()), None
    for i in np.argsort(bounds, kind="stable"):
        i = int(i)
        if bounds[i] - 1e-6 > best_key[0]:
            break
        if best_key[0] <= 0.0 and i > best_key[1][0]:
            continue
        found = _best_pair(X, i + 1, X[:, i], extremes, best_key[0], k, p, f, c)
        if found is None:
            continue
        key = (found[0], (i, *found[1]))
        if key < best_key:
            best_key, best = key, (list(key[1]), found[2])
    return best


def _best_general(X, m, k, p, f, c):
    """Lexicographic enumeration for m > 3 (rare: only unusual slot sizes)."""
    from itertools import combinations
    n = X.shape[1]
    best_key, best = np.inf, None
    for combo in combinations(range(n), m):
        s = X[:, list(combo)].sum(axis=1)
        pen = float(penalty(s[0], s[1], s[2], s[3], k, p, f, c))
        r = round(pen, 6)
        if r < best_key:
            best_key, best = r, (list(combo), pen)
            if best_key <= 0.0:
                break
    return best


def plan_day(slots, exclude_used: bool = True):
    """Choose every slot of one day in order.

    `slots` is a list of (info, fdc_ids, ranks, X) in slot order: info holds
    n_foods and the four slot targets, the arrays are sorted by candidate rank
    and X stacks kcal, protein, fat and carbs. With `exclude_used`, foods chosen
    for earlier slots leave later pools; an empty pool skips its slot. Yields
    (info, chosen positions into the slot's arrays, penalty).
    """
    used: set[int] = set()
    for info, fdc, ranks, X in slots:
        keep = np.arange(len(fdc))
        if exclude_used and used:
            keep = keep[~np.isin(fdc, np.fromiter(used, dtype=np.int64, count=len(used)))]
        if len(keep) == 0:
            continue
        Xk = X[:, keep]
        pos, pen = best_set(Xk[0], Xk[1], Xk[2], Xk[3], int(info["n_foods"]),
                            float(info["slot_kcal"]), float(info["slot_protein_g"]),
                            float(info["slot_fat_g"]), float(info["slot_carbs_g"]))
        chosen = keep[pos]
        used.update(int(x) for x in fdc[chosen])
        yield info, chosen, pen
