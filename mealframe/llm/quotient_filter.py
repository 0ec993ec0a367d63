"""Counting quotient filters for packed word numbers: compact, mergeable and without loss.

A key of up to four word numbers is 128 bits. An invertible permutation spreads it
evenly; its first bits, the quotient, say where in the filter it belongs, and the rest,
the remainder, is stored in full. So a filter can be read back into exact keys, and two
filters merge like sorted lists. Filters are kept in parts that share the first bits of
their quotients, so that parts of many filters can be merged side by side.
"""

from __future__ import annotations

import struct

import numpy as np

QUOTIENT_BITS = 24
PART_BITS = 40
_LOW = np.uint64((1 << PART_BITS) - 1)
_ROUNDS = [(31, 0x9FB21C651E98DF25), (29, 0xD6E8FEB86659FD93), (33, 0xA0761D6478BD642F)]


def _scramble(x: np.ndarray, shift: int, factor: int) -> np.ndarray:
    x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(32))


def permute(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A Feistel network over the two halves of each key; `restore` undoes it."""
    for shift, factor in _ROUNDS:
        high, low = low, high ^ _scramble(low, shift, factor)
    return high, low


def restore(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    for shift, factor in reversed(_ROUNDS):
        high, low = low ^ _scramble(high, shift, factor), high
    return high, low


def summed(high: np.ndarray, low: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, with the sums of their counts."""
    order = np.lexsort((low, high))
    high, low = high[order], low[order]
    first = np.flatnonzero(np.concatenate(([True], (high[1:] != high[:-1]) | (low[1:] != low[:-1]))[:len(high)]))
    return high[first], low[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def to_parts(high: np.ndarray, low: np.ndarray, counts: np.ndarray, part_bits: int) -> list[tuple[int, bytes]]:
    """Encode sorted, permuted keys as parts of a filter: the part's number and its bytes.

    A part holds the run length of each quotient, the remainders in order, and one byte for
    each count, with counts from 255 on kept aside.
    """
    if not len(high):
        return []
    parts = (high >> np.uint64(64 - part_bits)).astype(np.int64) if part_bits else np.zeros(len(high), np.int64)
    begins = np.flatnonzero(np.concatenate(([True], parts[1:] != parts[:-1])))
    out = []
    for begin, end in zip(begins, [*begins[1:], len(high)]):
        quotients, lengths = np.unique(high[begin:end] >> np.uint64(PART_BITS), return_counts=True)
        gaps = np.diff(quotients, prepend=np.uint64(int(parts[begin]) << (QUOTIENT_BITS - part_bits)))
        remainders = (high[begin:end] & _LOW).view(np.uint8).reshape(-1, 8)[:, :PART_BITS // 8]
        own = counts[begin:end]
        large = own[own >= 255]
        out.append((int(parts[begin]), b"".join([
            struct.pack("<3I", end - begin, len(quotients), len(large)), gaps.astype(np.uint32).tobytes(),
            lengths.astype(np.uint32).tobytes(), remainders.tobytes(), low[begin:end].tobytes(),
            np.minimum(own, 255).astype(np.uint8).tobytes(), large.astype(np.int64).tobytes()])))
    return out


def from_part(number: int, data: bytes, part_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted, permuted keys and counts of an encoded part."""
    n, runs, larges = struct.unpack_from("<3I", data)
    at = 12

    def take(kind, size):
        nonlocal at
        values = np.frombuffer(data, kind, size, at)
        at += values.nbytes
        return values

    quotients = np.cumsum(take(np.uint32, runs), dtype=np.uint64) + np.uint64(number << (QUOTIENT_BITS - part_bits))
    high = np.repeat(quotients, take(np.uint32, runs)) << np.uint64(PART_BITS)
    remainders = np.zeros((n, 8), np.uint8)
    remainders[:, :PART_BITS // 8] = take(np.uint8, n * PART_BITS // 8).reshape(n, -1)
    low = take(np.uint64, n)
    counts = take(np.uint8, n).astype(np.int64)
    counts[counts == 255] = take(np.int64, larges)
    return high | remainders.reshape(-1).view(np.uint64), low, counts
