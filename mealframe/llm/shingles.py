"""Word shingles of many texts at once, as 64-bit hashes computed with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_POWER_SPAN = 1 << 12


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (splitmix64's finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _draws(seed: int, n: int) -> np.ndarray:
    return _mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))


_BYTE = _draws(11, 256)
_PLACE = _draws(23, _POWER_SPAN) | np.uint64(1)
_SLOT = _draws(37, SHINGLE_WORDS) | np.uint64(1)


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each run `data[start:end]`; the runs are in order and do not overlap."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    offsets = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(offsets, lengths)
    at = place + np.repeat(starts, lengths)
    far = (place // _POWER_SPAN).astype(np.uint64)
    terms = _BYTE[data[at]] * (_PLACE[place % _POWER_SPAN] + (far << np.uint64(1)))
    return _mix(np.add.reduceat(terms, offsets) + lengths.astype(np.uint64))


def _words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    raw = np.frombuffer(data, np.uint8)
    edges = np.diff(np.concatenate(([0], (~_SPACE[raw]).view(np.int8), [0])))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    return run_hashes(raw, starts, ends), starts, ends


def _in_chunks(texts: list[str | None]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").lower()
        if held and size + len(data) > CHUNK_BYTES:
            yield held
            held, size = [], 0
        held.append(data)
        size += len(data) + 1
    if held:
        yield held


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its five-word shingles.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case.
    A text of one to four words has its whole word sequence as its only shingle;
    null and wordless texts have none.
    """
    for chunk in _in_chunks(texts):
        hashes, starts, _ = _words(b" ".join(chunk))
        begins = np.cumsum([0] + [len(x) + 1 for x in chunk])
        bounds = np.searchsorted(starts, begins)
        n = len(hashes) - SHINGLE_WORDS + 1
        rolled = np.zeros(max(n, 0), np.uint64)
        for i in range(SHINGLE_WORDS if n > 0 else 0):
            rolled += hashes[i:i + n] * _SLOT[i]
        rolled = _mix(rolled)
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            if hi - lo >= SHINGLE_WORDS:
                yield np.unique(rolled[lo:hi - SHINGLE_WORDS + 1])
            elif hi > lo:
                short = (hashes[lo:hi] * _SLOT[:hi - lo]).sum(dtype=np.uint64) + np.uint64(hi - lo)
                yield _mix(np.array([short], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
