"""Words and word n-grams of whole Arrow batches as 64-bit hashes, computed with numpy.

A batch's text is one byte array.  Running sums of byte values times powers of an odd number give
the hash of any word as a difference of two sums, so no Python object is made for a word.
"""

from __future__ import annotations

import numpy as np

_RNG = np.random.default_rng(20240229)
_BYTES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs(breaks: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last-plus-one bytes of the maximal runs without a break, cut where rows start."""
    inside = ~breaks
    edge = np.zeros(len(breaks) + 1, bool)
    edge[at] = True
    start, stop = inside.copy(), inside.copy()
    start[1:] &= breaks[:-1] | edge[1:-1]
    stop[:-1] &= breaks[1:] | edge[1:-1]
    return np.flatnonzero(start), np.flatnonzero(stop) + 1


def prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums and factors: (sums[b] - sums[a]) * factors[a] depends on data[a:b] alone."""
    powers, back = np.full(len(data) + 1, _ODD), np.full(len(data) + 1, _ODD_INVERSE)
    powers[0] = back[0] = 1
    np.multiply.accumulate(powers, out=powers)
    np.multiply.accumulate(back, out=back)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * powers[:-1], out=sums[1:])
    return sums, back


def hash_runs(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings data[first:last]."""
    sums, back = prefix_sums(data)
    return mix((sums[last] - sums[first]) * back[first] + (last - first).astype(np.uint64))


def words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of lower-cased white-space-separated words, and where each row's words start."""
    low = LOWER[data]
    first, last = runs(WHITE[data], at)
    return hash_runs(low, first, last), np.searchsorted(first, at)


def combine(parts: list[np.ndarray]) -> np.ndarray:
    """One hash for each tuple of hashes; order matters."""
    out = parts[0]
    for part in parts[1:]:
        out = out * _ODD + part
    return mix(out + np.uint64(len(parts)))


def ngrams(hashes: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``n`` words within rows, and where each row's start (rows with fewer words have none)."""
    sizes = np.maximum(np.diff(at) - n + 1, 0)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    if not starts[-1]:
        return np.zeros(0, np.uint64), starts
    every = combine([hashes[k:len(hashes) - n + 1 + k] for k in range(n)])
    keep = np.arange(starts[-1]) + np.repeat(at[:-1] - starts[:-1], sizes)
    return every[keep], starts
