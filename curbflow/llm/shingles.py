"""Sets of word shingles as 64-bit hashes, computed over many texts at once."""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(5)
_BYTES = _random.integers(1, 2 ** 64, 256, np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``words`` words.

    Words are parted by ASCII white space and compared with A-Z in lower case. A text with fewer
    words has its whole sequence as its one shingle, a text without words the empty set.
    """
    encoded = [t.encode() + b" " for t in texts]
    data = np.frombuffer(b"".join(encoded).translate(_LOWER), np.uint8)
    inside = ~_SPACE[data]
    starts = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    if not len(starts):
        return [np.zeros(0, np.uint64) for _ in texts]
    at = np.flatnonzero(inside)
    first = np.searchsorted(at, starts)
    offset = np.arange(len(at)) - np.repeat(first, np.diff(np.r_[first, len(at)]))
    powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(offset.max(), _STEP)])
    hashed = mixed(np.add.reduceat(_BYTES[data[at]] * powers[offset], first))

    bounds = np.searchsorted(starts, np.cumsum([0] + [len(b) for b in encoded]))
    runs = np.zeros(max(0, len(hashed) - words + 1), np.uint64)
    for k in range(words):
        runs = mixed(runs * _STEP + hashed[k:k + len(runs)])
    sets = []
    for a, b in zip(bounds.tolist(), bounds[1:].tolist(), strict=False):
        if b - a >= words:
            sets.append(np.unique(runs[a:b - words + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for word in hashed[a:b]:
                whole = mixed(np.array([whole ^ word]) * _STEP)[0]
            sets.append(np.array([whole]))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
