"""Sets of word shingles as sorted 48-bit hashes, computed on whole texts with numpy.

Words are runs of anything but ASCII white space, compared after lower-casing A-Z. A
text with fewer words than a shingle has one element, its whole sequence of words.
"""

from __future__ import annotations

import numpy as np

BITS = 48
_MULTIPLIER = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_LOWER = np.arange(256, dtype=np.uint64) + 1
_LOWER[65:91] += 32


def _powers(factor: int, n: int) -> np.ndarray:
    every = np.full(n, factor % 2**64, dtype=np.uint64)
    every[:1] = 1
    return np.cumprod(every)


class _Powers:
    """Powers of an odd number and of its inverse, as long as the longest text so far."""

    up = down = np.ones(0, dtype=np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            n = 2 * n
            cls.up, cls.down = _powers(_MULTIPLIER, n), _powers(pow(_MULTIPLIER, -1, 2**64), n)
        return cls.up, cls.down


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each number's bits over all 64."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The distinct shingles of ``words`` words, ascending."""
    raw = np.frombuffer((text or "").encode(), np.uint8)
    inside = np.concatenate(([False], ~_SPACE[raw], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    up, down = _Powers.to(len(raw))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_LOWER[raw] * up[:len(raw)])))
    word = mix((sums[ends] - sums[starts]) * down[starts])
    n = min(words, len(word))
    runs = np.full(len(word) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        runs = runs * np.uint64(_MULTIPLIER) + word[i:len(word) - n + 1 + i]
    return np.unique(mix(runs) >> np.uint64(64 - BITS))


def to_bytes(shingles: np.ndarray) -> bytes:
    """Six bytes for each shingle."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def from_bytes(stored: bytes) -> np.ndarray:
    wide = np.zeros((len(stored) // 6, 8), dtype=np.uint8)
    wide[:, :6] = np.frombuffer(stored, np.uint8).reshape(-1, 6)
    return wide.reshape(-1).view("<u8")
