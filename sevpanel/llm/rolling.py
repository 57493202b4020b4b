"""Vectorised word boundaries and Rabin-Karp hashes of UTF-8 text.

Used inside Spark tasks. All arithmetic is modulo 2**64 with an odd base, so
powers can be divided out again and every window of a text gets its hash from
two prefix sums, whatever the window's length.
"""

from __future__ import annotations

import numpy as np

#: ASCII white space: the space and the control characters 9 to 13.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)


def _grown_powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the base and of its inverse, kept up to the longest text so far."""

    def __init__(self, least: int = 1 << 16):
        self.up = self.down = np.empty(0, dtype=np.uint64)
        self.grow(least)

    def grow(self, size: int) -> None:
        if size > len(self.up):
            size = 1 << (size - 1).bit_length()
            self.up, self.down = _grown_powers(_BASE, size), _grown_powers(_INVERSE, size)


_POWERS = _Powers()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums of ``values[i] * base**i``, one longer than the values."""
    _POWERS.grow(len(values) + 1)
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _POWERS.up[: len(values)], out=out[1:])
    return out


def word_bounds(data: np.ndarray, breaks: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte offsets of the words between break bytes."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~breaks[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, equal for equal words anywhere."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    sums = _sums(_BYTE_VALUES[data])
    return mix((sums[ends] - sums[starts]) * _POWERS.down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hashes of every run of ``size`` consecutive word hashes."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    sums = _sums(words)
    return mix((sums[size:] - sums[:n]) * _POWERS.down[:n])


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` consecutive values, by doubling."""
    out, width = values, 1
    while width * 2 <= size:
        out = np.minimum(out[:-width], out[width:])
        width *= 2
    rest = size - width
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out
