"""A wavelet matrix over non-negative integers, with vectorised queries.

One bit-plane for each bit of the values, highest first; below each plane the
values with a 0 come before those with a 1, in order. Counts for every 256
bits make the rank of a position a constant number of steps.
"""

from __future__ import annotations

import numpy as np

_WORDS = 4  # 64-bit words in a counted block


class WaveletMatrix:
    def __init__(self, planes: list[np.ndarray], size: int):
        """``planes``: packed bits (little-endian 64-bit words), highest plane first."""
        self.planes, self.size = planes, size
        self.counts = []
        for plane in planes:
            ones = np.bitwise_count(plane).reshape(-1, _WORDS).sum(1, dtype=np.int64)
            self.counts.append(np.concatenate([[0], np.cumsum(ones)]))
        self.zeros = [size - int(c[-1]) for c in self.counts]

    @classmethod
    def of(cls, values: np.ndarray, bits: int | None = None) -> WaveletMatrix:
        bits = bits or max(1, int(values.max(initial=0)).bit_length())
        planes = []
        for shift in range(bits - 1, -1, -1):
            ones = (values >> shift) & 1 != 0
            packed = np.packbits(ones, bitorder="little")
            plane = np.zeros(-(-(len(packed) + 1) // (8 * _WORDS)) * _WORDS, "<u8")  # one spare bit at least
            plane.view(np.uint8)[: len(packed)] = packed
            planes.append(plane)
            values = np.concatenate([values[~ones], values[ones]])
        return cls(planes, len(values))

    def _ones(self, level: int, at: np.ndarray) -> np.ndarray:
        """Ones before each position of a plane."""
        plane, block = self.planes[level], at >> 8
        out, left = self.counts[level][block], at & 255
        for k in range(_WORDS):
            take = np.clip(left - 64 * k, 0, 64).astype(np.uint64)
            mask = np.where(take == 64, ~np.uint64(0), (np.uint64(1) << (take & np.uint64(63))) - np.uint64(1))
            out = out + np.bitwise_count(plane[np.minimum(block * _WORDS + k, len(plane) - 1)] & mask)
        return out

    def rank(self, values: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each value occurs before each position."""
        values, at = np.broadcast_arrays(np.asarray(values, np.int64), np.asarray(at, np.int64))
        start = np.zeros_like(at)
        for level, zeros in enumerate(self.zeros):
            one = values >> (len(self.planes) - 1 - level) & 1 != 0
            a, b = self._ones(level, start), self._ones(level, at)
            start, at = np.where(one, zeros + a, start - a), np.where(one, zeros + b, at - b)
        return np.where(values >> len(self.planes) != 0, 0, at - start)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The values at positions."""
        at = np.asarray(at, np.int64)
        out = np.zeros_like(at)
        for level, zeros in enumerate(self.zeros):
            ones = self._ones(level, at)
            one = self._ones(level, at + 1) > ones
            out = out << 1 | one
            at = np.where(one, zeros + ones, at - ones)
        return out

    def select(self, values: np.ndarray, nth: np.ndarray) -> np.ndarray:
        """Position of each value's occurrence number ``nth``, from 0; the size if there are fewer."""
        values, nth = np.broadcast_arrays(np.asarray(values, np.int64), np.asarray(nth, np.int64))
        low, high = np.zeros_like(nth), np.full_like(nth, self.size)
        while (low < high).any():
            middle = (low + high) >> 1
            enough = self.rank(values, np.minimum(middle + 1, self.size)) > nth
            low, high = np.where(enough | (low >= high), low, middle + 1), np.where(enough, middle, high)
        return low

    def values(self) -> np.ndarray:
        """The whole sequence, in one pass over each plane from the lowest up."""
        out = np.zeros(self.size, np.uint32 if len(self.planes) > 16 else np.uint16)
        for shift, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane.view(np.uint8), count=self.size, bitorder="little").astype(bool)
            below, out = out, np.empty_like(out)
            out[~ones] = below[:zeros]
            out[ones] = below[zeros:] | out.dtype.type(1 << shift)
        return out
