"""An FM-index over sequences of numbers, for counting and locating many phrases at once."""

from __future__ import annotations

import numpy as np

from sevpanel.llm.wavelet import WaveletMatrix

#: Every so many positions the index keeps the text position of a suffix.
SAMPLE = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling. Zeros end a suffix."""
    n = len(symbols)
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols.astype(np.int64) + int(ends.sum()))
    step = 1
    while True:
        later = np.zeros(n, np.int64)
        later[: max(0, n - step)] = rank[step:] + 1
        later[ends] = 0
        key = rank * (n + int(symbols.max(initial=0)) + 2) + later
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.diff(key[order]) != 0]).astype(np.int64)
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        if n == 0 or rank[order[-1]] == n - 1:
            return order
        step *= 2


class FMIndex:
    def __init__(self, symbols: np.ndarray):
        """``symbols``: positive numbers; zeros part texts, and the last symbol must be one."""
        order = suffix_order(symbols)
        self.bwt = WaveletMatrix.of(symbols[order - 1])
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols))])  # suffixes that start with a smaller symbol
        kept = (order % SAMPLE == 0) | (symbols[order - 1] == 0)
        self.kept, self.places = np.concatenate([[0], np.cumsum(kept)]), order[kept]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges that start with each phrase. Rows are phrases; short ones have zeros in front."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.bwt.size)
        for symbol in phrases.T[::-1]:
            live = np.flatnonzero((symbol != 0) & (low < high))
            at = self.before[np.minimum(symbol[live], len(self.before) - 1)]
            a, b = self.bwt.rank(symbol[live], low[live]), self.bwt.rank(symbol[live], high[live])
            low[live], high[live] = at + a, at + b
        return low, high

    def locate(self, at: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: steps back through the text until one with a kept position."""
        at, steps = at.copy(), np.zeros(len(at), np.int64)
        out = np.zeros(len(at), np.int64)
        left = np.arange(len(at))
        while len(left):
            there = self.kept[at[left] + 1] > self.kept[at[left]]
            done = left[there]
            out[done] = self.places[self.kept[at[done]]] + steps[done]
            left = left[~there]
            symbol = self.bwt.access(at[left])
            at[left] = self.before[symbol] + self.bwt.rank(symbol, at[left])
            steps[left] += 1
        return out
