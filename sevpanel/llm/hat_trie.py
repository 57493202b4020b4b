"""A trie of word ids over hash tables, for counting runs of words in bounded memory."""

from __future__ import annotations

from collections import Counter

import numpy as np

#: A hash table with more entries than this splits by its next word.
BURST = 1 << 14


class HatTrie:
    """Counts rows of ``width`` 64-bit word ids, in ascending order of their words.

    The first word leads to a hash table with the rest of the row as key. A
    table that grows too large bursts into one for each next word. Whole
    subtrees can be taken out as sorted runs to free memory.
    """

    def __init__(self, width: int, burst: int = BURST):
        self.width, self.burst, self.size = width, burst, 0
        self.root: dict[int, dict] = {}

    def add(self, rows: np.ndarray) -> None:
        """Count every row of an array with ``width`` columns."""
        self.size += self._add(self.root, np.ascontiguousarray(rows, np.uint64), 0)

    def _add(self, node: dict, rows: np.ndarray, depth: int) -> int:
        """Deal rows out by the word at ``depth``; the number of new entries."""
        rows = rows[np.argsort(rows[:, depth], kind="stable")]
        keys = np.ascontiguousarray(rows[:, depth + 1 :]).view(f"V{8 * (self.width - depth - 1)}").ravel().tolist()
        edges = np.flatnonzero(np.diff(rows[:, depth], prepend=~rows[:1, depth], append=~rows[-1:, depth])).tolist()
        grown = 0
        for a, b, word in zip(edges, edges[1:], rows[edges[:-1], depth].tolist()):
            below = node.get(word)
            if below is None:
                below = node[word] = Counter()
            if isinstance(below, Counter):
                before = len(below)
                below.update(keys[a:b])
                grown += len(below) - before
                if len(below) > self.burst and depth + 2 < self.width:
                    node[word] = self._burst(below)
            else:
                grown += self._add(below, rows[a:b], depth + 1)
        return grown

    @staticmethod
    def _burst(table: Counter) -> dict[int, Counter]:
        node: dict[int, Counter] = {}
        for key, n in table.items():
            node.setdefault(int.from_bytes(key[:8], "little"), Counter())[key[8:]] = n
        return node

    def _below(self, node: dict, path: bytes, keys: list[bytes], counts: list[int]) -> None:
        if isinstance(node, Counter):
            keys += [path + key for key in node]
            counts += node.values()
        else:
            for word, child in node.items():
                self._below(child, path + word.to_bytes(8, "little"), keys, counts)

    def take(self, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Remove whole subtrees with ``least`` entries or more in all; their rows in order, and the counts."""
        keys: list[bytes] = []
        counts: list[int] = []
        for word in list(self.root):
            if len(keys) >= least:
                break
            self._below(self.root.pop(word), word.to_bytes(8, "little"), keys, counts)
        self.size -= len(keys)
        rows = np.frombuffer(b"".join(keys), np.uint64).reshape(len(keys), self.width)
        return merged(rows, np.array(counts, np.int64))


def merged(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows in order, equal ones once with their counts added up."""
    if not len(rows):
        return rows, counts
    order = np.lexsort(rows.T[::-1])
    rows, counts = rows[order], counts[order]
    new = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)]))
    return rows[new], np.add.reduceat(counts, new)
