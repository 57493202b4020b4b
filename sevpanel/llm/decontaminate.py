"""Benchmark decontamination: find test phrases in training text and remove them.

Texts are words of letters and digits, lower-cased (A-Z only). Training
documents are taken in shards, each with an FM-index of its own: all test phrases are
searched backwards at once, their occurrences located, and the word spans
merged. A phrase is ``window`` consecutive words of a test item, or the whole
item if it is shorter.

A word that no test item has cannot be part of an occurrence, so the index
leaves it out and a text ends there; so do runs shorter than any phrase. Test
items are read in blocks of bounded size, one pass over the documents for each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sevpanel.llm.fm_index import FMIndex
from sevpanel.llm.repeated_passages import cut_words
from sevpanel.llm.rolling import word_bounds, word_hashes

#: Characters of test items that one pass takes along.
BLOCK_CHARS = 16_000_000
#: Documents in a shard, which has one index.
SHARD_TEXTS = 2_000

_LETTERS = [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]
_BREAKS = np.ones(256, dtype=bool)
_BREAKS[_LETTERS] = False
FOUND = "n_words long, first array<int>, last array<int>, items array<string>"


def _words(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and hashes of the words of a text in UTF-8."""
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    starts, ends = word_bounds(data, _BREAKS)
    return starts, word_hashes(data, starts, ends)


class Phrases:
    """The phrases of a block of test items, as numbers of their words."""

    def __init__(self, ids: list[str], texts: list[str | None], window: int):
        self.ids = np.array(ids, dtype=object)
        words = [_words(t)[1] for t in texts]
        self.vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *words]))
        rows, items = [np.zeros((0, window), np.int64)], []
        for i, item in enumerate(words):
            numbers = np.searchsorted(self.vocabulary, item) + 1
            if len(numbers) >= window:
                own = np.lib.stride_tricks.sliding_window_view(numbers, window)
            else:
                own = np.concatenate([np.zeros(window - len(numbers), np.int64), numbers])[None][: len(numbers)]
            rows.append(own)
            items.append(np.full(len(own), i))
        self.rows, self.of = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        self.item = np.concatenate([np.empty(0, np.int64), *items]).astype(np.int64)
        order = np.argsort(self.of.ravel(), kind="stable")
        self.item, self.starts = self.item[order], np.searchsorted(self.of.ravel()[order], np.arange(len(self.rows) + 1))
        self.lengths = (self.rows != 0).sum(1)

    def numbered(self, words: np.ndarray) -> np.ndarray:
        """Numbers of the words that the items have; 0 for all others."""
        if not len(self.vocabulary):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == words, at + 1, 0)


def find_in_shard(texts: list[str | None], phrases: Phrases) -> pd.DataFrame:
    """Per text: words, merged spans of words under occurrences, and the items that occur."""
    words = [_words(t)[1] for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    # One word of nothing after each text keeps occurrences within texts.
    symbols = phrases.numbered(np.concatenate([np.append(w, np.uint64(0)) for w in words]) if words else np.empty(0, np.uint64))
    firsts = np.concatenate([[0], np.cumsum(sizes + 1)])
    symbols[firsts[1:] - 1] = 0
    spans, items = [([], []) for _ in words], [[] for _ in words]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], symbols != 0]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    long_ = ends - starts >= (phrases.lengths.min() if len(phrases.rows) else np.inf)
    starts, lengths = starts[long_], (ends - starts)[long_] + 1  # with the 0 after each run
    if len(starts):
        at = np.cumsum(lengths)
        places = np.arange(at[-1]) + np.repeat(starts - (at - lengths), lengths)
        index = FMIndex(symbols[places])
        low, high = index.search(phrases.rows)
        counts = high - low
        phrase = np.repeat(np.arange(len(counts)), counts)
        where = places[index.locate(np.arange(counts.sum()) + np.repeat(low - (np.cumsum(counts) - counts), counts))]
        text = np.searchsorted(firsts, where, side="right") - 1
        edge = np.zeros(len(symbols) + 1, np.int64)
        np.add.at(edge, where, 1)
        np.add.at(edge, where + phrases.lengths[phrase], -1)
        bounds = np.flatnonzero(np.diff(np.concatenate([[False], np.cumsum(edge) > 0]).astype(np.int8)))
        for a, b in zip(bounds[::2].tolist(), bounds[1::2].tolist()):
            t = int(np.searchsorted(firsts, a, side="right")) - 1
            spans[t][0].append(a - int(firsts[t]))
            spans[t][1].append(b - int(firsts[t]))
        met = np.unique(np.stack([text, phrase]), axis=1)
        for t, p in met.T.tolist():
            items[t].extend(phrases.item[phrases.starts[p] : phrases.starts[p + 1]].tolist())
    return pd.DataFrame({
        "n_words": sizes, "first": [s[0] for s in spans], "last": [s[1] for s in spans], "items": [sorted(set(phrases.ids[i])) if i else [] for i in items]})


def _shards(texts: pd.Series, phrases: Phrases) -> pd.DataFrame:
    """What a batch of texts holds, with an index for each shard of it."""
    shards = (list(texts.iloc[at : at + SHARD_TEXTS]) for at in range(0, max(1, len(texts)), SHARD_TEXTS))
    return pd.concat([find_in_shard(shard, phrases) for shard in shards], ignore_index=True)


def _phrase_blocks(items: DataFrame, window: int, item_id: str, item_text: str) -> list[Broadcast]:
    """The phrases of all test items, in blocks of about ``BLOCK_CHARS`` characters of text."""
    known = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    chars = known.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = 1 + chars // BLOCK_CHARS
    found = []
    for block in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).distinct().collect()
        found.append(items.sparkSession.sparkContext.broadcast(Phrases([r.id for r in rows], [r.text for r in rows], window)))
    return found


def _finder(phrases: Broadcast):
    """A column function that searches batches of texts for broadcast phrases."""

    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.DataFrame:
        return _shards(texts, phrases.value)

    return find


def _gone(n: int, spans: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Which of a text's words lie in any of the spans, given as first words and ends."""
    edge = np.zeros(n + 1, np.int64)
    for first, last in spans:
        np.add.at(edge, np.asarray(first, np.int64), 1)
        np.add.at(edge, np.asarray(last, np.int64), -1)
    return np.cumsum(edge[:-1]) > 0


def _cutter(phrases: Broadcast, per_cent: int):
    """A column function that searches for the last block of phrases and cuts what all blocks have found.

    One function does both, so that a task needs a single Python worker.
    """

    @F.pandas_udf("text string, n_words long, n_hit long, items array<string>")
    def cut(texts: pd.Series, *earlier: pd.DataFrame) -> pd.DataFrame:
        found, out = [*earlier, _shards(texts, phrases.value)], []
        for text, n, *parts in zip(texts, found[-1]["n_words"], *(zip(f["first"], f["last"], f["items"]) for f in found)):
            spans = [(first, last) for first, last, _ in parts if len(first)]
            if not spans:
                out.append((None, n, 0, []))
                continue
            gone = _gone(n, spans)
            hit = int(gone.sum())
            left = cut_words(text.encode(), _words(text)[0], gone)[0] if 100 * hit >= per_cent * n else None
            out.append((left, n, hit, sorted({i for _, _, ids in parts for i in ids})))
        return pd.DataFrame(out, columns=["text", "n_words", "n_hit", "items"])

    return cut.asNondeterministic()  # or a filter on the result would search every text a second time


def decontaminate(docs: DataFrame, items: DataFrame, window: int = 13, per_cent: int = 5, text_column: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """All rows and columns, with test phrases cut from contaminated texts.

    A text is ``contaminated`` if at least ``per_cent`` of its words lie under
    occurrences; other texts stay as they are. Adds ``n_words`` (before the
    cut), ``n_hit``, ``items`` (ids as strings) and ``contaminated``. Null and
    empty texts have no words; items with a null id or without words occur
    nowhere.
    """
    *earlier, last = _phrase_blocks(items, window, item_id, item_text)
    text = F.col(text_column)
    docs = docs.withColumn("_cut", _cutter(last, per_cent)(text, *(_finder(block)(text) for block in earlier)))
    return docs.withColumns({
        text_column: F.coalesce("_cut.text", text_column), "n_words": F.col("_cut.n_words"), "n_hit": F.col("_cut.n_hit"),
        "items": F.col("_cut.items"), "contaminated": F.col("_cut.text").isNotNull()}).drop("_cut")
