"""Exact removal of passages that earlier documents hold already.

A window is a fixed number of consecutive words. Every window gets a
Rabin-Karp hash, Spark finds the documents that share each hash, and the
windows that also start in a document with a smaller id merge into maximal
intervals, which are cut out.

Most windows occur once. To keep those out of the shuffle, each window first
names an *anchor*: the smallest hash among the half-size windows inside it.
Equal windows have equal anchors and neighbours mostly share theirs, so anchors
are few; only windows whose anchor occurs in two documents are then counted
one by one. This drops no repeated window.

A passage that very many documents hold never meets in one task row by row:
each task settles the copies among its own documents and passes on one row
for each hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sevpanel.llm.rolling import sliding_min, window_hashes, word_bounds, word_hashes


def _words(text: str | None) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    data = (text or "").encode()
    array = np.frombuffer(data, np.uint8)
    starts, ends = word_bounds(array)
    return data, starts, ends, word_hashes(array, starts, ends)


def _anchors(words: np.ndarray, size: int) -> np.ndarray:
    """The anchor of every window."""
    part = max(1, size // 2)
    parts = window_hashes(words, part)
    return sliding_min(parts, size - part + 1) if len(words) >= size else np.empty(0, np.uint64)


def _met(ids: list[int], found: list[np.ndarray], any_other: bool) -> pd.DataFrame:
    """What a task's documents say about their hashes.

    A row with ``met`` false carries a hash on to the other tasks, with the
    smallest id that has it here. Rows with ``met`` true are settled: another
    document of this task has the hash (one with a smaller id, unless
    ``any_other``). Their ``key`` also depends on the id, so they spread evenly.
    """
    found = [np.unique(x) for x in found]
    owners = np.repeat(np.array(ids, np.int64), [len(x) for x in found])
    hashes = np.concatenate([np.empty(0, np.uint64), *found])
    order = np.lexsort((owners, hashes))
    owners, hashes = owners[order], hashes[order].view(np.int64)
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    first = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    least = owners[first]
    most = owners[np.append(first[1:], len(owners))[: len(first)] - 1]
    settled = least[group] != most[group] if any_other else owners > least[group]
    return pd.DataFrame({
        "key": np.concatenate([hashes[first], hashes[settled] ^ owners[settled] << 40 ^ owners[settled] << 17]),
        "id": np.concatenate([least, owners[settled]]), "met": np.repeat([False, True], [len(first), int(settled.sum())])})


def _shared(rows: DataFrame, hashes: Callable[[pd.DataFrame], list[np.ndarray]], any_other: bool) -> DataFrame:
    """Per ``id``, the ``hashes`` that another document (or only one with a smaller id) has as well."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame = frame[frame["id"].notna() & frame["text"].notna()]
            yield _met(frame["id"].astype("int64").tolist(), hashes(frame), any_other)

    met = rows.mapInPandas(run, "key long, id long, met boolean")
    # A key has one row for each batch of documents at most, so no group here is large.
    key = Window.partitionBy("key")
    open_id = F.when(~F.col("met"), F.col("id"))
    met = met.select("key", "id", "met", F.min(open_id).over(key).alias("least"), F.max(open_id).over(key).alias("most"))
    found = met.where(F.col("met") | ((F.col("least") < F.col("most")) if any_other else (F.col("id") > F.col("least"))))
    spread = F.shiftleft("id", 40).bitwiseXOR(F.shiftleft("id", 17))
    hash_ = F.when(F.col("met"), F.col("key").bitwiseXOR(spread)).otherwise(F.col("key"))
    return found.groupBy("id").agg(F.collect_list(hash_).alias("hashes"))


def _with_hashes(docs: DataFrame, id_column: str, found: DataFrame) -> DataFrame:
    """All documents, with the ``_hashes`` found for their ids or null."""
    found = found.select(F.col("id").alias("_id"), F.col("hashes").alias("_hashes"))
    return docs.join(found, F.col(id_column).cast("long") == F.col("_id"), "left").drop("_id")


def repeated_windows(docs: DataFrame, size: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per ``id``, the ``hashes`` of the windows that also start in a document with a smaller id."""
    id_, text = F.col(id_column).cast("long").alias("id"), F.col(text_column)
    anchors = _shared(docs.select(id_, text.alias("text")), lambda frame: [_anchors(_words(t)[3], size) for t in frame["text"]], any_other=True)

    def windows(frame: pd.DataFrame) -> list[np.ndarray]:
        out = []
        for text, known in zip(frame["text"], frame["hashes"]):
            words = _words(text)[3]
            out.append(window_hashes(words, size)[np.isin(_anchors(words, size), np.asarray(known, np.int64).view(np.uint64))])
        return out

    known = F.col("_hashes")
    return _shared(_with_hashes(docs, id_column, anchors).select(id_, F.when(known.isNotNull(), text).alias("text"), known.alias("hashes")), windows, any_other=False)


def _cut(text: str, hashes: np.ndarray, size: int) -> tuple[str, int]:
    """The text without the words under the given windows, and how many those were."""
    data, starts, ends, words = _words(text)
    hit = np.isin(window_hashes(words, size), np.asarray(hashes, np.int64).view(np.uint64))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[: len(hit)] += hit
    edges[size : size + len(hit)] -= hit
    return cut_words(data, starts, np.cumsum(edges[:-1]) > 0)


def cut_words(data: bytes, starts: np.ndarray, gone: np.ndarray) -> tuple[str, int]:
    """A UTF-8 text without the marked words and what follows each up to the next word."""
    if not gone.any():
        return data.decode(), 0
    bounds = np.append(starts, len(data))
    edge = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    kept, at = [], 0
    for first, last in zip(bounds[edge[::2]].tolist(), bounds[edge[1::2]].tolist()):
        kept.append(data[at:first])
        at = last
    return b"".join([*kept, data[at:]]).decode(), int(gone.sum())


def remove_repeats(docs: DataFrame, size: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All rows and columns, with repeated passages cut from the text, plus ``n_removed``, the words cut.

    Ids are integers. Rows with the same id are one document to each other: they
    cut nothing from one another. Rows with a null id or text stay as they are
    and count nowhere, and so do texts shorter than a window.
    """
    @F.pandas_udf("text string, n_removed long")
    def cut(texts: pd.Series, hashes: pd.Series) -> pd.DataFrame:
        done = [(None, 0) if h is None or t is None else _cut(t, h, size) for t, h in zip(texts, hashes)]
        return pd.DataFrame(done, columns=["text", "n_removed"])

    cut = cut.asNondeterministic()  # or a filter on the result would cut every text a second time
    joined = _with_hashes(docs, id_column, repeated_windows(docs, size, id_column, text_column))
    joined = joined.withColumn("_cut", cut(F.when(F.col("_hashes").isNotNull(), F.col(text_column)), "_hashes"))
    return joined.withColumns({text_column: F.coalesce("_cut.text", text_column), "n_removed": F.coalesce("_cut.n_removed", F.lit(0))}).drop("_hashes", "_cut")
