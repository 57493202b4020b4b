"""License notices in training text: exact phrases, and text close to a known notice.

Texts are words of letters and digits, lower-cased (A-Z only). Besides exact
phrases, an exact set-similarity join finds every block of text that holds at
least ``threshold`` of the distinct words of a notice. A notice of n words is
looked for in blocks of 2n words, one starting at every n-th word, so that each
copy lies whole within a block.

The words of all notices are ordered by how often the whole corpus has them,
rarest first. A block that holds enough of a notice must hold one of its first
few words (*prefix filter*), must be long enough (*length filter*), and must
have enough words left after the rarest shared one (*positional filter*). Only
blocks that pass are compared. Notices are a parameter and few; they travel to
the documents, which are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sevpanel.llm.rolling import word_bounds, word_hashes
from sevpanel.llm.text_runs import LETTERS, text_runs

#: Phrases that name a license outright.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Standard notices of common licenses, by label.
NOTICES = {
    "agpl-3": "This program is licensed under the GNU Affero General Public License, version 3.",
    "apache-2": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "cc-by-sa": "This work is licensed under the Creative Commons Attribution-ShareAlike License.",
    "gpl-3": "This work is licensed under the GNU General Public License, version 3.",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

FOUND = ("n_words long, phrases array<struct<label: string, word: long>>, "
         "notices array<struct<label: string, first_word: long, end_word: long, containment: double>>")


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode().lower(), np.uint8)
    return word_hashes(data, *word_bounds(data, LETTERS))


@dataclass
class _Notice:
    label: str
    tokens: np.ndarray  # numbers of its distinct words, rarest first
    step: int
    least: int


class Notices:
    """Notices and phrases with their words numbered from 1, the rarest in the corpus first."""

    def __init__(self, notices: Mapping[str, str], phrases: Mapping[str, str], threshold: float, counts: Mapping[int, int]):
        texts = {label: _hashes(text) for label, text in sorted(notices.items())}
        self.phrases = [(label, _hashes(phrase)) for phrase, label in sorted(phrases.items())]
        self.known = np.unique(np.concatenate([np.empty(0, np.uint64), *texts.values()]))
        order = np.lexsort((self.known, [counts.get(int(w.view(np.int64)), 0) for w in self.known]))
        self.numbers = np.empty(len(order), np.int64)
        self.numbers[order] = np.arange(1, len(order) + 1)
        self.notices = []
        for label, words in texts.items():
            tokens = np.unique(self.numbered(words))
            if len(tokens):
                self.notices.append(_Notice(label, tokens, len(words), max(1, math.ceil(threshold * len(tokens) - 1e-9))))

    def numbered(self, words: np.ndarray) -> np.ndarray:
        """Numbers of words that notices have, and 0 for all others."""
        if not len(self.known):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)
        return np.where(self.known[at] == words, self.numbers[at], 0)

    def places(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, str, int]]:
        """Text, label and first word of every exact phrase."""
        for label, phrase in self.phrases:
            n = len(words) - len(phrase) + 1
            if not len(phrase) or n <= 0:
                continue
            hit = words[:n] == phrase[0]
            for i in range(1, len(phrase)):
                hit &= words[i : i + n] == phrase[i]
            at = np.flatnonzero(hit)
            text = np.searchsorted(bounds, at, side="right") - 1
            for t, a in zip(text.tolist(), at.tolist()):
                if a + len(phrase) <= bounds[t + 1]:
                    yield t, label, a - int(bounds[t])

    def blocks(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, str, int, int, float]]:
        """Text, label, first word, end and containment of every block that holds enough of a notice."""
        numbers = np.append(self.numbered(words), 0)
        for notice in self.notices:
            size, step, tokens, least = 2 * notice.step, notice.step, notice.tokens, notice.least
            prefix = tokens[: len(tokens) - least + 1]
            at = np.flatnonzero(np.isin(numbers, prefix))
            text = np.searchsorted(bounds, at, side="right") - 1
            block = (at - bounds[text]) // step
            pairs = np.concatenate([np.stack([text, block]), np.stack([text, block - 1])[:, block > 0]], axis=1)
            text, block = np.unique(pairs, axis=1)
            first = bounds[text] + block * step
            end = np.minimum(first + size, bounds[text + 1])
            long_ = end - first >= least
            text, first, end = text[long_], first[long_], end[long_]
            if not len(text):
                continue
            at = first[:, None] + np.arange(size)
            has = np.zeros((len(text), len(self.known) + 1), bool)
            has[np.arange(len(text))[:, None], np.where(at < end[:, None], numbers[np.minimum(at, len(numbers) - 1)], 0)] = True
            has[:, 0] = False
            rarest = has[:, prefix].argmax(axis=1)
            later = has.sum(axis=1) - np.take_along_axis(has.cumsum(axis=1), prefix[rarest][:, None], axis=1)[:, 0]
            may = 1 + np.minimum(len(tokens) - 1 - rarest, later) >= least
            shared = has[may][:, tokens].sum(axis=1)
            enough = shared >= least
            for t, a, b, n in zip(text[may][enough].tolist(), first[may][enough].tolist(), end[may][enough].tolist(), shared[enough].tolist()):
                yield t, notice.label, a - int(bounds[t]), b - int(bounds[t]), n / len(tokens)


def word_counts(texts: DataFrame, words: np.ndarray) -> dict[int, int]:
    """How often a column of texts has each of a few words, given and returned by hash."""
    words = np.sort(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(words) + 1, np.int64)
        for batch in batches:
            for texts_ in text_runs(batch.column(0)):
                found = texts_.words(LETTERS)[2]
                at = np.minimum(np.searchsorted(words, found), len(words) - 1)
                counts += np.bincount(np.where(words[at] == found, at, len(words)), minlength=len(words) + 1)
        yield pa.RecordBatch.from_pydict({"word": words.view(np.int64), "n": counts[:-1]})

    if not len(words):
        return {}
    rows = texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {r.word: r.n for r in rows}


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES, phrases: Mapping[str, str] = PHRASES,
                  threshold: float = 0.8, text_column: str = "text") -> DataFrame:
    """All rows and columns plus ``licenses``, what each text says about its license.

    A struct of ``n_words``, ``phrases`` (label and first word of every exact
    phrase) and ``notices`` (label, first word, end and containment of every
    block close to a notice). Words count from 0. Null and empty texts have no
    words and no findings; an earlier column ``licenses`` is replaced.
    """
    every = np.unique(np.concatenate([np.empty(0, np.uint64), *map(_hashes, notices.values())]))
    known = Notices(notices, phrases, threshold, word_counts(docs.select(text_column), every))

    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series) -> pd.DataFrame:
        n_words, exact, close = [], [[] for _ in texts], [[] for _ in texts]
        for run in text_runs(pa.array(texts, pa.string(), from_pandas=True)):
            _, _, words, bounds = run.words(LETTERS)
            n_words.append(np.diff(bounds))
            for t, label, at in known.places(words, bounds):
                exact[run.first + t].append({"label": label, "word": at})
            for t, label, first, end, share in known.blocks(words, bounds):
                close[run.first + t].append({"label": label, "first_word": first, "end_word": end, "containment": share})
        return pd.DataFrame({"n_words": np.concatenate([np.empty(0, np.int64), *n_words]), "phrases": exact, "notices": close})

    return docs.withColumn("licenses", scan(F.col(text_column)))
