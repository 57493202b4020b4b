"""Toxicity scores from confirmed toxic examples and unlabelled text.

Labels confirm some toxic documents; all others are unlabelled, toxic ones
among them. A logistic model is trained with the non-negative
positive-unlabelled risk: with class prior ``p``, the loss of unlabelled text
as negative, less ``p`` times that of the positives, estimates the loss on true
negatives, and is kept from going below zero.

Features are the words of a text and the beginnings of words, so inflected
forms of a term count together. A feature is present or not: one slur in a long
text weighs as much as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sevpanel.llm.bit_maps import bit_map, may_hold
from sevpanel.llm.components import fixed
from sevpanel.llm.rolling import word_bounds, word_hashes

#: Bytes of the beginnings of words that are features, besides whole words.
BEGINNINGS = (4, 5, 6)
#: Positive texts that a feature must occur in.
LEAST = 4
SURE = 3.0
#: Rows of the fitting sample that every mark keeps at least, if it has them.
PER_MARK = 10
#: Occurrences of features that a task counts at once, and different features that it holds.
AT_ONCE, MOST_HELD = 1 << 20, 1 << 21
#: ASCII characters other than letters and digits end a word.
_BREAKS = np.ones(256, dtype=bool)
_BREAKS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def features(text: str | None) -> np.ndarray:
    """Hashes of the distinct words and word beginnings of a text."""
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    starts, ends = word_bounds(data, _BREAKS)
    parts = [word_hashes(data, starts, ends)]
    for size in BEGINNINGS:
        longer = ends - starts > size
        parts.append(word_hashes(data, starts[longer], starts[longer] + size) ^ np.uint64(size))
    return np.unique(np.concatenate(parts))


def _within(found: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    if not len(known):
        return np.zeros(len(found), bool)
    return known[np.minimum(np.searchsorted(known, found), len(known) - 1)] == found


@dataclass
class Model:
    """Weights of known features, which are sorted."""

    known: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probabilities that texts are toxic."""
        out = np.full(len(texts), self.bias)
        if len(self.known):
            for i, text in enumerate(texts):
                found = features(text)
                out[i] += self.weights[np.searchsorted(self.known, found[_within(found, self.known)])].sum()
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def risk_slope(z: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """How the non-negative positive-unlabelled risk changes with each text's log-odds ``z``.

    The weights of the ``positive`` texts, which come first, add up to 1, and so
    do those of the ``unlabelled`` ones.
    """
    toxic = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    as_negative = -np.log1p(-np.minimum(toxic, 1 - 1e-12))
    pos, other = toxic[: len(positive)], toxic[len(positive) :]
    if unlabelled @ as_negative[len(positive) :] >= prior * (positive @ as_negative[: len(positive)]):
        return np.concatenate([prior * positive * (pos - 1) - prior * positive * pos, unlabelled * other])
    # The estimated loss on negatives went below zero, which only overfitting explains: step back.
    return np.concatenate([prior * positive * pos, -unlabelled * other])


def fit(known: np.ndarray, positive: Sequence[np.ndarray], unlabelled: Sequence[np.ndarray], prior: float,
        positive_n: np.ndarray | None = None, unlabelled_n: np.ndarray | None = None, steps: int = 400, rate: float = 0.05, decay: float = 5e-3) -> Model:
    """Weigh the ``known`` features, given those of positive and of unlabelled texts; without any, every score is the prior.

    ``positive_n`` and ``unlabelled_n`` say how many texts each entry stands for.
    Weights are held back in proportion to how common a feature is, so rare and
    common ones follow the same rule.
    """
    prior = min(max(prior, 1e-4), 0.9)
    bias = float(np.log(prior / (1 - prior)))
    if not len(known) or not len(positive) or not len(unlabelled):
        return Model(np.empty(0, np.uint64), np.empty(0), bias)
    shares = [np.ones(len(x)) if n is None else np.asarray(n, float) for x, n in ((positive, positive_n), (unlabelled, unlabelled_n))]
    shares = [s / s.sum() for s in shares]
    found = [np.searchsorted(known, f[_within(f, known)]) for f in (*positive, *unlabelled)]
    rows, columns = np.repeat(np.arange(len(found)), [len(f) for f in found]), np.concatenate(found)
    common = np.bincount(columns, (np.concatenate([prior * shares[0], shares[1]]))[rows], minlength=len(known))
    weights = np.append(np.zeros(len(known)), bias)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        slope = risk_slope(weights[-1] + np.bincount(rows, weights[columns], minlength=len(found)), *shares, prior)
        gradient = np.append(np.bincount(columns, slope[rows], minlength=len(known)) + decay * common * weights[:-1], slope.sum())
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-12)
    return Model(known, weights[:-1], float(weights[-1]))


def held_out(id_column: str = "doc_id", folds: int = 5):
    """Whether a row's label is kept for testing: one id in ``folds``, by the CRC-32 of the id as text."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % folds == 0


def feature_counts(texts: DataFrame, wanted: Broadcast | None = None) -> DataFrame:
    """Features ``f`` of a column of texts and the number ``n`` of texts that have them, in parts to be summed.

    With a bitmap of ``wanted`` features, most others are left out. A task adds
    up its counts before it sends them on.
    """

    def added(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        values, at = np.unique(np.concatenate([v for v, _ in held]), return_inverse=True)
        return values, np.bincount(at, np.concatenate([n for _, n in held]), len(values)).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held, size = (np.empty(0, np.uint64), np.empty(0, np.int64)), [], 0
        for batch in batches:
            for text in batch.column(0):
                found = features(text.as_py())
                held.append(found if wanted is None else found[may_hold(wanted.value, found)])
                size += len(held[-1])
                if size >= AT_ONCE:
                    total, held, size = added([total, np.unique(np.concatenate(held), return_counts=True)]), [], 0
                    if len(total[0]) > MOST_HELD:
                        yield pa.RecordBatch.from_pydict({"f": total[0].view(np.int64), "n": total[1]})
                        total = total[0][:0], total[1][:0]
        if held:
            total = added([total, np.unique(np.concatenate(held), return_counts=True)])
        yield pa.RecordBatch.from_pydict({"f": total[0].view(np.int64), "n": total[1]})

    return texts.mapInArrow(run, "f long, n long")


def _rows_of(texts: DataFrame, ids: DataFrame, id_column: str) -> DataFrame:
    """Rows with one of the given ids. A bitmap sorts out most others before the join, so few texts are shuffled."""
    listed = texts.sparkSession.sparkContext.broadcast(bit_map(ids.select(F.xxhash64(id_column))))

    @F.pandas_udf("boolean")
    def likely(hashes: pd.Series) -> pd.Series:
        return pd.Series(may_hold(listed.value, hashes.to_numpy(np.int64)))

    return texts.where(likely(F.xxhash64(id_column))).join(ids, id_column)


def _drawn(patterns: DataFrame, most: int, size: int) -> DataFrame:
    """About ``most`` of ``size`` rows of mark lists, each standing for ``n`` texts, besides ``PER_MARK`` rows for every mark."""
    order = F.xxhash64("marks")
    share = min(1.0, most / max(1, size))
    by_mark = patterns.select("marks", F.explode("marks").alias("mark"))
    place = F.row_number().over(Window.partitionBy("mark").orderBy(order, "marks"))
    sure = by_mark.withColumn("place", place).where(F.col("place") <= PER_MARK).select("marks", F.lit(True).alias("sure")).distinct()
    weight = F.when(F.col("sure"), F.col("n")).when(F.pmod(order, F.lit(1_000_000)) < int(share * 1_000_000), F.col("n") / share)
    return patterns.join(sure, "marks", "left").select("marks", weight.alias("n")).where("n > 0")


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          most_positive: int = 100_000, most_unlabelled: int = 100_000, most_marks: int = 20_000) -> Model:
    """Learn from the labels that are not held out.

    Spark counts the features of all confirmed toxic texts and of all documents
    that are not held out, and picks those that mark toxic text, the
    ``most_marks`` surest at most. A feature that none but toxic texts have is
    ``1 / prior`` times as common among positives as in unlabelled text: half of
    that is asked for, and a count ``SURE`` standard deviations above what the
    unlabelled rate explains.

    What the fit sees of a text is its list of marks, so texts with equal lists
    count as one row, and those without marks too. All marks are weighed
    together on these rows. Of more than about ``most_positive`` and
    ``most_unlabelled`` different lists a sample is drawn, in which every mark
    keeps ``PER_MARK`` rows. The class prior is the toxic share of the labelled
    rows. Null ids, labels and texts teach nothing.
    """
    learned = labels.select(F.col(id_column), F.col("toxic")).where(f"`{id_column}` IS NOT NULL AND toxic IS NOT NULL").where(~held_out(id_column))
    prior = learned.agg(F.avg("toxic")).first()[0] or 0.0
    confirmed = learned.where("toxic = 1").select(id_column).distinct()
    texts = docs.select(id_column, text_column).where(F.col(id_column).isNotNull() & F.col(text_column).isNotNull())
    among = texts.where(~held_out(id_column))
    positives = fixed(_rows_of(among, confirmed, id_column))
    n_among, n_positive = among.count(), positives.count()
    common = fixed(feature_counts(positives.select(text_column)).groupBy("f").agg(F.sum("n").alias("toxic")).where(F.col("toxic") >= LEAST))
    counts = feature_counts(among.select(text_column), docs.sparkSession.sparkContext.broadcast(bit_map(common.select("f"))))
    counts = counts.groupBy("f").agg(F.sum("n").alias("n")).join(common, "f")
    expected = F.col("n") * (n_positive / max(1, n_among))
    above = (F.col("toxic") - expected) / F.sqrt(expected + 1)
    marks = counts.where((F.col("toxic") * (2 * prior) >= expected) & (above > SURE)).orderBy(above.desc(), "f").limit(most_marks)
    known = np.sort(np.array([r.f for r in marks.select("f").collect()], np.int64).view(np.uint64))

    @F.pandas_udf("array<long>")
    def chosen(texts: pd.Series) -> pd.Series:
        return pd.Series([x[_within(x, known)].view(np.int64) for x in map(features, texts)])

    rows = []
    for some, n, most in ((positives, n_positive, most_positive), (among, n_among, most_unlabelled)):
        patterns = fixed(some.select(chosen(F.col(text_column)).alias("marks")).groupBy("marks").agg(F.count("*").alias("n")))
        found = _drawn(patterns.where(F.size("marks") > 0), most, patterns.count()).toArrow()
        lists = [f.values.to_numpy().view(np.uint64) for f in found["marks"]]
        held = patterns.where(F.size("marks") > 0).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        rows.append(([*lists, known[:0]], np.append(found["n"].to_numpy(), n - held)) if n else ([], np.empty(0)))
    (positive, positive_n), (unlabelled, unlabelled_n) = rows
    return fit(known, positive, unlabelled, prior, positive_n, unlabelled_n)


def score(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """All rows and columns plus ``score``, from 0 to 1. Null and empty texts get the score of no words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(list(texts)), dtype="float64")

    return docs.withColumn("score", of(F.col(text_column)))


__all__ = ["Model", "features", "fit", "held_out", "score", "train"]
