"""Text quality rules: a table of thresholds compiled into one projection.

Everything is a built-in Spark expression on one row, so the rules run inside
the scan's stage, without shuffles or user functions. Words are what stands
between ASCII white space.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: The most common function words of English, French, German and Spanish.
STOP_WORDS = [
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the", "this", "to", "was", "with",
    "au", "aux", "dans", "de", "des", "du", "elle", "en", "est", "et", "il", "la", "le", "les", "par", "pas", "pour", "que", "qui", "sur", "un", "une",
    "auf", "das", "dem", "den", "der", "die", "ein", "eine", "für", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "al", "como", "con", "del", "el", "las", "los", "más", "no", "para", "por", "se", "su", "una", "y",
]


@dataclass(frozen=True)
class Threshold:
    """A document is dropped if ``metric`` lies outside ``low`` to ``high``; None leaves a side open."""

    metric: str
    low: float | None = None
    high: float | None = None


THRESHOLDS = [
    Threshold("mean_word_chars", 2, 20),
    Threshold("symbols_per_word", high=0.3),
    Threshold("stop_word_share", low=0.02),
    Threshold("dup_line_share", high=0.5),
]


def _repeated_words(words: Column, size: int) -> Column:
    """Words under windows of ``size`` words that occur twice or more in the list."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size)))


def _covered(windows: Column, size: int) -> Column:
    """How many words lie under the windows whose hash is not unique."""
    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def twins(rows: Column) -> Column:
        same = lambda row, at: F.coalesce(F.get(rows, at)["h"] == row["h"], F.lit(False))
        flagged = F.transform(rows, lambda row, k: F.when(same(row, k - 1) | same(row, k + 1), row["i"]))
        return F.array_sort(F.array_compact(flagged))

    def width(places: Column) -> Column:
        steps = F.transform(places, lambda p, k: F.least(F.coalesce(F.get(places, k + 1) - p, F.lit(size)), F.lit(size)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    # One-element lists bind the sorted rows and places once for all the lookups in them.
    return F.get(F.transform(F.transform(F.array(ordered), twins), width), F.lit(0))


def text_metrics(docs: DataFrame, text_column: str = "text", window: int = 8) -> DataFrame:
    """All rows and columns, plus ``metrics``: counts and ratios of the text. Null counts as empty."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    docs = docs.withColumns({"_words": words, "_lines": lines}).withColumn("_windows", _repeated_words(F.col("_words"), window))
    count = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.translate(text, SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("_windows")) == F.size("_windows"), 0).otherwise(_covered(F.col("_windows"), window)).cast("long").alias("n_repeat_words"),
        F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"))
    docs = docs.withColumn("_count", count)
    n, c = F.greatest(F.col("_count.n_words"), F.lit(1)), F.col("_count")
    ratios = [
        (c["word_chars"] / n).alias("mean_word_chars"), (c["n_symbols"] / n).alias("symbols_per_word"), (c["n_stop_words"] / n).alias("stop_word_share"),
        (c["n_dup_lines"] / F.greatest(c["n_lines"], F.lit(1))).alias("dup_line_share")]
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words"]
    return docs.withColumn("metrics", F.struct(*(c[x].alias(x) for x in names), *ratios)).drop("_words", "_lines", "_windows", "_count")


def compiled(thresholds: list[Threshold], metrics: str = "metrics") -> Column:
    """One Boolean expression: whether a text passes every threshold."""
    passes = F.lit(True)
    for t in thresholds:
        value = F.col(metrics)[t.metric]
        passes = passes & (value >= t.low if t.low is not None else F.lit(True)) & (value <= t.high if t.high is not None else F.lit(True))
    return passes


def judge_quality(docs: DataFrame, thresholds: list[Threshold] = THRESHOLDS, least_words: int = 20, most_repeated: int = 30,
                  text_column: str = "text") -> DataFrame:
    """All rows and columns, plus ``metrics``, ``base_failed`` and ``kept``.

    The base rules drop texts of under ``least_words`` words and those with
    over ``most_repeated`` per cent of their words under repeated windows; the
    thresholds judge the rest.
    """
    docs = text_metrics(docs, text_column)
    m = F.col("metrics")
    failed = (m["n_words"] < least_words) | (100 * m["n_repeat_words"] > most_repeated * m["n_words"])
    return docs.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & compiled(thresholds))
