"""Training-corpus pipeline: from raw documents to token counts and digests.

Each stage reads what the one before it kept, from a written table. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevpanel.llm import decontaminate, queries, repeated_passages, simhash, toxicity
from sevpanel.session import new_run_dir


def _aside(column: str) -> str:
    return column if column in ("doc_id", "text") else f"own_{column}"


def _set_aside(docs: DataFrame) -> DataFrame:
    """The documents with columns other than id and text under names that no stage gives to its results."""
    return docs.select(*(F.col(c).alias(_aside(c)) for c in docs.columns))


def _put_back(changed: DataFrame, docs: DataFrame) -> DataFrame:
    return changed.select(*(F.col(_aside(c)).alias(c) for c in docs.columns))


def _like_documents(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The documents' own columns again, with ``n_chars`` brought up to date if they have it."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn(_aside("n_chars"), F.length("text").cast("long"))
    return _put_back(changed, docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rates at 0.5 or more."""
    model = toxicity.train(docs, queries.table(spark, sf_dir, "labels"))
    return _put_back(toxicity.score(_set_aside(docs), model).where("score < 0.5"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each SimHash group, that with the smallest id."""
    return simhash.one_of_each_group(docs, words=4, distance=4)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut 50-word windows that an earlier document has, and drop documents with nothing left."""
    cut = repeated_passages.remove_repeats(_set_aside(docs), size=50)
    return _like_documents(cut.where("n_removed = 0 OR text RLIKE '[^\\\\x20\\\\x09-\\\\x0D]'"), docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark phrases from contaminated documents, and drop those with nothing left."""
    cut = decontaminate.decontaminate(_set_aside(docs), queries.table(spark, sf_dir, "benchmark"), window=13, per_cent=5)
    return _like_documents(cut.where("NOT contaminated OR n_hit < n_words"), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left, and decode it again: token counts and digests per document."""
    return queries.encoded_digests(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeats),
    ("benchmark_decontamination", cut_benchmark),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over a folder's documents; tables between stages lie in the session's shared folder."""
    docs = queries.table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
