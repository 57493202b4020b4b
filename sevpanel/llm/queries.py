"""Named queries of the text operators over a folder of tables.

Each applies one operator to a whole table and reduces its output (texts,
spans, files) to short columns: ids, counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sevpanel.llm import collocations, decontaminate, filter_audit, license_scan, quality_rules, repeated_passages, simhash, token_shards, toxicity
from sevpanel.llm import url_rules, warc, word_table
from sevpanel.llm.url_rules import Rule
from sevpanel.session import new_run_dir

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def word_table_bpe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document through the distinct-word table, and the text decoded from them."""
    return encoded_digests(table(spark, sf_dir, "documents"))


def encoded_digests(docs: DataFrame) -> DataFrame:
    """Per document of a stored table: token count, digest of its ids, digest of the text decoded from them."""
    return word_table.encode(docs, tokenizer_file(), decoded=True, stored=True).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: SimHash of 4-word shingles, at most 4 differing bits."""
    found = simhash.near_duplicates(table(spark, sf_dir, "documents"), words=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the words left once 50-word windows held by earlier documents are cut."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    left = repeated_passages.remove_repeats(docs, size=50)
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    left = left.select("doc_id", "n_removed", kept.alias("kept"))
    n_kept = F.when(F.col("kept") == "", 0).otherwise(F.length("kept") - F.length(F.replace("kept", F.lit(" "))) + 1)
    return left.select(
        "doc_id", (n_kept + F.col("n_removed")).cast("long").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the words under 13-word phrases of benchmark items, and the items that occur."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    found = decontaminate.decontaminate(docs, table(spark, sf_dir, "benchmark"), window=13, per_cent=5)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), "contaminated")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of the ids."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, table(spark, sf_dir, "labels"))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents encoded into wavelet-matrix shards, and each document read back from them."""
    docs = table(spark, sf_dir, "documents")
    shards = token_shards.write_shards(docs, new_run_dir(spark, "token_shards"), tokenizer_file(), end_id=0)
    return token_shards.read_documents(shards).withColumnRenamed("id", "doc_id")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to WARC archives, equal payloads once, and read back from them."""
    archives = warc.write_archives(table(spark, sf_dir, "pages"), new_run_dir(spark, "warc"))
    return warc.read_archives(archives, payloads=False).where("record_type <> 'gap'").select(
        F.col("id").try_cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").try_cast("long").alias("refers_to"))


URL_RULES = [
    Rule("org", "/", allow=True), Rule("example.org", "/es/", allow=False), Rule("example.org", "/en/1", allow=False),
    Rule("com", "/fr/", allow=True), Rule("com", "/de/", allow=False),
]


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by host and path rules, and by the verdicts of its aliases."""
    pages = table(spark, sf_dir, "pages")
    return url_rules.judge(pages, url_rules.page_links(pages), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Length, symbol, line and repetition counts of every document, and whether the quality rules keep it."""
    judged = quality_rules.judge_quality(table(spark, sf_dir, "documents").select("doc_id", "text"))
    counts = [F.col(f"metrics.{x}").alias(x) for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *counts, "base_failed", "kept")


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five quality filters remove from each source's documents, in every order of the filters."""
    counts = filter_audit.failure_counts(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return filter_audit.audit_filters(counts)


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses that every document names, by exact phrases and by text close to a known notice."""
    found = license_scan.scan_licenses(table(spark, sf_dir, "documents").select("doc_id", "text"))
    exact, close = F.col("licenses.phrases"), F.col("licenses.notices")
    best = F.coalesce(F.array_max(close["containment"]), F.lit(0.0))
    return found.select(
        "doc_id", "licenses.n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(exact["word"]).alias("first_word"), F.array_max(exact["word"]).alias("last_word"),
        _listed(exact["label"]).alias("base_labels"), _listed(F.concat(exact["label"], close["label"])).alias("labels"),
        F.when(F.size(exact) > 0, 1.0).otherwise(best).alias("score"))


def _listed(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language, of phrases that occur 100 times or more."""
    found = collocations.mine_collocations(table(spark, sf_dir, "documents"))
    return found.withColumn("rank", F.col("rank").cast("long"))
