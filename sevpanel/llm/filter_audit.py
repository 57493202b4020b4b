"""How text filters interact: what each one removes, alone and after the others, in every order.

Four filters judge a text by itself; the fifth drops texts that a document with
a smaller id has as well. To find those, texts are cleared by a counting Bloom
filter first: tasks count their texts in sparse sketches, the sketches are added
up, and a text with a counter that nobody else raised is unique for certain. Only
the rest, the possible repeats, are shuffled to find the smallest id of each
text, by its length and SHA-256 digest.

A sketch has a bounded size. Where there are more documents than one can tell
apart, they are split by digest into slices with a sketch each; a slice is
stored apart, so every row is still read once.

All results are sums of a small table: the number of documents for each
combination of failed filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sevpanel.llm.components import fixed
from sevpanel.session import new_run_dir

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
#: Documents that share a sketch, counters for each, and counters that each raises.
SLICE_DOCS, SPARE, PROBES = 1 << 27, 8, 3
#: Counters that are added up in one array, and those that a task raises before it sends them on.
BLOCK, AT_ONCE = 1 << 20, 1 << 22


def failed_filters(text: Column) -> Column:
    """Bits of the filters A to D that a text fails. Null counts as empty.

    A: under 200 words; B: fewer distinct words than half of them; C: more than
    one character in 50 is one of A-Z; D: holds any of ``# $ % & * |``.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    fails = [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 2 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    return sum((F.when(fail, F.lit(1 << i)).otherwise(0) for i, fail in enumerate(fails)), F.lit(0))


def _counters(digests: pa.Array, size: int) -> np.ndarray:
    """The counters of each text, from the bytes of its digest."""
    words = np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(len(digests), 4)[:, :PROBES]
    return (words % np.uint64(size)).astype(np.int64)


def raised_twice(rows: DataFrame, size: int) -> np.ndarray:
    """The merged sketch of a column of digests: which of ``size`` counters were raised more than once."""

    def sparse(held: list[np.ndarray]) -> pa.RecordBatch:
        at, n = np.unique(np.concatenate(held), return_counts=True)
        edges = np.searchsorted(at, np.arange(0, size + BLOCK, BLOCK))
        return pa.RecordBatch.from_pydict({
            "block": np.arange(len(edges) - 1), "at": [at[a:b] for a, b in zip(edges, edges[1:])],
            "n": [np.minimum(n[a:b], 2).astype(np.int8) for a, b in zip(edges, edges[1:])]},
            pa.schema([("block", pa.int64()), ("at", pa.list_(pa.int64())), ("n", pa.list_(pa.int8()))]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(_counters(batch.column(0), size).ravel())
            n += len(held[-1])
            if n >= AT_ONCE:
                yield sparse(held)
                held, n = [], 0
        if held:
            yield sparse(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, at, n in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                held = sums.setdefault(block, np.zeros(BLOCK, np.uint8))
                at = at.values.to_numpy() - block * BLOCK
                held[at] = np.minimum(held[at] + n.values.to_numpy(), 2)
        if sums:
            yield pa.RecordBatch.from_pydict({"block": list(sums), "twice": [np.packbits(s > 1).tobytes() for s in sums.values()]})

    parts = max(1, min(size // BLOCK, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    merged = rows.mapInArrow(count, "block long, at array<long>, n array<tinyint>").where("size(at) > 0").repartition(parts, "block")
    out = np.zeros(-(-size // BLOCK) * BLOCK // 8, np.uint8)
    for row in merged.mapInArrow(merge, "block long, twice binary").collect():  # one bit for each counter
        out[row.block * BLOCK // 8 :][: BLOCK // 8] = np.frombuffer(row.twice, np.uint8)
    return out


def possible_repeats(rows: DataFrame, n_docs: int) -> DataFrame:
    """Rows whose ``digest`` the counting Bloom filter does not clear as unique."""
    size = max(BLOCK, SPARE * n_docs)
    sketch = rows.sparkSession.sparkContext.broadcast(raised_twice(rows.select("digest"), size))
    place = rows.columns.index("digest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = sketch.value
        for batch in batches:
            at = _counters(batch.column(place), size)
            yield batch.filter(pa.array((twice[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).all(axis=1)))

    return rows.mapInArrow(run, rows.schema)


def _judged(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, part_column: str) -> DataFrame:
    """One small row for each document: id, part, failed filters, labels and digest of the text."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    known = labels.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    rows = docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
        failed_filters(F.col(text_column)).alias("failed"), F.octet_length(text).alias("bytes"), F.unhex(F.sha2(text, 256)).alias("digest"))
    return rows.join(known, "id", "left").na.fill({"good": False, "toxic": False})


def failure_counts(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   part_column: str = "source") -> DataFrame:
    """Documents of each ``part`` by the bits of the filters they fail: ``n``, ``good`` and ``toxic`` ones.

    A document repeats if another row with a smaller id has its text. Rows with
    equal ids repeat each other's texts for no one; a null id repeats nothing.
    """
    spark = docs.sparkSession
    rows = _judged(docs, labels, id_column, text_column, part_column)
    slices = 1 + docs.count() // SLICE_DOCS
    folder = new_run_dir(spark, "filter_audit")
    rows.withColumn("slice", F.pmod(F.xxhash64("digest"), F.lit(slices))).write.partitionBy("slice").parquet(folder)
    rows = spark.read.schema(rows.schema.add("slice", "long")).parquet(folder)
    group = ["part", "failed", "good", "toxic"]
    counts = rows.groupBy(*group).agg(F.count("*").alias("n"))
    for i in range(slices):
        own = rows.where(F.col("slice") == i).drop("slice")
        maybe = fixed(possible_repeats(own, own.count()).where("id IS NOT NULL"))
        firsts = maybe.groupBy("bytes", "digest").agg(F.min("id").alias("id"))
        again = maybe.join(firsts, ["id", "bytes", "digest"], "left_anti").groupBy(*group).agg(F.count("*").alias("n"))
        moved = F.inline(F.array(F.struct(F.col("failed").alias("to"), (-F.col("n")).alias("n")),
                                 F.struct((F.col("failed") + REPEATED).alias("to"), F.col("n").alias("n"))))
        counts = counts.unionByName(again.select("part", "good", "toxic", moved).withColumnRenamed("to", "failed"))
    return counts.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"))


def audit_filters(counts: DataFrame) -> DataFrame:
    """Every order of the filters, step by step, from :func:`failure_counts`.

    For each part, ``filter_order`` and ``step``: documents ``kept`` after the
    step, ``removed`` by it, ``redundant`` (removed earlier though they fail it),
    ``unique_fails`` (fail no other), ``good_lost``, ``toxic_lost`` and
    ``shapley``, the filter's removals added up over all orders. An empty table
    has no parts.
    """
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))  # one for each set of filters
    steps = parts.withColumn("filter_order", F.explode(F.lit(["".join(x) for x in permutations(FILTERS)])))
    steps = steps.withColumn("step", F.explode(F.lit(list(range(1, len(FILTERS) + 1)))))
    place = [F.instr("filter_order", x) for x in FILTERS]
    steps = steps.withColumns({
        "own": sum((F.when(p == F.col("step"), 1 << i).otherwise(0) for i, p in enumerate(place)), F.lit(0)),
        "before": sum((F.when(p < F.col("step"), 1 << i).otherwise(0) for i, p in enumerate(place)), F.lit(0))})

    def total(value: str, where: str) -> Column:
        return F.expr(f"aggregate(filter(cells, c -> {where}), 0L, (s, c) -> s + {value})")

    reached = "c.failed & own > 0 AND c.failed & before = 0"
    orders = factorial(len(FILTERS))
    # Of the filters that a document fails, each comes first in an equal share of the orders.
    return steps.select(
        "part", "filter_order", F.col("step").cast("int"), total("c.n", "c.failed & (own | before) = 0").alias("kept"),
        total("c.n", reached).alias("removed"), total("c.n", "c.failed & own > 0 AND c.failed & before > 0").alias("redundant"),
        total("c.n", "c.failed = own").alias("unique_fails"), total("c.good", reached).alias("good_lost"),
        total("c.toxic", reached).alias("toxic_lost"),
        total(f"c.n * ({orders} div bit_count(c.failed))", "c.failed & own > 0").alias("shapley"))
