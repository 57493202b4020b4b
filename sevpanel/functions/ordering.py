"""Gap-free 1-based positions over a total order, computed in parallel.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task. Instead the rows are range-partitioned on the order, sorted within each
partition, and fixed in place (:func:`sevpanel.session.materialize`). A
small job counts the rows of each partition; a row's position is then the
count of all earlier partitions plus its place in its own partition. Only one
number per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sevpanel.session import materialize

_PID = "__pid"
_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the row's 1-based place in ``order``, without gaps.

    ``order`` must be a total order (end it with a unique key) so that the
    positions do not depend on partitioning.
    """
    spark = df.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(num_partitions, *order).sortWithinPartitions(*order)
    ranged = materialize(ranged)
    sizes = {
        row[_PID]: row["n"]
        for row in ranged.groupBy(F.spark_partition_id().alias(_PID))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    parts = max(sizes, default=-1) + 1
    offsets, total = [], 0
    for pid in range(parts):
        offsets.append(total)
        total += sizes.get(pid, 0)
    pid = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), _ROW_BITS)
    if offsets:
        start = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), pid + 1)
    else:
        start = F.lit(0).cast("long")
    return ranged.withColumn(name, (start + local + 1).cast("int"))


def top_n(df: DataFrame, order: Sequence[Column], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position.

    Spark plans ``orderBy().limit()`` as a distributed top-k: each task keeps
    its best ``n`` rows and only those are merged, so no full sort happens.
    """
    best = df.orderBy(*order).limit(n)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_running_total(
    df: DataFrame,
    order: Sequence[Column],
    weight: str,
    before: str = "cum_before",
    through: str = "cum_through",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add running totals of ``weight`` over a total order, computed in parallel.

    ``before`` is the total of all earlier rows and ``through`` includes the
    row itself. As in :func:`with_position`, rows are range-partitioned and
    sorted; each task then adds up its own partition with pandas, and the
    totals of earlier partitions (one number per partition, collected) are
    added afterwards.
    """
    from pyspark.sql.types import LongType, StructField, StructType

    spark = df.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(num_partitions, *order).sortWithinPartitions(*order)
              .withColumn(_PID, F.spark_partition_id()))
    ranged = materialize(ranged)
    sums = {row[_PID]: row["s"] or 0 for row in
            ranged.groupBy(_PID).agg(F.sum(weight).cast("long").alias("s")).collect()}
    parts = max(sums, default=-1) + 1
    offsets, total = [], 0
    for pid in range(parts):
        offsets.append(total)
        total += sums.get(pid, 0)

    schema = StructType(ranged.schema.fields + [
        StructField(before, LongType(), False), StructField(through, LongType(), False)])

    def cumulate(batches):
        carry = 0
        for pdf in batches:
            run = pdf[weight].astype("int64").cumsum() + carry
            pdf[through] = run
            pdf[before] = run - pdf[weight].astype("int64")
            if len(run):
                carry = int(run.iloc[-1])
            yield pdf

    local = ranged.mapInPandas(cumulate, schema)
    if offsets:
        start = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col(_PID) + 1)
    else:
        start = F.lit(0).cast("long")
    return (local.withColumn(before, F.col(before) + start)
            .withColumn(through, F.col(through) + start).drop(_PID))
