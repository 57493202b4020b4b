"""A clean panel table whose corrections are stored beside it and combined on reading.

A batch of corrections writes its own rows only. Readers take the latest value
of each (area, week, level) from the panel and all batches, so batches may
arrive in any order and more than once. :func:`compact` folds batches into the
years they touch; a panel row that came from a correction keeps its issue time,
so that an older correction arriving later still loses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType, TimestampType

from sevpanel.operators.revisions import apply_winners, latest_revisions, winners_as_panel_rows
from sevpanel.session import materialize, path_exists
from sevpanel.sources import partitioned
from sevpanel.sources.partitioned import YEAR
from sevpanel.sources.schemas import CLEAN_SCHEMA
from sevpanel.spec import DEFAULT_SPEC, PanelSpec

SCHEMA = (StructType(list(CLEAN_SCHEMA.fields)).add("map_date", IntegerType())
          .add("revision_id", LongType()).add("revised_at", TimestampType()))
ISSUED = ["map_date", "revision_id", "revised_at"]


def create(clean: DataFrame, table: str, spec: PanelSpec = DEFAULT_SPEC) -> None:
    """Write a clean panel as the base of a corrected table, replacing what was there."""
    blank = {name: F.lit(None).cast(SCHEMA[name].dataType) for name in ISSUED}
    rows = clean.select(*spec.clean_columns).withColumns(blank).withColumn(YEAR, F.year(spec.date).cast("int"))
    partitioned.sorted_by(rows, spec.date).write.mode("overwrite").partitionBy(YEAR).parquet(f"{table}/base")


def add_corrections(revs: DataFrame, areas: DataFrame, table: str, batch: str, spec: PanelSpec = DEFAULT_SPEC) -> None:
    """Store a batch of corrections under its name; a redelivered batch replaces itself."""
    rows = winners_as_panel_rows(latest_revisions(revs, spec), areas, spec, keep=ISSUED)
    rows.write.mode("overwrite").parquet(f"{table}/corrections/batch={batch}")


def pending(spark: SparkSession, table: str) -> DataFrame:
    """Stored corrections that :func:`compact` has not folded in yet, with their ``batch``."""
    if not path_exists(spark, f"{table}/corrections"):
        return spark.createDataFrame([], StructType(list(SCHEMA.fields)).add("batch", "string"))
    rows = spark.read.schema(StructType(list(SCHEMA.fields)).add("batch", "string")).parquet(f"{table}/corrections")
    if path_exists(spark, f"{table}/compacted"):
        rows = rows.join(spark.read.schema("batch string").parquet(f"{table}/compacted"), "batch", "left_anti")
    return rows


def _combined(base: DataFrame, corrections: DataFrame, spec: PanelSpec) -> DataFrame:
    """Rows of a base table with the latest value of each corrected key."""
    known = base.where(F.col("revised_at").isNotNull()).unionByName(corrections)
    best = known.groupBy(spec.entity, "map_date", spec.level).agg(
        F.max(F.struct("revised_at", "revision_id", *[c for c in known.columns if c not in (*ISSUED, spec.entity, spec.level)])).alias("best"))
    rows = best.select(spec.entity, "map_date", spec.level, "best.*").select(*known.columns)
    return apply_winners(base.where(F.col("revised_at").isNull()), rows, spec)


def read_corrected(spark: SparkSession, table: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The panel with all stored corrections applied."""
    base = partitioned.read_years(spark, f"{table}/base", SCHEMA).select(*SCHEMA.fieldNames())
    return _combined(base, pending(spark, table).drop("batch"), spec).select(*spec.clean_columns)


def compact(spark: SparkSession, table: str, spec: PanelSpec = DEFAULT_SPEC) -> None:
    """Fold pending corrections into the years they touch; what readers see stays the same.

    The years are rewritten first and the batches marked second, so a run that
    stops in between is repaired by the next one.
    """
    rows = materialize(pending(spark, table).withColumn(YEAR, F.year(spec.date).cast("int")))
    years = partitioned.batch_years(rows)
    if years:
        base = partitioned.read_years(spark, f"{table}/base", SCHEMA, years).select(*SCHEMA.fieldNames(), YEAR)
        partitioned.replace_years(_combined(base, rows.drop("batch"), spec), f"{table}/base", spec.date)
        rows.select("batch").distinct().coalesce(1).write.mode("append").parquet(f"{table}/compacted")
