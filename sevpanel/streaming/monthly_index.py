"""Keep the monthly severity index current while raw rows arrive as a stream.

Each micro-batch first stores its new clean rows (the clean panel table is
the deduplication state: a raw row repeated in a later batch is stored, and
counted, once). Then every (area, year, month) the batch touches is
recomputed from the stored clean rows of those months and replaced in the
index table. Recomputing instead of adding deltas makes a replayed batch
harmless, and late weeks simply update their old month: no month is ever
closed.
"""

from __future__ import annotations

import datetime
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from sevpanel.operators.severity import monthly_severity_index
from sevpanel.sources.schemas import CLEAN_SCHEMA
from sevpanel.spec import DEFAULT_SPEC, PanelSpec
from sevpanel.sources import partitioned as tables
from sevpanel.streaming.ingest import null_safe_anti, read_raw_stream, store_new_clean_rows
from sevpanel.sources.partitioned import YEAR

INDEX_SCHEMA = StructType([
    StructField("area_id", LongType(), True),
    StructField("month", IntegerType(), True),
    StructField("year_month", StringType(), True),
    StructField("severity_index", DoubleType(), True),
])


def _null_safe_semi(rows: DataFrame, keys: DataFrame, cols: list[str]) -> DataFrame:
    cond = None
    for c in cols:
        eq = rows[c].eqNullSafe(keys[c])
        cond = eq if cond is None else cond & eq
    return rows.join(keys, cond, "left_semi")


def _in_months(rows: DataFrame, date_col: str):
    """A filter on ``date_col`` covering exactly the months present in ``rows``.

    One date range for each run of consecutive months, combined with OR, which
    Spark pushes into the Parquet scan; a batch with late rows for an old month
    then reads that month and its own, not everything in between.
    """
    first_days = [r[0] for r in rows.select(F.trunc(date_col, "month")).distinct().collect()]
    numbers = sorted(d.year * 12 + d.month - 1 for d in first_days if d is not None)
    d = F.col(date_col)
    cond = F.lit(False)
    for first in sorted(set(numbers) - {n + 1 for n in numbers}):
        after = first + 1
        while after in numbers:
            after += 1
        start, end = (datetime.date(n // 12, n % 12 + 1, 1) for n in (first, after))
        cond = cond | ((d >= F.lit(start)) & (d < F.lit(end)))
    if any(x is None for x in first_days):
        cond = cond | d.isNull()
    return cond


def update_monthly_index(batch: DataFrame, clean_table: str, index_table: str,
                         spec: PanelSpec = DEFAULT_SPEC) -> None:
    """Handle one raw micro-batch: store new clean rows, refresh the months touched."""
    spark = batch.sparkSession
    cleaned = store_new_clean_rows(batch, clean_table, spec)
    month = F.month(spec.date).cast("int").alias("month")
    key_cols = [spec.entity, YEAR, "month"]
    keys = cleaned.select(spec.entity, YEAR, month).distinct()
    years = tables.batch_years(cleaned)
    stored = tables.read_years(spark, clean_table, CLEAN_SCHEMA, years)
    touched = _null_safe_semi(stored.filter(_in_months(cleaned, spec.date)).withColumn("month", month),
                              keys, key_cols)
    fresh = monthly_severity_index(touched.drop(YEAR, "month"), spec).select(
        spec.entity, "month", "year_month", "severity_index", F.col("year").cast("int").alias(YEAR))
    current = tables.read_years(spark, index_table, INDEX_SCHEMA, years)
    if current is not None:
        kept = null_safe_anti(current, keys, key_cols).select(*fresh.columns)
        fresh = kept.unionByName(fresh)
    tables.replace_years(fresh, index_table)


def streaming_monthly_index(spark: SparkSession, source: str, clean_table: str, index_table: str,
                            checkpoint: str, max_files_per_trigger: int | None = None,
                            spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Run the stream over everything available, then stop; returns the index table."""
    stream = read_raw_stream(spark, source, max_files_per_trigger)
    query = (stream.writeStream
             .foreachBatch(lambda df, _id: update_monthly_index(df, clean_table, index_table, spec))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_index_table(spark, index_table)


def read_index_table(spark: SparkSession, index_table: str) -> DataFrame:
    df = tables.read_years(spark, index_table, INDEX_SCHEMA)
    if df is None:
        return spark.createDataFrame([], "area_id bigint, year int, month int, year_month string, "
                                         "severity_index double")
    return df.select("area_id", F.col(YEAR).cast("int").alias("year"), "month", "year_month",
                     "severity_index")
