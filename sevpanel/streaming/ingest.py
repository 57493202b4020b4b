"""Weekly deliveries of the raw panel into the clean panel table.

Each micro-batch is cleaned like the batch job (parse, cap, drop unused
columns, keep identical rows once) and only rows not yet in the table are
appended; the anti-join reads just the years the batch covers. Copies of a
row arriving in different batches, and blocks for old weeks arriving after
newer ones, therefore end up stored exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevpanel.operators.cleaning import clean_panel
from sevpanel.session import materialize
from sevpanel.sources.schemas import CLEAN_SCHEMA, RAW_SCHEMA
from sevpanel.spec import DEFAULT_SPEC, PanelSpec
from sevpanel.sources import partitioned as tables
from sevpanel.sources.partitioned import YEAR


def null_safe_anti(new: DataFrame, stored: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``new`` with no equal row in ``stored``, NULL equal to NULL."""
    cond = None
    for c in cols:
        eq = new[c].eqNullSafe(stored[c])
        cond = eq if cond is None else cond & eq
    return new.join(stored, cond, "left_anti")


def read_raw_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(tables.stream_source(spark, source))


def store_new_clean_rows(batch: DataFrame, table: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Clean a raw micro-batch and append its rows not yet stored; returns the batch's clean rows."""
    spark = batch.sparkSession
    cleaned = clean_panel(batch, spec).withColumn(YEAR, F.year(spec.date).cast("int"))
    cleaned = materialize(cleaned)
    years = tables.batch_years(cleaned)
    dates = [r[0] for r in cleaned.select(spec.date).distinct().collect()]
    stored = tables.read_years(spark, table, CLEAN_SCHEMA, years)
    cols = list(spec.clean_columns) + [YEAR]
    if stored is not None:
        stored = tables.within_dates(stored, spec.date, dates).select(*cols)
    fresh = cleaned if stored is None else null_safe_anti(cleaned, stored, cols)
    tables.append(fresh, table, spec.date)
    return cleaned


def weekly_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Run the ingest stream over everything available, then stop.

    ``source`` is a folder (or file) of raw panel Parquet; ``checkpoint`` keeps
    the stream's progress. Returns the clean panel table.
    """
    stream = read_raw_stream(spark, source, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(lambda df, _id: store_new_clean_rows(df, table, spec))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_clean_table(spark, table)


def read_clean_table(spark: SparkSession, table: str) -> DataFrame:
    df = tables.read_years(spark, table, CLEAN_SCHEMA)
    if df is None:
        return spark.createDataFrame([], CLEAN_SCHEMA)
    return df.select(*CLEAN_SCHEMA.fieldNames())
