"""The monthly severity index as a stream of changes.

Spark's state store holds what the index needs: for each area and month, the
digest of every clean row seen so far, so that repeats count once, and what the
row adds to the index. A micro-batch therefore never reads the panel. It writes
only the months that its rows change: those with more distinct rows than any
earlier batch wrote for them. Readers take the latest value of each month.

No week is ever too late, so the state grows with the clean panel. It lies in
the RocksDB state store, which keeps it on disk instead of in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevpanel.functions.dates import year_month_label
from sevpanel.operators import cleaning
from sevpanel.operators.severity import weighted_share
from sevpanel.session import path_exists
from sevpanel.spec import DEFAULT_SPEC, PanelSpec
from sevpanel.streaming.ingest import null_safe_anti, read_raw_stream

CHANGES = "area_id long, year int, month int, year_month string, severity_index double"
STORED = f"{CHANGES}, n_rows int, batch long"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _with_state_on_disk(spark: SparkSession) -> SparkSession:
    """A session of its own with the caller's settings and the RocksDB state store."""
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            own.conf.set(name, value)
    own.conf.set(STATE_STORE, ROCKSDB)
    return own


def running_index(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The monthly index of cleaned rows that may repeat, and the number of distinct rows behind each value.

    As a stream it has one state entry for each area and month. Rows of one
    entry are told apart by a 64-bit digest of all their columns, and of which
    of them are NULL.
    """
    date, cols = F.col(spec.date), spec.clean_columns
    digest = F.xxhash64(*cols, *[F.col(c).isNull() for c in cols])
    keyed = rows.select(spec.entity, F.year(date).cast("int").alias("year"), F.month(date).cast("int").alias("month"),
                        F.struct(digest.alias("digest"), weighted_share(spec).alias("value")).alias("row"))
    seen = keyed.groupBy(spec.entity, "year", "month").agg(F.collect_set("row").alias("rows"))
    values = F.filter("rows.value", lambda v: v.isNotNull())
    total = F.when(F.size(values) > 0, F.aggregate(values, F.lit(0.0), lambda a, v: a + v))
    return seen.select(spec.entity, "year", "month", year_month_label(F.col("year"), F.col("month")).alias("year_month"),
                       (total / F.lit(100.0)).alias("severity_index"), F.size("rows").alias("n_rows"))


def stream_index_changes(spark: SparkSession, source: str, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Process every available raw row, then stop; returns the current index.

    A micro-batch that runs again after a failure replaces its own changes.
    """
    raw = read_raw_stream(_with_state_on_disk(spark), source, max_files_per_trigger)

    def store(changes: DataFrame, batch: int) -> None:
        if path_exists(spark, table):
            earlier = changes.sparkSession.read.schema(STORED).parquet(table).where(F.col("batch") < batch)
            changes = null_safe_anti(changes, earlier, [spec.entity, "year", "month", "n_rows"])
        changes.write.mode("overwrite").parquet(f"{table}/batch={batch}")

    query = (running_index(cleaning.clean_rows(raw, spec), spec).writeStream.outputMode("update").foreachBatch(store)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return current_index(spark, table)


def current_index(spark: SparkSession, table: str) -> DataFrame:
    """The latest value of every area and month."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], CHANGES)
    changes = spark.read.schema(STORED).parquet(table)
    latest = F.max_by("severity_index", "batch").alias("severity_index")
    return changes.groupBy("area_id", "year", "month", "year_month").agg(latest)
