"""Year-partitioned tables that jobs update a few years at a time.

The clean panel and the tables derived from it are stored partitioned by the
year of their week. A job that changes some weeks reads only the partitions
of their years and overwrites only those (dynamic partition overwrite), so
its cost follows the change, not the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from sevpanel.session import materialize, path_exists

YEAR = "year"


def with_year_schema(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(YEAR, IntegerType(), True)])


def read_years(spark: SparkSession, path: str, schema: StructType,
               years: Iterable[int | None] | None = None) -> DataFrame | None:
    """Read a year-partitioned table, pruned to ``years`` when given.

    Returns None when the table does not exist yet. The filter is on the
    partition column, so Spark lists and reads only those folders.
    """
    if not path_exists(spark, path):
        return None
    df = spark.read.schema(with_year_schema(schema)).parquet(path)
    if years is None:
        return df
    wanted = [y for y in years if y is not None]
    cond: Column = F.col(YEAR).isin(wanted) if wanted else F.lit(False)
    if any(y is None for y in years):
        cond = cond | F.col(YEAR).isNull()
    return df.filter(cond)


def stream_source(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The file source watches folders; a single file is turned into a glob that
    matches exactly that file, so the stream reads it like a folder of one.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def batch_years(df: DataFrame) -> list[int | None]:
    """Distinct years of a micro-batch (a handful of values)."""
    return [r[YEAR] for r in df.select(YEAR).distinct().collect()]


def within_dates(df: DataFrame, date_col: str, dates: Iterable) -> DataFrame:
    """Keep rows whose ``date_col`` is one of ``dates`` (None keeps NULL dates).

    The list is pushed into the Parquet scan; with files sorted by date
    (:func:`sorted_by`) whole row groups of other weeks are skipped.
    """
    wanted = [d for d in dates if d is not None]
    cond: Column = F.col(date_col).isin(wanted) if wanted else F.lit(False)
    if any(d is None for d in dates):
        cond = cond | F.col(date_col).isNull()
    return df.filter(cond)


def sorted_by(df: DataFrame, date_col: str | None) -> DataFrame:
    """Order rows by year and date inside each task before a partitioned write."""
    if date_col is None:
        return df
    return df.sortWithinPartitions(YEAR, date_col)


def append(df: DataFrame, path: str, date_col: str | None = None) -> None:
    sorted_by(df, date_col).write.mode("append").partitionBy(YEAR).parquet(path)


def replace_years(df: DataFrame, path: str, date_col: str | None = None) -> None:
    """Overwrite only the year partitions present in ``df``.

    The new contents are materialised first: they are usually computed from
    the same partitions, which Spark cannot overwrite while reading them.
    """
    fixed = materialize(df)
    (sorted_by(fixed, date_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(YEAR).parquet(path))
