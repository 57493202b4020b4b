"""Writing result tables.

A result is written with ``mode("overwrite")`` so that a rerun replaces it
and never appends. Spark's file commit protocol only publishes the output of
successful tasks when the job commits, so a stopped job leaves no partial
table behind under the final name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_result(df: DataFrame, path: str, fmt: str = "parquet",
                 partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` to ``path``, replacing what was there. Returns the path."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)
    return path


def read_result(spark: SparkSession, path: str, fmt: str = "parquet",
                schema=None) -> DataFrame:
    """Read back a table written by :func:`write_result`."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(path)
