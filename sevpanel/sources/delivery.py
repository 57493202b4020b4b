"""CSV deliveries: folders of files that each begin with a header line.

Columns are known by their names, so files of one delivery may order them
differently. A blank field is NULL and a quoted empty one an empty text; quotes
inside quotes are doubled, and quoted texts may hold separators and line breaks.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: No text in a delivery; blank fields are read as it, and so as NULL.
_BLANK = "\0"
_FORMAT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False,
           "ignoreTrailingWhiteSpace": False}


def read_delivery(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of a delivery with the columns of ``schema``; those that it lacks are NULL.

    A value that is not of its column's type fails the job instead of being lost.
    """
    start = F.col("_metadata.file_block_start") == 0
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("at")).where(start)
    headers = lines.groupBy("file").agg(F.min_by("value", "at").alias("header")).groupBy("header").agg(F.collect_list("file").alias("files"))
    parts = [spark.createDataFrame([], schema)]
    for row in headers.collect():  # a row for each order of the columns
        names = next(csv.reader([row.header.rstrip("\r")]))
        known = StructType([schema[n] if n in schema.names else StructField(n, StringType()) for n in names])
        rows = spark.read.schema(known).options(**_FORMAT, nullValue=_BLANK, multiLine=True, mode="FAILFAST").csv(row.files)
        parts.append(rows.select(*[F.col(f.name) if f.name in names else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]))
    return reduce(DataFrame.unionByName, parts)


def write_delivery(df: DataFrame, path: str) -> str:
    """Write rows as a delivery of compressed files that :func:`read_delivery` reads back unchanged."""
    df.write.mode("overwrite").options(**_FORMAT, emptyValue='""', compression="gzip").csv(path)
    return path
