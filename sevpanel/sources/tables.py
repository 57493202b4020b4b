"""Readers for the panel tables.

Every reader takes a path and declares the schema, so Parquet and CSV input
behave the same and no inference job runs. Parquet is the default: its
column statistics let Spark skip row groups for pushed-down filters and read
only the columns a query needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sevpanel.sources.schemas import (
    AREAS_SCHEMA,
    LEVELS_SCHEMA,
    RAW_SCHEMA,
    REVISIONS_SCHEMA,
    STATES_SCHEMA,
    WIDE_SCHEMA,
)


def _read(spark: SparkSession, path: str, schema: StructType, fmt: str) -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "csv":
        # The text "None" is a drought level, never a NULL marker.
        reader = reader.option("header", True).option("nullValue", "")
    return reader.format(fmt).load(path)


def read_panel(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: StructType = RAW_SCHEMA) -> DataFrame:
    """The raw long panel: one row per (area, week, level) as delivered."""
    return _read(spark, path, schema, fmt)


def read_wide(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The companion measures, six level values side by side."""
    return _read(spark, path, WIDE_SCHEMA, fmt)


def read_revisions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The feed of late corrections."""
    return _read(spark, path, REVISIONS_SCHEMA, fmt)


def read_areas(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The register of monitored areas."""
    return _read(spark, path, AREAS_SCHEMA, fmt)


def read_states(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, STATES_SCHEMA, fmt)


def read_levels(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, LEVELS_SCHEMA, fmt)


def read_companions(spark: SparkSession, path: str, measures=("area_pct", "area_total", "pop_pct",
                                                             "pop_total"),
                    fmt: str = "parquet") -> dict[str, DataFrame]:
    """Measure name -> that measure's companion rows.

    The companions share one table with a ``measure`` column; each entry is a
    lazy filter on it, which Spark pushes into the scan.
    """
    wide = read_wide(spark, path, fmt)
    return {m: wide.filter(wide["measure"] == m) for m in measures}


@dataclass(frozen=True)
class PanelTables:
    """Locations of the panel tables in one folder, ``<name>.parquet`` each."""

    root: str
    fmt: str = "parquet"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.{self.fmt}"

    def long(self, spark: SparkSession) -> DataFrame:
        return read_panel(spark, self.path("drought_long"), self.fmt)

    def wide(self, spark: SparkSession) -> DataFrame:
        return read_wide(spark, self.path("drought_wide"), self.fmt)

    def revisions(self, spark: SparkSession) -> DataFrame:
        return read_revisions(spark, self.path("drought_revisions"), self.fmt)

    def areas(self, spark: SparkSession) -> DataFrame:
        return read_areas(spark, self.path("areas"), self.fmt)

    def states(self, spark: SparkSession) -> DataFrame:
        return read_states(spark, self.path("states"), self.fmt)

    def levels(self, spark: SparkSession) -> DataFrame:
        return read_levels(spark, self.path("drought_levels"), self.fmt)
