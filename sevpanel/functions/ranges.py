"""Dealing rows into tasks whose size does not grow with the table."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

#: Rows that one task holds while it groups or sorts them.
TASK_ROWS = 250_000
#: With up to so many partitions, Spark writes a shuffle without keeping its rows in memory.
FEW_PARTITIONS = 200
#: Rows a task may hold before more partitions than that are worth their memory.
MOST_ROWS = 4_000_000


def partitions_for(rows: int) -> int:
    """How many tasks share ``rows`` rows."""
    return max(1, min(ceil(rows / TASK_ROWS), FEW_PARTITIONS), ceil(rows / MOST_ROWS))


def in_ranges(df: DataFrame, keys: Sequence[str], rows: int | None = None) -> DataFrame:
    """Bring rows with equal ``keys`` together, in as many tasks as the table needs.

    Panel files compress so well that one input split, or one shuffle partition
    of the usual size in bytes, can hold tens of millions of rows. Grouping by
    the keys (or by more columns) afterwards needs no other shuffle and no
    memory before this one. The rows are counted first, unless ``rows`` is given.
    """
    return df.repartitionByRange(partitions_for(df.count() if rows is None else rows), *keys)


def exact_columns(df: DataFrame, first: Sequence[str] = ()) -> list[str]:
    """The columns without floating-point numbers, ``first`` ahead of the others."""
    exact = [c for c, kind in df.dtypes if kind not in ("float", "double")]
    return [c for c in first if c in exact] + [c for c in exact if c not in first]
