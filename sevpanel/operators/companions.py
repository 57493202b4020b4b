"""Completing the clean panel from the companion tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sevpanel.functions.ranges import partitions_for
from sevpanel.operators.cleaning import cap_upper
from sevpanel.operators.profiling import companions_to_long
from sevpanel.spec import DEFAULT_SPEC, PanelSpec


def companion_values(wide: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per (area, week, level) with the companions' value of each measure.

    Where copies of a companion row differ, the largest value counts. Cells
    without a value, an area or a valid week are left out.
    """
    cells = companions_to_long(wide, spec).where(
        F.col("measure").isin(list(spec.measures)) & F.col("value").isNotNull()
        & F.col(spec.entity).isNotNull() & F.col(spec.date).isNotNull())
    values = cells.groupBy(spec.entity, spec.date, spec.level).agg(
        *[F.max(F.when(F.col("measure") == m, F.col("value"))).alias(m) for m in spec.measures])
    return cap_upper(values, spec.pop_share, spec.cap)


def repair_gaps(clean: DataFrame, wide: DataFrame, areas: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The clean panel with NULL measures and missing rows taken from the companions.

    Values that the panel has never change. A row added for an (area, week,
    level) that the panel lacks gets its state from the area register. Rows
    that the repair makes identical are kept once, so repairing the result
    again changes nothing.
    """
    keys = [spec.entity, spec.date, spec.level]
    known = companion_values(wide, spec).withColumnsRenamed({m: f"__{m}" for m in spec.measures})
    both = clean.withColumn("__stored", F.lit(True)).join(known, keys, "full_outer")
    register = areas.select(spec.entity, F.col(spec.state).alias("__state"))
    state = F.when(F.col("__stored"), F.col(spec.state)).otherwise(F.col("__state"))
    filled = both.join(register, spec.entity, "left").withColumns(
        {spec.state: state} | {m: F.coalesce(m, f"__{m}") for m in spec.measures})
    tasks = partitions_for(clean.count())  # counting the joined rows would join them twice
    return filled.select(*spec.clean_columns).repartition(tasks, *keys).dropDuplicates()
