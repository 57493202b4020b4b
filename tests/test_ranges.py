"""Rows are dealt into tasks by their number, whatever their size in bytes."""

import pytest
from pyspark.sql import functions as F

from sevpanel.functions import ranges
from sevpanel.operators import cleaning, profiling
from sevpanel.operators.companions import repair_gaps
from sevpanel.operators.outlook import weekly_index
from sevpanel.plans import queries as q
from sevpanel.sources.tables import PanelTables
from tests.conftest import sf_dir


def test_dedupe_compares_a_bounded_number_of_rows_in_each_task(spark, monkeypatch):
    monkeypatch.setattr(ranges, "TASK_ROWS", 100)
    rows = spark.range(2000).select((F.col("id") % 999).alias("id"), F.when(F.col("id") < 0, "a").alias("none"), F.lit(1.5).alias("x"))
    out = cleaning.dedupe_rows(rows)
    sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 999
    assert max(sizes) <= 150


@pytest.mark.parametrize("rows, tasks", [(0, 1), (250_001, 2), (600_000_000, 200), (4_000_000_000, 1000)])
def test_number_of_tasks(rows, tasks):
    assert ranges.partitions_for(rows) == tasks


def is_dealt(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "Exchange rangepartitioning" in plan and "Exchange hashpartitioning(map_date" not in plan


@pytest.fixture
def panel(monkeypatch):
    monkeypatch.setattr(ranges, "TASK_ROWS", 1000)
    return sf_dir("sf0.001")


def test_audit_groups_are_dealt(spark, panel, monkeypatch):
    stored = []
    monkeypatch.setattr(profiling, "materialize", lambda df: stored.append(df) or df)
    profiling.raw_panel_audit(q.raw(spark, panel))
    assert is_dealt(stored[0])


def test_conflicting_keys_are_dealt(spark, panel):
    assert is_dealt(q.conflicting_keys(spark, panel))


def test_duplicate_report_is_dealt(spark, panel):
    assert is_dealt(q.duplicate_report(spark, panel))


def test_weekly_index_is_dealt(spark, panel):
    assert is_dealt(weekly_index(q.clean(spark, panel)))


def test_companion_keys_are_dealt_and_never_joined(spark, panel):
    found = q.companion_key_reconcile(spark, panel)
    assert is_dealt(found) and "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_repaired_panel_is_dealt_by_its_number_of_rows(spark, panel):
    tables = PanelTables(panel)
    repaired = repair_gaps(q.clean(spark, panel), tables.wide(spark), tables.areas(spark))
    assert repaired.rdd.getNumPartitions() == ranges.partitions_for(q.clean(spark, panel).count())
