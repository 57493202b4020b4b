"""Physical plans keep their pushdown, pruning and shuffle counts."""

import re

from sevpanel.functions import ranges
from sevpanel.operators import cleaning, profiling, severity
from sevpanel.plans import queries as q
from tests.conftest import sf_dir


def cleaned(spark):
    return cleaning.clean_panel(q.raw(spark, sf_dir("sf0.001")))


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_level_filter_reaches_the_scan(spark):
    plan = plan_of(q.drought_rows(spark, sf_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[.*In\(drought_lvl", plan)


def test_cleaning_reads_only_the_columns_it_keeps(spark):
    plan = plan_of(severity.monthly_severity_index(cleaned(spark)))
    read = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "area_pct" in read
    assert "stat_fmt" not in read and "valid_start" not in read and "valid_end" not in read


def test_monthly_index_shuffles_twice(spark, monkeypatch):
    monkeypatch.setattr(ranges, "TASK_ROWS", 1000)
    plan = plan_of(severity.monthly_severity_index(cleaned(spark)))
    assert plan.count("Exchange rangepartitioning") == 1  # deduplication
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Exchange") == 2
    assert "partial_sum" in plan


def test_audit_reads_its_grouped_rows_three_times(spark):
    plan = plan_of(profiling.raw_panel_audit(q.raw(spark, sf_dir("sf0.001"))))
    assert plan.count("Scan ExistingRDD") == 3  # for the row counts, the keys and the rows without a valid week


def test_queries_read_the_stored_clean_panel(spark):
    df = q.monthly_severity_index(spark, sf_dir("sf0.001"))
    assert all("/sevpanel/clean_panel/" in f for f in df.inputFiles())
    plan = plan_of(df)
    assert plan.count("Exchange hashpartitioning") == 1
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "pop_total" not in read and "state_abb" not in read


def test_rankings_have_no_single_partition_window(spark):
    for func in (q.rank_entities, q.period_change, q.profile_matrix, q.state_rank):
        plan = plan_of(func(spark, sf_dir("sf0.001")))
        assert "SinglePartition" not in plan and "Window" not in plan


def test_partitioned_reads_prune_years_and_push_weeks(spark, scratch_dir):
    import datetime
    import os

    from sevpanel.plans.jobs import ingest_clean_panel
    from sevpanel.sources import partitioned
    from sevpanel.sources.schemas import CLEAN_SCHEMA

    ingest_clean_panel(spark, sf_dir("sf0.001"), scratch_dir)
    table = os.path.join(scratch_dir, "clean_panel")
    stored = partitioned.read_years(spark, table, CLEAN_SCHEMA, [2005])
    week = partitioned.within_dates(stored, "obs_date", [datetime.date(2005, 3, 1)])
    plan = plan_of(week)
    assert re.search(r"PartitionFilters: \[.*year", plan)
    assert re.search(r"PushedFilters: \[.*(In|EqualTo)\(obs_date", plan)
    assert week.count() == week.filter("obs_date = DATE'2005-03-01'").count()
