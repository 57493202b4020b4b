"""The panel's history, and corrections stored beside the panel and merged on reading."""

import pytest
from pyspark.sql import functions as F

from sevpanel.operators import history, revisions
from sevpanel.plans import jobs, queries
from sevpanel.plans import reference_sql as sql
from sevpanel.sources import corrected_panel
from sevpanel.sources.tables import PanelTables
from tests.conftest import assert_same_rows, compare_with_sql, rows_of, sf_dir


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_history_matches_sql_and_ends_with_the_merged_panel(spark, scratch_dir, sf):
    values = jobs.panel_history(spark, sf_dir(sf), scratch_dir)
    compare_with_sql(values, sql.PANEL_HISTORY, sf_dir(sf))
    assert_same_rows(rows_of(history.known_at(values)), rows_of(queries.revised_panel(spark, sf_dir(sf))))


def test_panel_as_known_on_a_day(spark):
    tables, clean = PanelTables(sf_dir("odd")), queries.clean(spark, sf_dir("odd"))
    revs, areas = tables.revisions(spark), tables.areas(spark)
    when = revs.select(F.median(F.unix_timestamp("revised_at")).cast("long").cast("timestamp")).first()[0]
    then = revisions.apply_revisions(clean, revs.where(F.col("revised_at") <= F.lit(when)), areas)
    assert_same_rows(rows_of(history.known_at(history.panel_history(clean, revs, areas), when)), rows_of(then))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_corrections_on_read_match_sql(spark, scratch_dir, sf):
    compare_with_sql(jobs.corrections_on_read(spark, sf_dir(sf), scratch_dir), sql.REVISION_MERGE, sf_dir(sf))


def test_batches_write_their_own_rows_and_may_come_in_any_order(spark, scratch_dir):
    tables, clean = PanelTables(sf_dir("odd")), queries.clean(spark, sf_dir("odd"))
    revs, areas = tables.revisions(spark), tables.areas(spark)
    expected = rows_of(revisions.apply_revisions(clean, revs, areas))
    corrected_panel.create(clean, scratch_dir)
    files = set(spark.read.parquet(f"{scratch_dir}/base").inputFiles())
    middle = F.lit(revs.agg(F.median(F.unix_timestamp("revised_at"))).first()[0])
    early = F.unix_timestamp("revised_at") < middle
    corrected_panel.add_corrections(revs.where(~early), areas, scratch_dir, "late")
    assert set(spark.read.parquet(f"{scratch_dir}/base").inputFiles()) == files
    seen = rows_of(corrected_panel.read_corrected(spark, scratch_dir))
    corrected_panel.compact(spark, scratch_dir)
    assert corrected_panel.pending(spark, scratch_dir).isEmpty()
    assert_same_rows(rows_of(corrected_panel.read_corrected(spark, scratch_dir)), seen)
    # Older corrections that arrive after newer ones were folded in, twice.
    for _ in range(2):
        corrected_panel.add_corrections(revs.where(early), areas, scratch_dir, "early")
        assert_same_rows(rows_of(corrected_panel.read_corrected(spark, scratch_dir)), expected)
    corrected_panel.compact(spark, scratch_dir)
    corrected_panel.compact(spark, scratch_dir)
    assert_same_rows(rows_of(corrected_panel.read_corrected(spark, scratch_dir)), expected)
