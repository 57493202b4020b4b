"""Corrections applied twice, and clusterings compared by their centres."""

import datetime

from sevpanel.operators.revisions import apply_winners
from sevpanel.plans import queries as q
from sevpanel.sources.schemas import CLEAN_SCHEMA
from tests.conftest import assert_same_rows, rows_of, sf_dir


def test_corrections_without_a_week_are_added_once(spark):
    week = datetime.date(2004, 5, 4)
    panel = [(1, "AA", week, "D0", 5.0, 1.0, 2.0, 3.0), (1, "AA", None, "D0", 6.0, 1.0, 2.0, 3.0)]
    won = [(1, "AA", week, "D0", 7.0, 1.0, None, 3.0), (1, "AA", None, "D0", 8.0, None, 2.0, 3.0)]
    clean, rows = spark.createDataFrame(panel, CLEAN_SCHEMA), spark.createDataFrame(won, CLEAN_SCHEMA)
    once = apply_winners(clean, rows)
    assert_same_rows(rows_of(once), [panel[1], *won])
    assert_same_rows(rows_of(apply_winners(once, rows)), [panel[1], *won])


def test_seed_centers_cover_all_areas(spark):
    folder = sf_dir("sf0.001")
    n_areas = q.feature_matrix_all_levels(spark, folder).count()
    runs = {}
    for r in q.seed_centers(spark, folder).collect():
        runs.setdefault((r.variant, r.seed), []).append(r)
    assert len(runs) == 10
    for (variant, _), rows in runs.items():
        assert sum(r.n_areas for r in rows) == n_areas and len({r.silhouette for r in rows}) == 1
        assert all((r.c_d0 is None) == (variant == "no_d0") for r in rows)


def test_radar_without_d0(spark):
    rows = q.radar_profile_no_d0(spark, sf_dir("sf0.001")).collect()
    assert sorted({(r.i, r.feature) for r in rows}) == [(0, "d1"), (1, "d2"), (2, "d3"), (3, "d4")] and len(rows) == 12
