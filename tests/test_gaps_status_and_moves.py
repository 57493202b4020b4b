"""Panel repair, weekly status of the states, and clusters scored with the saved model."""

import pytest

from sevpanel.operators import clustering, companions
from sevpanel.plans import jobs, modeling
from sevpanel.plans import reference_sql as sql
from sevpanel.sources.sinks import read_result
from sevpanel.sources.tables import PanelTables
from tests.conftest import assert_same_rows, compare_with_sql, rows_of, sf_dir


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, text", [(jobs.repair_panel_gaps, sql.REPAIR_PANEL_GAPS),
                                       (jobs.weekly_drought_status, sql.WEEKLY_DROUGHT_STATUS)])
def test_written_table_matches_sql(spark, scratch_dir, job, text, sf):
    compare_with_sql(job(spark, sf_dir(sf), scratch_dir), text, sf_dir(sf))


def test_repairing_again_changes_nothing(spark, scratch_dir):
    tables = PanelTables(sf_dir("odd"))
    once = jobs.repair_panel_gaps(spark, sf_dir("odd"), scratch_dir)
    again = companions.repair_gaps(once, tables.wide(spark), tables.areas(spark))
    assert_same_rows(rows_of(again), rows_of(once))


@pytest.mark.parametrize("name", sorted(modeling.VARIANTS))
def test_saved_model_gives_the_published_clusters(spark, scratch_dir, name):
    published = jobs.cluster_profiles_variant(spark, sf_dir("sf0.01"), scratch_dir, name)
    model = read_result(spark, f"{scratch_dir}/{name}/model")
    scored = clustering.score(published.withColumnRenamed("cluster", "published"), model)
    assert scored.where("cluster IS DISTINCT FROM published").count() == 0


def test_yearly_moves(spark, scratch_dir):
    rows = jobs.yearly_cluster_moves(spark, sf_dir("sf0.001"), scratch_dir).collect()
    home = {r.area_id: r.cluster for r in read_result(spark, f"{scratch_dir}/all_levels/assignments").collect()}
    cells = read_result(spark, f"{scratch_dir}/all_levels/model").collect()
    assert rows and len({(r.area_id, r.year) for r in rows}) == len(rows)
    for r in rows:
        assert r.home_cluster == home[r.area_id]
        if None in (r.d0, r.d1, r.d2, r.d3, r.d4):
            assert (r.cluster, r.cluster_name, r.moved) == (None, None, None)
            continue
        far = {}
        for c in cells:
            z = (r[c.feature] - c["mean"]) / c["std"] if c["std"] else 0.0
            far[c.cluster] = far.get(c.cluster, 0.0) + (z - c.center) ** 2
        assert far[r.cluster] <= min(far.values()) + 1e-12
        assert r.moved == (r.cluster != r.home_cluster)
