"""Breaks, neighbours, consensus groups, forecasts, sketches and samples against brute-force versions."""

import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from sevpanel.operators import cleaning, outlook, spatial, statistics, trends
from sevpanel.operators.consensus import consensus_clusters
from sevpanel.plans import jobs, queries
from sevpanel.spec import DEFAULT_SPEC
from sevpanel.streaming.index_changes import current_index, stream_index_changes
from tests.conftest import assert_same_rows, rows_of, sf_dir


def periods_by_trial(x):
    """The best division of a short series, found by trying all."""
    n = len(x)
    penalty = math.log(n) * sum((a - b) ** 2 for a, b in zip(x, x[1:])) / (n - 1) if n > 1 else 0.0
    tried = []
    for cuts in range(n):
        for begins in combinations(range(1, n), cuts):
            parts = [x[a:b] for a, b in zip((0, *begins), (*begins, n))]
            tried.append((sum(sum((v - sum(p) / len(p)) ** 2 for v in p) for p in parts) + cuts * penalty, cuts, [0, *begins]))
    least = min(cost for cost, *_ in tried)
    return min((cuts, begins) for cost, cuts, begins in tried if cost <= least + 1e-9)[1]


def test_best_periods():
    rng = random.Random(1)
    series = [[3.0], [1.0] * 8, [1, 1, 1, 9, 9, 9], [0, 5, 0, 5], [1, 1, 7, 7, 1, 1, 1, 20, 20]]
    series += [[rng.choice([0, 0, 10]) + rng.random() * rng.choice([0, 1, 5]) for _ in range(rng.randrange(1, 11))] for _ in range(60)]
    for x in series:
        assert trends.best_periods(x) == periods_by_trial(x), x
    assert trends.best_periods([]) == []


def test_break_years_find_planted_shifts(spark):
    rows = [(state, f"{year}-03-0{day}", "D1", share + day) for state, shares in {
        "AA": [10.0] * 6, "BB": [10.0] * 5 + [60.0] * 5 + [20.0] * 4, None: [5.0]}.items()
        for year, share in enumerate(shares, 2001) for day in (1, 2, 3)]
    panel = spark.createDataFrame(rows, "state_abb string, obs_date string, drought_lvl string, area_pct double").withColumn("obs_date", F.to_date("obs_date"))
    found = sorted((tuple(r) for r in trends.break_years(panel).collect()), key=str)
    assert found == sorted([("AA", 1, 2001, 2006, 6, 12.0, None), (None, 1, 2001, 2001, 1, 7.0, None), ("BB", 1, 2001, 2005, 5, 12.0, None),
                            ("BB", 2, 2006, 2010, 5, 62.0, 50.0), ("BB", 3, 2011, 2014, 4, 22.0, -40.0)], key=str)
    assert trends.break_years(panel.where("area_pct < 0")).count() == 0


@pytest.mark.parametrize("n, k", [(120, 8), (5, 8), (1, 3)])
def test_nearest_neighbours(spark, n, k):
    """Crowded places, equal centroids, the poles and both sides of the date line."""
    rng = random.Random(n)
    places = [(40 + rng.random() / 50, -100 + rng.random() / 50) if i % 2 else (rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(n)]
    places[: n // 10] = [(90.0, 10.0), (90.0, -50.0), (0.0, 179.99), (0.0, -179.99), *[(12.5, 50.0)] * 20][: n // 10]
    areas = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "area_id long, centroid_lat double, centroid_lon double")
    found = {}
    for r in sorted(spatial.nearest_neighbours(areas, k).collect(), key=lambda r: (r.distance, r.neighbour)):
        found.setdefault(r.area_id, []).append(r)

    def far(a, b):
        (p, q), (r, s) = (tuple(map(math.radians, x)) for x in (a, b))
        return 2 * math.asin(math.sqrt(min(1.0, math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2)))

    for i, place in enumerate(places):
        near = sorted(far(place, other) for j, other in enumerate(places) if i != j)[:k]
        assert [r.distance for r in found.get(i, [])] == pytest.approx(near, abs=1e-9)
        assert i not in {r.neighbour for r in found.get(i, [])} and len({r.neighbour for r in found.get(i, [])}) == len(near)


def test_consensus_brings_back_planted_groups(spark):
    """Each run misplaces other areas; all but one of the runs agree on every area."""
    true = [i % 3 for i in range(30)]
    rows = []
    for i, group in enumerate(true):
        runs = [(group + run) % 3 for run in range(5)]
        if i >= 6:
            runs[i % 5] = (runs[i % 5] + 1) % 3
        rows.append((i, *runs, float(-group)))
    names = ["a", "b", "c", "d", "e"]
    runs = spark.createDataFrame(rows, "area_id long, a int, b int, c int, d int, e int, severity double")
    found = {r.area_id: r for r in consensus_clusters(runs, "area_id", names, "severity", 3).collect()}
    for i, row in enumerate(rows):
        others = [r for j, r in enumerate(rows) if j != i and true[j] == true[i]]
        support = sum(sum(x == y for x, y in zip(row[1:6], r[1:6])) / 5 for r in others) / len(others)
        assert (found[i].consensus_group, found[i].n_areas) == (2 - true[i], 10) and found[i].support == pytest.approx(support)


def test_forecasts_beat_no_change_and_use_no_later_weeks(spark, scratch_dir):
    full = jobs.drought_outlook(spark, sf_dir("sf0.1"), scratch_dir)
    skill = spark.read.parquet(f"{scratch_dir}/skill").first()
    assert skill.n > 1000 and skill.rmse_forecast < skill.rmse_no_change
    assert full.where("forecast IS NULL").isEmpty()
    cut = queries.clean(spark, sf_dir("sf0.1")).where("obs_date < '2020-01-01'")
    earlier = outlook.drought_outlook(cut).select("area_id", "obs_date", "forecast")
    assert_same_rows(rows_of(earlier), rows_of(full.where("obs_date < '2020-01-01'").select("area_id", "obs_date", "forecast")))
    assert outlook.drought_outlook(cut.where("area_id < 0")).count() == 0


def test_merged_sketches_keep_the_rank_error(spark, scratch_dir):
    """Quartiles of a year from monthly sketches lie within 1.5 per cent of the exact ranks."""
    rows = queries.drought_rows(spark, sf_dir("sf0.1")).where("obs_date IS NOT NULL AND area_pct IS NOT NULL")
    found = statistics.period_quartiles(statistics.monthly_sketches(rows), ["drought_lvl"]).collect()
    for r in found:
        own = rows.where(F.col("drought_lvl") == r.drought_lvl)
        for share, value in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            below, upto, n = own.agg(F.avg((F.col("area_pct") < value).cast("int")), F.avg((F.col("area_pct") <= value).cast("int")), F.count("*")).first()
            assert n == r.n and below - 0.015 <= share <= upto + 0.015


def test_exact_sample_sizes_and_weights(spark):
    rows = spark.range(20_000).selectExpr("id AS area_id", "IF(id % 10 = 0, 'D0', 'D1') AS drought_lvl", "IF(id % 4 = 1, 3.0, 1.0) AS w")
    rows = rows.unionByName(spark.sql("SELECT -1L AS area_id, 'D2' AS drought_lvl, 1.0 AS w UNION ALL SELECT -2L, 'D2', 0.0 UNION ALL SELECT -3L, 'None', 1.0"))
    one = cleaning.sample_exactly(rows, 600, F.col("w").cast("double"))
    found = one.collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, cleaning.sample_exactly(rows.repartition(7), 600, F.col("w").cast("double")).collect()))
    of = {lv: [r for r in found if r.drought_lvl == lv] for lv in ("D0", "D1", "D2", "None")}
    assert [len(x) for x in of.values()] == [600, 600, 1, 0]
    # 5,000 of the 18,000 rows at D1 weigh three times as much: about 15/28 of the draws.
    assert abs(sum(r.w == 3 for r in of["D1"]) / 600 - 15 / 28) < 0.07


def test_index_stream_writes_changed_months_only(spark, scratch_dir):
    raw = spark.read.parquet(f"{sf_dir('odd')}/drought_long.parquet")
    late = (F.col("map_date") > 20200000) | (F.col("area_id") % 7 == 0)
    raw.where(~late).coalesce(1).write.parquet(f"{scratch_dir}/raw")
    args = (f"{scratch_dir}/raw", f"{scratch_dir}/changes", f"{scratch_dir}/progress")
    stream_index_changes(spark, *args)
    raw.where(late).unionByName(raw.where(~late).limit(500)).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/raw")
    index = stream_index_changes(spark, *args)
    assert_same_rows(rows_of(index), rows_of(queries.monthly_severity_index(spark, sf_dir("odd"))))
    changed = spark.read.parquet(f"{scratch_dir}/changes").groupBy("batch").count().orderBy("batch").collect()
    touched = queries.monthly_severity_index(spark, sf_dir("odd")).where("area_id % 7 = 0 OR year >= 2020").count()
    assert len(changed) == 2 and changed[1]["count"] <= touched + 1  # and the rows without a date
    assert current_index(spark, f"{scratch_dir}/none").count() == 0


def test_index_stream_keeps_one_state_entry_a_month(spark, scratch_dir):
    """Rows that differ only in which measure is missing both count, repeats do not."""
    schema = ("area_id long, state_abb string, map_date int, drought_lvl string, "
              "area_pct double, area_total double, pop_pct double, pop_total double")
    rows = [(1, "TX", day, "D1", 10.0, total, pop, None) for day in (20200107, 20200114) for total, pop in ((5.0, None), (None, 5.0))]
    args = (f"{scratch_dir}/raw", f"{scratch_dir}/changes", f"{scratch_dir}/progress")
    for part in (rows + rows[:1], rows[2:] + [(2, "TX", 20200107, "D1", None, 1.0, 1.0, 1.0)]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(args[0])
        index = stream_index_changes(spark, *args)
    once = 10.0 * DEFAULT_SPEC.weight_of["D1"] / 100
    found = {r.area_id: r.severity_index for r in index.collect()}
    assert found == {1: pytest.approx(4 * once), 2: None}
    operators = [r[0] for r in spark.read.format("state-metadata").load(args[2]).select("operatorId").distinct().collect()]
    assert sum(spark.read.format("statestore").option("operatorId", i).load(args[2]).count() for i in operators) == 2
