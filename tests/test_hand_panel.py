"""Operators on a seven-week panel small enough to check by hand, plus odd rows."""

import datetime
import math

import pytest

from sevpanel.operators import cleaning, features, profiling, severity, statistics, summaries
from sevpanel.sources import RAW_SCHEMA

LEVELS = ["None", "D0", "D1", "D2", "D3", "D4"]
# (entity, week key, area shares None..D4, population shares None..D4)
WEEKS = [
    (1, 20111220, [50, 30, 20, 0, 0, 0], [60, 30, 10, 0, 0, 0]),
    (1, 20111227, [40, 20, 20, 20, 0, 0], [50, 20, 20, 10, 0, 0]),
    (1, 20120103, [0, 0, 0, 0, 0, 100], [0, 0, 0, 0, 0, 101.8]),
    (2, 20111220, [0, 10, 20, 30, 20, 20], [0, 20, 20, 20, 20, 20]),
    (2, 20111227, [0, 20, 20, 20, 20, 20], [10, 10, 20, 20, 30, 10]),
    (2, 20120103, [80, 20, 0, 0, 0, 0], [90, 10, 0, 0, 0, 0]),
    (3, 20111227, [100, 0, 0, 0, 0, 0], [100, 0, 0, 0, 0, 0]),
]


def raw_rows():
    rows = []
    for entity, key, area, pop in WEEKS:
        start = datetime.date(key // 10000, key // 100 % 100, key % 100)
        for lvl, a, p in zip(LEVELS, area, pop):
            rows.append((entity, "S" + str(entity), key, lvl, float(a), float(a) * 10, float(p),
                         float(p) * 100, 2, start, start + datetime.timedelta(days=6)))
    rows.append(rows[1])  # a repeated row: (1, 2011-12-20, D0)
    return rows


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(raw_rows(), RAW_SCHEMA)


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_panel(raw)


def by(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def close(a, b, tol=1e-4):
    return a is not None and math.isclose(a, b, abs_tol=tol)


def test_keys_and_duplicates(raw, clean):
    assert profiling.count_keys(raw).collect()[0]["n_area_weeks"] == 7
    rep = profiling.duplicate_report(cleaning.cap_upper(cleaning.parse_dates(
        cleaning.drop_columns(raw)), "pop_pct")).collect()[0]
    assert (rep["rows_before"], rep["rows_after"], rep["removed"]) == (43, 42, 1)
    assert clean.count() == 42


def test_describe_raw_pop_pct(raw):
    d = {r["measure"]: r for r in profiling.describe_measures(cleaning.parse_dates(raw)).collect()}
    p = d["pop_pct"]
    assert p["n"] == 43 and close(p["mean"], 17.0186) and close(p["stddev"], 26.2810)
    assert p["min"] == 0 and p["max"] == 101.8


def test_means_and_ranks(clean):
    rows = cleaning.drop_baseline(clean)
    weekly = by(summaries.mean_by_date(rows), "obs_date", "mean_area_pct")
    assert [round(weekly[d], 4) for d in sorted(weekly)] == [15.0, 10.6667, 12.0]
    ranked = summaries.rank_entities(rows).orderBy("position").collect()
    assert [(r["area_id"], round(r["mean_area_pct"], 4), r["position"]) for r in ranked] == [
        (2, 14.6667, 1), (1, 14.0, 2), (3, 0.0, 3)]
    cmp = {r["drought_lvl"]: r for r in summaries.compare_measures(rows).collect()}
    assert close(cmp["D4"]["mean_area_pct"], 20.0) and close(cmp["D4"]["mean_pop_pct"], 18.5714)


def test_period_change(clean):
    out = {r["area_id"]: r for r in summaries.period_change(cleaning.drop_baseline(clean)).collect()}
    assert set(out) == {1, 2}
    assert close(out[1]["mean_early"], 11) and close(out[1]["mean_late"], 20) and out[1]["increased"]
    assert close(out[2]["change"], -16) and out[2]["position"] == 2 and not out[2]["increased"]


def test_severity_index(clean):
    m = {(r["area_id"], r["year_month"]): r["severity_index"]
         for r in severity.monthly_severity_index(clean).collect()}
    assert close(m[(1, "2011-12")], 1.9) and close(m[(2, "2011-12")], 6.2) and close(m[(3, "2011-12")], 0.0)
    assert close(m[(1, "2012-01")], 5.0) and close(m[(2, "2012-01")], 0.2)
    n = {(r["area_id"], r["year_month"]): r["severity_index"]
         for r in severity.monthly_severity_index(clean, normalize=True).collect()}
    assert close(n[(1, "2011-12")], 0.95) and close(n[(2, "2011-12")], 3.1)
    annual = {(r["area_id"], r["year"]): r["severity_index"]
              for r in severity.annual_severity_index(clean).collect()}
    for (a, ym), v in m.items():
        year = int(ym[:4])
        total = sum(x for (b, y2), x in m.items() if b == a and int(y2[:4]) == year)
        assert math.isclose(total, annual[(a, year)], abs_tol=1e-9)


def test_correlation_and_box(clean):
    rows = cleaning.filter_levels(clean)
    r = by(statistics.correlation_by_level(rows), "drought_lvl", "r")
    assert [round(r[lv], 4) for lv in LEVELS[1:]] == [0.8115, 0.9354, 0.9501, 0.9731, 0.9947]
    box = {x["drought_lvl"]: x for x in statistics.box_stats(rows).collect()}["D4"]
    assert (box["q1"], box["median"], box["q3"]) == (0.0, 0.0, 20.0)
    assert (box["lower_whisker"], box["upper_whisker"], box["n_outliers"]) == (0.0, 20.0, 1)


def test_feature_matrix(clean):
    fm = {r["area_id"]: r for r in features.feature_matrix(cleaning.drop_baseline(clean)).collect()}
    assert [round(fm[1][c], 4) for c in ("d0", "d1", "d2", "d3", "d4")] == [
        16.6667, 13.3333, 6.6667, 0.0, 33.3333]


def test_odd_rows(spark):
    base = raw_rows()[0]
    rows = [
        base[:6] + (100.5,) + base[7:],
        base[:6] + (101.8,) + base[7:],  # differs only above the cap: one clean row
        base[:2] + (20111332,) + base[3:],  # month 13
        base[:3] + ("D9",) + base[4:],
        base[:6] + (None,) + base[7:],
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    clean = cleaning.clean_panel(df)
    assert clean.filter("pop_pct = 100").count() == 1
    assert clean.filter("pop_pct IS NULL").count() == 1
    assert clean.filter("obs_date IS NULL").count() == 1
    assert cleaning.drop_baseline(clean).filter("drought_lvl = 'D9'").count() == 1
    assert cleaning.filter_levels(clean).filter("drought_lvl = 'D9'").count() == 0
    weights = by(cleaning.with_level_weight(clean), "drought_lvl", "weight")
    assert weights["D9"] is None
    with pytest.raises(Exception):
        cleaning.parse_dates(df, strict=True)
    ok = df.filter("map_date <> 20111332")
    assert cleaning.parse_dates(ok, strict=True).count() == 4


def test_ties_constant_measures_and_missing_levels(spark):
    rows = []
    for entity in (7, 5):
        for lvl in LEVELS[:5]:  # no D4 rows at all
            start = datetime.date(2011, 12, 20)
            rows.append((entity, "S", 20111220, lvl, 20.0, 1.0, 3.0, 1.0, 2, start, start))
    clean = cleaning.clean_panel(spark.createDataFrame(rows, RAW_SCHEMA))
    ranked = summaries.rank_entities(cleaning.drop_baseline(clean)).orderBy("position").collect()
    assert [r["area_id"] for r in ranked] == [5, 7]
    corr = statistics.correlation_matrix(clean).collect()
    assert all(r["r"] is None for r in corr)
    fm = features.feature_matrix(cleaning.drop_baseline(clean))
    assert fm.filter("d4 IS NULL").count() == 2
    with pytest.raises(ValueError):
        features.standardize(fm, ["d0", "d4"], "area_id")
    z = features.standardize(fm, ["d0", "d4"], "area_id", fill=0.0).collect()
    assert all(r["z_d0"] == 0.0 and r["z_d4"] == 0.0 for r in z)


def test_cleaning_twice_changes_nothing(clean):
    again = cleaning.dedupe_rows(cleaning.cap_upper(clean, "pop_pct"))
    assert again.exceptAll(clean).count() == 0 and clean.exceptAll(again).count() == 0


def test_assemble_and_distinct_values(spark, clean):
    fm = features.feature_matrix(cleaning.drop_baseline(clean))
    packed = features.assemble_features(fm, ["d0", "d1"], as_array=True).orderBy("area_id").collect()
    assert [round(x, 4) for x in packed[0]["features"]] == [16.6667, 13.3333]
    with_null = spark.createDataFrame([(1, None)], "id int, d0 double")
    with pytest.raises(Exception):
        features.assemble_features(with_null, ["d0"]).collect()
    states = profiling.distinct_values(clean, "state_abb").orderBy("position").collect()
    assert [(r["state_abb"], r["n_rows"]) for r in states] == [("S1", 18), ("S2", 18), ("S3", 6)]
