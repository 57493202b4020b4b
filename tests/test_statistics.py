"""Correlations and box statistics against NumPy on generated rows with odd cases."""

import math
import random

import numpy as np
import pytest

from sevpanel.operators import statistics

LEVELS = ["D0", "D1", "D2", "D3", "D4"]


def make_rows(seed):
    rng = random.Random(seed)
    rows = []
    for i in range(400):
        lvl = rng.choice(["D0", "D1", "D2", "D9"])
        a = rng.choice([None, 0.0, 0.0, 100.0, round(rng.uniform(0, 100), 2)])
        p = None if rng.random() < 0.1 else round((a or 0) * 0.8 + rng.uniform(0, 10), 2)
        rows.append((i, lvl, a, p))
    rows += [(1000 + i, "D3", 5.0, float(i)) for i in range(5)]  # constant area share
    rows.append((2000, "D4", 7.0, 3.0))  # a single pair
    return rows


def brute_r(pairs):
    pairs = [(x, y) for x, y in pairs if x is not None and y is not None]
    if len(pairs) < 2:
        return len(pairs), None
    x, y = np.array(pairs).T
    if x.std() == 0 or y.std() == 0:
        return len(pairs), None
    return len(pairs), float(np.corrcoef(x, y)[0, 1])


@pytest.mark.parametrize("seed", [1, 2])
def test_correlation_by_level(spark, seed):
    rows = make_rows(seed)
    df = spark.createDataFrame(rows, "id int, drought_lvl string, area_pct double, pop_pct double")
    got = {r["drought_lvl"]: (r["n_pairs"], r["r"]) for r in statistics.correlation_by_level(df).collect()}
    assert set(got) == set(LEVELS)
    for lvl in LEVELS:
        n, r = brute_r([(a, p) for _, lv, a, p in rows if lv == lvl])
        assert got[lvl][0] == n
        if r is None:
            assert got[lvl][1] is None
        else:
            assert math.isclose(got[lvl][1], r, rel_tol=1e-9, abs_tol=1e-12)


def test_correlation_matrix_is_symmetric(spark):
    rows = [(float(i), float(i % 7), 3.0, None if i % 5 == 0 else float(i * i)) for i in range(50)]
    df = spark.createDataFrame(rows, "area_pct double, area_total double, pop_pct double, pop_total double")
    cells = {(r["x"], r["y"]): (r["n_pairs"], r["r"]) for r in statistics.correlation_matrix(df).collect()}
    assert len(cells) == 16
    for (x, y), v in cells.items():
        assert cells[(y, x)] == v
    assert cells[("area_pct", "area_pct")][1] == 1.0
    assert cells[("pop_pct", "pop_pct")][1] is None  # constant column
    assert cells[("area_pct", "pop_total")][0] == 40
    n, r = brute_r([(row[0], row[3]) for row in rows])
    assert math.isclose(cells[("area_pct", "pop_total")][1], r, rel_tol=1e-9)


def brute_box(values):
    xs = np.sort(np.array(values))
    q1, med, q3 = (float(np.quantile(xs, p, method="linear")) for p in (0.25, 0.5, 0.75))
    iqr = q3 - q1
    lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    return dict(n=len(xs), q1=q1, median=med, q3=q3, iqr=iqr,
                lower_whisker=float(xs[xs >= lo].min()), upper_whisker=float(xs[xs <= hi].max()),
                n_outliers=int(((xs < lo) | (xs > hi)).sum()))


@pytest.mark.parametrize("seed", [3, 4])
def test_box_stats_exact(spark, seed):
    rows = make_rows(seed)
    df = spark.createDataFrame(rows, "id int, drought_lvl string, area_pct double, pop_pct double")
    got = {r["drought_lvl"]: r.asDict() for r in statistics.box_stats(df).collect()}
    levels = {lv for _, lv, a, _ in rows if a is not None}
    assert set(got) == levels
    for lvl in levels:
        want = brute_box([a for _, lv, a, _ in rows if lv == lvl and a is not None])
        for k, v in want.items():
            assert math.isclose(got[lvl][k], v, rel_tol=1e-12, abs_tol=1e-12), (lvl, k)
