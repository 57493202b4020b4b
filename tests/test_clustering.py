"""Clustering and evaluation checked against brute-force NumPy versions."""

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from sevpanel.operators import clustering, evaluation, features
from sevpanel.plans import queries as q
from tests.conftest import sf_dir


def brute_silhouette(points, labels):
    pts = np.asarray(points, dtype=float)
    labels = np.asarray(labels)
    scores = []
    for i, x in enumerate(pts):
        own = labels[i]
        same = labels == own
        if same.sum() <= 1:
            scores.append(0.0)
            continue
        d = ((pts - x) ** 2).sum(axis=1)
        a = d[same].sum() / (same.sum() - 1)
        b = min(d[labels == c].mean() for c in set(labels) if c != own)
        scores.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    return float(np.mean(scores))


def brute_ari(x, y):
    n = len(x)
    def c2(v):
        return v * (v - 1) / 2

    cont = {}
    for a, b in zip(x, y):
        cont[(a, b)] = cont.get((a, b), 0) + 1
    index = sum(c2(v) for v in cont.values())
    sa = sum(c2(sum(v for (a, _), v in cont.items() if a == i)) for i in set(x))
    sb = sum(c2(sum(v for (_, b), v in cont.items() if b == j)) for j in set(y))
    expected = sa * sb / c2(n) if n > 1 else 0.0
    maximum = (sa + sb) / 2
    return 1.0 if maximum == expected else (index - expected) / (maximum - expected)


def test_silhouette_documented_points(spark):
    pts = [(0.0, 0.5), (0.5, 0.0), (1.0, 1.0), (10.0, 11.0), (10.5, 11.5), (8.0, 6.0)]
    df = spark.createDataFrame([(i, x, y, 0 if i < 3 else 1) for i, (x, y) in enumerate(pts)],
                               "id int, z_a double, z_b double, cluster int")
    score, n, k = evaluation.silhouette_value(df, ["z_a", "z_b"])
    assert round(score, 6) == 0.907963
    assert (n, k) == (6, 2)
    # Spark's own evaluator uses the same squared Euclidean definition.
    from pyspark.ml.evaluation import ClusteringEvaluator
    vec = spark.createDataFrame([(Vectors.dense(p), float(0 if i < 3 else 1)) for i, p in enumerate(pts)],
                                ["features", "prediction"])
    assert math.isclose(ClusteringEvaluator().evaluate(vec), score, rel_tol=1e-9)


def test_silhouette_single_member_cluster_and_ties(spark):
    rows = [(0, 0.0, 0.0, 0), (1, 0.0, 0.0, 0), (2, 5.0, 5.0, 1), (3, 9.0, 1.0, 2), (4, 9.0, 2.0, 2)]
    df = spark.createDataFrame(rows, "id int, z_a double, z_b double, cluster int")
    score, _, _ = evaluation.silhouette_value(df, ["z_a", "z_b"])
    assert math.isclose(score, brute_silhouette([r[1:3] for r in rows], [r[3] for r in rows]), rel_tol=1e-9)


def test_silhouette_needs_two_clusters(spark):
    df = spark.createDataFrame([(0, 1.0, 0), (1, 2.0, 0)], "id int, z_a double, cluster int")
    with pytest.raises(ValueError):
        evaluation.silhouette_value(df, ["z_a"])


def test_adjusted_rand_index_matches_brute_force(spark):
    runs = {1: [0, 0, 1, 1, 2, 2, 2], 2: [1, 1, 0, 0, 2, 2, 2], 3: [0, 1, 0, 1, 0, 1, 0]}
    rows = [(r, i, c) for r, labels in runs.items() for i, c in enumerate(labels)]
    df = spark.createDataFrame(rows, "run int, id int, cluster int")
    got = {(r["run_a"], r["run_b"]): r["ari"] for r in
           evaluation.adjusted_rand_index(df, ["run"], "id").collect()}
    for a, b in itertools.combinations(sorted(runs), 2):
        assert math.isclose(got[(a, b)], brute_ari(runs[a], runs[b]), abs_tol=1e-12)
    assert math.isclose(got[(1, 2)], 1.0)


def test_standardize_fails_on_null_unless_filled(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, 3.0)], "id int, d0 double")
    with pytest.raises(ValueError):
        features.standardize(df, ["d0"], "id")
    out = {r["id"]: r["z_d0"] for r in features.standardize(df, ["d0"], "id", fill=2.0).collect()}
    assert math.isclose(out[2], 0.0, abs_tol=1e-12) and math.isclose(out[1], -1.0)


def test_standardize_constant_and_single_row(spark):
    df = spark.createDataFrame([(1, 4.0, 1.0), (2, 4.0, 3.0)], "id int, d0 double, d1 double")
    z = {r["id"]: (r["z_d0"], r["z_d1"]) for r in features.standardize(df, ["d0", "d1"], "id").collect()}
    assert z[1][0] == 0.0 and z[2][0] == 0.0
    one = spark.createDataFrame([(1, 4.0)], "id int, d0 double")
    assert features.standardize(one, ["d0"], "id").collect()[0]["z_d0"] == 0.0


def _check_fixed_point(rows, zcols, k):
    pts = np.array([[r[c] for c in zcols] for r in rows])
    labels = np.array([r["cluster"] for r in rows])
    assert sorted(set(labels)) == list(range(min(k, len({tuple(p) for p in pts}))))
    means = {c: pts[labels == c].mean(axis=0) for c in set(labels)}
    for p, c in zip(pts, labels):
        own = ((p - means[c]) ** 2).sum()
        assert all(own <= ((p - m) ** 2).sum() + 1e-9 for m in means.values())


@pytest.mark.parametrize("seed", [42, 7])
def test_kmeans_reaches_fixed_point_and_orders_by_severity(spark, seed):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(60):
        g = i % 4
        rows.append((i, *(rng.normal(loc=g * 3.0, scale=1.5, size=2)).tolist()))
    df = spark.createDataFrame(rows, "id long, d0 double, d1 double")
    scaled = features.fit_scaler(df, ["d0", "d1"]).transform(df, keep=["id", "d0", "d1"])
    fit = clustering.kmeans_cluster(scaled, "id", ["z_d0", "z_d1"], 4, seed,
                                    clustering.severity_score(["d0", "d1"], [1, 2]))
    got = fit.assigned.collect()
    _check_fixed_point(got, ["z_d0", "z_d1"], 4)
    sev = {}
    for r in got:
        sev.setdefault(r["cluster"], []).append(r["d0"] + 2 * r["d1"])
    means = [np.mean(sev[c]) for c in sorted(sev)]
    assert means == sorted(means)
    wcss = sum(((np.array([r["z_d0"], r["z_d1"]]) - fit.centers[r["cluster"]]) ** 2).sum() for r in got)
    assert math.isclose(wcss, fit.wcss, rel_tol=1e-9)


def test_kmeans_with_fewer_distinct_points_than_k(spark):
    rows = [(i, float(i % 2), 0.0) for i in range(6)]
    df = spark.createDataFrame(rows, "id long, z_a double, z_b double")
    fit = clustering.kmeans_cluster(df, "id", ["z_a", "z_b"], 4, 42)
    assert {r["cluster"] for r in fit.assigned.collect()} == {0, 1}


def test_kmeans_assign_query_is_fixed_point(spark):
    folder = sf_dir("sf0.001")
    z = {r["area_id"]: r for r in q.standardize_features(spark, folder).collect()}
    assigned = q.kmeans_assign(spark, folder).collect()
    rows = [dict(z[r["area_id"]].asDict(), cluster=r["cluster"]) for r in assigned]
    _check_fixed_point(rows, ["z_d0", "z_d1", "z_d2", "z_d3", "z_d4"], 4)
    score = q.silhouette(spark, folder).collect()[0]["silhouette"]
    brute = brute_silhouette([[r[c] for c in ("z_d0", "z_d1", "z_d2", "z_d3", "z_d4")] for r in rows],
                             [r["cluster"] for r in rows])
    assert math.isclose(score, brute, rel_tol=1e-9)


def test_standardized_columns_have_unit_variance(spark):
    z = q.standardize_features(spark, sf_dir("sf0.001")).toPandas()
    for c in ["z_d0", "z_d1", "z_d2", "z_d3", "z_d4"]:
        col = z[c].to_numpy()
        assert abs(col.mean()) < 1e-9
        assert math.isclose(col.std(ddof=1), 1.0, rel_tol=1e-9) or (col == 0).all()


def test_seed_assignments_and_agreement(spark):
    folder = sf_dir("sf0.001")
    runs = q.seed_assignments(spark, folder).toPandas()
    assert set(runs["variant"]) == {"all_levels", "no_d0"}
    assert (runs.groupby(["variant", "seed"])["area_id"].nunique() == 20).all()
    agree = q.assignment_agreement(spark, folder).toPandas()
    assert len(agree) == 20
    for _, row in agree.iterrows():
        a = runs[(runs.variant == row.variant) & (runs.seed == row.seed_a)].sort_values("area_id")
        b = runs[(runs.variant == row.variant) & (runs.seed == row.seed_b)].sort_values("area_id")
        assert math.isclose(row.ari, brute_ari(list(a.cluster), list(b.cluster)), abs_tol=1e-12)


def test_cluster_tables_follow_from_the_assignment(spark):
    folder = sf_dir("sf0.001")
    fm = q.feature_matrix_all_levels(spark, folder).toPandas().set_index("area_id")
    z = q.standardize_features(spark, folder).toPandas().set_index("area_id")
    assigned = q.kmeans_assign(spark, folder).toPandas().set_index("area_id")["cluster"]
    feats = ["d0", "d1", "d2", "d3", "d4"]
    prof = q.cluster_profiles(spark, folder).toPandas().set_index("cluster")
    cent = q.cluster_centers(spark, folder).toPandas().set_index("cluster")
    for c, members in assigned.groupby(assigned):
        ids = members.index
        assert prof.loc[c, "n_areas"] == len(ids)
        for f in feats:
            assert math.isclose(prof.loc[c, f"mean_{f}"], fm.loc[ids, f].mean(), rel_tol=1e-9, abs_tol=1e-12)
            assert abs(cent.loc[c, f"c_{f}"] - z.loc[ids, f"z_{f}"].mean()) <= 0.00005 + 1e-12
    # Severity order: the weighted raw profile rises with the cluster number.
    sev = [(prof.loc[c, [f"mean_{f}" for f in feats]] * [1, 2, 3, 4, 5]).sum() for c in sorted(prof.index)]
    assert sev == sorted(sev)
    radar = q.radar_profile(spark, folder).toPandas()
    assert len(radar) == 5 * len(prof)
    assert math.isclose(radar["axis_limit"].iloc[0], 1.1 * radar["value"].max(), rel_tol=1e-12)
    assert set(radar["angle"].round(9)) == {round(2 * math.pi * i / 5, 9) for i in range(5)}
    labels = q.label_clusters(spark, folder).toPandas().set_index("area_id")
    names = ["Low drought", "Moderate drought", "Moderate-high drought", "Severe drought"]
    assert all(labels.loc[a, "cluster_name"] == names[c] for a, c in assigned.items())


def test_feature_ablation_values_follow_from_its_clusters(spark):
    folder = sf_dir("sf0.001")
    abl = q.feature_ablation(spark, folder).toPandas().set_index("area_id")
    z_all = q.standardize_features(spark, folder).toPandas().set_index("area_id")
    cols_all = ["z_d0", "z_d1", "z_d2", "z_d3", "z_d4"]
    pts = z_all.loc[abl.index, cols_all].to_numpy()
    labels = abl["cluster_all"].to_numpy()
    wcss = sum(((pts[labels == c] - pts[labels == c].mean(axis=0)) ** 2).sum() for c in set(labels))
    assert math.isclose(abl["wcss_all"].iloc[0], wcss, rel_tol=1e-9)
    assert math.isclose(abl["silhouette_all"].iloc[0], brute_silhouette(pts, labels), rel_tol=1e-9)
    assert math.isclose(abl["ari"].iloc[0], brute_ari(list(labels), list(abl["cluster_no_d0"])), abs_tol=1e-12)
    assert abl["cluster_no_d0"].max() <= 2


def test_sweeps_report_their_fits(spark):
    from sevpanel.plans import modeling
    run = modeling.ModelRun(q.non_baseline(spark, sf_dir("sf0.001")))
    elbow = {(r["variant"], r["k"]): r["wcss"] for r in run.elbow(ks=(2, 5)).collect()}
    sweep = {(r["variant"], r["k"]): r["silhouette"] for r in run.silhouette_sweep(ks=(2, 5)).collect()}
    for variant in modeling.VARIANTS.values():
        for k in (2, 5):
            got = run.assignment(variant, k).toPandas()
            pts = got[variant.z_columns].to_numpy()
            labels = got["cluster"].to_numpy()
            wcss = sum(((pts[labels == c] - pts[labels == c].mean(axis=0)) ** 2).sum() for c in set(labels))
            assert math.isclose(elbow[(variant.name, k)], wcss, rel_tol=1e-9)
            assert math.isclose(sweep[(variant.name, k)], brute_silhouette(pts, labels), rel_tol=1e-9)
            _check_fixed_point(got.to_dict("records"), variant.z_columns, k)
    stab = run.seed_stability(seeds=(42, 7)).toPandas()
    assert len(stab) == 4 and set(stab["k"]) == {3, 4}


def test_state_clusters_are_a_fixed_point(spark):
    folder = sf_dir("sf0.001")
    got = q.state_clusters(spark, folder).toPandas()
    assert got["state_abb"].is_unique
    feats = ["d0", "d1", "d2", "d3", "d4"]
    x = got[feats].to_numpy()
    z = (x - x.mean(axis=0)) / np.where(x.std(axis=0, ddof=1) > 0, x.std(axis=0, ddof=1), 1)
    z[:, x.std(axis=0, ddof=1) == 0] = 0.0
    rows = [dict(zip([f"z_{f}" for f in feats], p), cluster=c) for p, c in zip(z, got["cluster"])]
    _check_fixed_point(rows, [f"z_{f}" for f in feats], 4)
    sev = got.assign(s=x @ np.arange(1, 6)).groupby("cluster")["s"].mean()
    assert list(sev) == sorted(sev)


def test_many_lloyd_steps_leave_a_short_plan(spark):
    values = [float(i) ** 1.5 for i in range(300)]
    points = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, z double")
    fitted, means = clustering.lloyd_fixed_point(points, ["z"], [[0.0], [1.0], [2.0]], 3)
    groups = [[r.z for r in fitted.where(f"__cluster = {i}").collect()] for i in range(3)]
    assert [m[0] for m in means] == pytest.approx([sum(g) / len(g) for g in groups])
    assert all(abs(v - means[i][0]) <= min(abs(v - m[0]) for m in means) + 1e-9 for i, g in enumerate(groups) for v in g)
    assert sum(map(len, groups)) == 300
    assert "CASE" not in fitted._jdf.queryExecution().optimizedPlan().toString()
