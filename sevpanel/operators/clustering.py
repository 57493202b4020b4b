"""K-means clustering of entities by their level profile.

Spark ML's ``KMeans`` (k-means|| initialisation, Spark's default iteration
limit and tolerance) does the fit. Its last assignment need not be a fixed
point when it stops on the iteration limit or the tolerance, so Lloyd steps
follow:
reassign every point to its nearest cluster mean (keeping its cluster on a
tie) until no point moves, one pass over the points per step. The result satisfies
the k-means fixed-point condition exactly. Clusters are then renumbered by
ascending severity so that their ids and names do not depend on the ids the
fit used internally.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sevpanel.operators.features import Scaler
from sevpanel.session import materialize
from sevpanel.spec import CLUSTER_NAMES

_C = "__cluster"
_MOVED = "__moved"


def _sq_dist(cols: Sequence[str], center: Sequence[float]) -> Column:
    terms = [(F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(cols, center)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def nearest(cols: Sequence[str], centers: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre by squared Euclidean distance."""
    dists = [_sq_dist(cols, c) for c in centers]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    idx = None
    for i, d in enumerate(dists):
        idx = F.when(d == best, F.lit(i)) if idx is None else idx.when(d == best, F.lit(i))
    return idx


@dataclass
class Clustering:
    """A fitted clustering: assignment, centres and fit quality."""

    assigned: DataFrame  # key, feature columns, cluster (severity-ordered)
    centers: list[list[float]]  # standardised means, by severity-ordered cluster id
    wcss: float
    sizes: list[int] = field(default_factory=list)


def _placed(points: DataFrame, cols: Sequence[str], centers: Sequence[Sequence[float]],
            steps: Sequence[tuple[Sequence[int], Sequence[Sequence[float]]]]) -> DataFrame:
    """Every point with the cluster it reaches from ``centers`` by Lloyd ``steps``, and whether the last one moved it.

    A step is the clusters that still have points, in ascending order, and the
    centres that the points then choose from.
    """
    def distances(x: np.ndarray, to: Sequence[Sequence[float]]) -> np.ndarray:
        return sum((x[:, i, None] - np.array(to)[None, :, i]) ** 2 for i in range(x.shape[1]))

    @F.pandas_udf(f"{_C} int, {_MOVED} boolean")
    def place(values: pd.DataFrame) -> pd.DataFrame:
        x = values.to_numpy(dtype=float)
        own, moved = distances(x, centers).argmin(axis=1), np.zeros(len(x), dtype=bool)
        for present, means in steps:
            own = np.searchsorted(present, own)
            far = distances(x, means)
            stays = far[np.arange(len(x)), own] <= far.min(axis=1)
            own, moved = np.where(stays, own, far.argmin(axis=1)), ~stays
        return pd.DataFrame({_C: own.astype("int32"), _MOVED: moved})

    return points.withColumn("__at", place(F.struct(*cols))).select(*points.columns, "__at.*")


def _group_stats(df: DataFrame, by: str, cols: Sequence[str], extra=()) -> list:
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("__n"),
                              *[F.avg(c).alias(f"__m{i}") for i, c in enumerate(cols)],
                              *extra).collect()


def lloyd_fixed_point(points: DataFrame, cols: Sequence[str], centers: Sequence[Sequence[float]],
                      k: int) -> tuple[DataFrame, list[list[float]]]:
    """Refine an assignment until every point is nearest its own cluster's mean.

    Each step is one job: points move to their nearest current mean (staying
    on a tie), and one grouped aggregate returns both the new clusters' means
    and how many points moved. A task finds its points' clusters from the few
    means of the steps so far, so steps neither store anything nor make the
    plan longer. Returns the points with a ``__cluster`` column (0-based, dense) and the
    cluster means. Every step lowers the total squared distance and there are
    finitely many assignments, so the loop ends. An emptied cluster is re-seeded with the point farthest
    from its mean while there are more distinct points than clusters.
    """
    steps: list[tuple[list[int], list[list[float]]]] = []
    distinct_points = None
    while True:
        placed = _placed(points, cols, centers, steps)
        rows = _group_stats(placed, _C, cols, [F.count_if(_MOVED).alias("__moves")])
        if steps and sum(r["__moves"] for r in rows) == 0 and len(steps[-1][1]) == len(steps[-1][0]):
            return materialize(placed.drop(_MOVED)), steps[-1][1]
        stats = {r[_C]: [r[f"__m{i}"] for i in range(len(cols))] for r in rows}
        ids = sorted(stats)
        means = [stats[i] for i in ids]
        if len(means) < k:
            if distinct_points is None:
                distinct_points = points.select(*cols).distinct().count()
            if distinct_points > len(means):
                own = F.element_at(F.array(*[_sq_dist(cols, m) for m in means]), F.array_position(F.lit(ids), F.col(_C)).cast("int"))
                far = placed.withColumn("__d", own).orderBy(F.col("__d").desc()).limit(1).collect()[0]
                means = means + [[far[c] for c in cols]]
        steps.append((ids, means))


def prepare_points(points: DataFrame, key: str) -> DataFrame:
    """Hash-partition by key, sort within partitions and fix the result in place.

    Adaptive execution joins small partitions, so a table of a few thousand
    entities is one task and a large one many.
    """
    return materialize(points.repartition(key).sortWithinPartitions(key))


def kmeans_cluster(
    scaled: DataFrame,
    key: str,
    z_cols: Sequence[str],
    k: int,
    seed: int = 42,
    severity: Column | None = None,
    max_iter: int = 20,
    prepared: bool = False,
) -> Clustering:
    """Fit k-means on standardised columns and number clusters by severity.

    ``scaled`` holds the key, the standardised columns and any raw columns
    ``severity`` needs. Clusters are numbered 0.. by ascending mean of
    ``severity`` over their members, ties by the smallest member key.
    Unless ``prepared``, the input is hash-partitioned by key, sorted and
    fixed in place, so that a seed gives the same initial centres whatever
    order the rows arrived in.
    """
    base = scaled if prepared else prepare_points(scaled, key)
    vec = VectorAssembler(inputCols=list(z_cols), outputCol="__features").transform(base)
    model = KMeans(k=k, seed=seed, featuresCol="__features", predictionCol="__pred",
                   maxIter=max_iter).fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    fitted, means = lloyd_fixed_point(base, z_cols, centers, k)
    sev = severity if severity is not None else F.lit(0.0)
    own = F.element_at(F.array(*[_sq_dist(z_cols, m) for m in means]), F.col(_C) + 1)
    order = fitted.groupBy(_C).agg(F.avg(sev).alias("__sev"), F.min(key).alias("__first"),
                                   F.count(F.lit(1)).alias("__n"), F.sum(own).alias("__wcss")).collect()
    ranked = sorted(order, key=lambda r: (r["__sev"] if r["__sev"] is not None else math.inf,
                                          r["__first"]))
    relabel = None
    for new, r in enumerate(ranked):
        cond = F.col(_C) == r[_C]
        relabel = F.when(cond, F.lit(new)) if relabel is None else relabel.when(cond, F.lit(new))
    assigned = fitted.withColumn("cluster", relabel.cast("int")).drop(_C)
    ordered_means = [means[r[_C]] for r in ranked]
    wcss = sum(r["__wcss"] or 0.0 for r in ranked)
    return Clustering(assigned, ordered_means, float(wcss), [r["__n"] for r in ranked])


def model_table(spark: SparkSession, scaler: Scaler, centers: Sequence[Sequence[float]]) -> DataFrame:
    """A clustering as a table for :func:`score`: one row per cluster and feature.

    It holds what standardises the feature and the cluster's standardised
    centre, under the published cluster numbers.
    """
    rows = [(cluster, i, name, mean, std, center[i]) for cluster, center in enumerate(centers)
            for i, (name, mean, std) in enumerate(zip(scaler.columns, scaler.means, scaler.stds))]
    return spark.createDataFrame(rows, "cluster int, position int, feature string, mean double, std double, center double")


def score(points: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``cluster``, the one whose centre is nearest to a row's raw features.

    ``model`` comes from :func:`model_table`; its few rows (clusters times
    features) become literals. Ties go to the lower number, and rows with a
    NULL feature get NULL.
    """
    rows = model.orderBy("cluster", "position").collect()
    features = [r for r in rows if r["cluster"] == 0]
    names = [r["feature"] for r in features]
    scaler = Scaler(tuple(names), tuple(r["mean"] for r in features), tuple(r["std"] for r in features))
    centers = [[r["center"] for r in rows[i:i + len(names)]] for i in range(0, len(rows), len(names))]
    scaled = [f"__z_{name}" for name in names]
    complete = reduce(and_, [F.col(name).isNotNull() for name in names])
    return (scaler.transform(points, keep=points.columns, prefix="__z_")
            .withColumn("cluster", F.when(complete, nearest(scaled, centers)).cast("int")).drop(*scaled))


def severity_score(cols: Sequence[str], weights: Sequence[float]) -> Column:
    """Weighted sum of raw level shares, the key that orders clusters."""
    out = None
    for c, w in zip(cols, weights):
        term = F.col(c) * F.lit(float(w))
        out = term if out is None else out + term
    return out


def cluster_profiles(assigned: DataFrame, feature_cols: Sequence[str],
                     all_cols: Sequence[str] | None = None) -> DataFrame:
    """Per cluster: member count and the mean of each raw feature.

    ``all_cols`` lists the output feature names; those not clustered on are
    NULL (``mean_d0`` for the variant without D0).
    """
    names = list(all_cols or feature_cols)
    aggs = [F.count(F.lit(1)).alias("n_areas")]
    for c in names:
        val = F.avg(c) if c in feature_cols else F.lit(None).cast("double")
        aggs.append(val.alias(f"mean_{c}"))
    return assigned.groupBy("cluster").agg(*aggs)


def cluster_centers(assigned: DataFrame, z_cols: Sequence[str], names: Sequence[str],
                    digits: int = 4) -> DataFrame:
    """Per cluster: the mean of its members' standardised values, rounded.

    ``round`` rounds halves away from zero. Features not clustered on are NULL.
    """
    cells = []
    for n in names:
        z = f"z_{n}"
        cells.append((F.round(F.avg(z), digits) + F.lit(0.0) if z in z_cols
                      else F.lit(None).cast("double")).alias(f"c_{n}"))
    return assigned.groupBy("cluster").agg(*cells)


def label_clusters(assigned: DataFrame, areas: DataFrame, key: str, state: str, k: int) -> DataFrame:
    """Entity, its state from the register, its cluster and the cluster's name."""
    register = areas.select(key, state)
    return (assigned.select(key, "cluster").join(register, key, "left")
            .select(key, state, F.col("cluster").cast("int"), cluster_name(k).alias("cluster_name")))


def cluster_name(k: int) -> Column:
    """The name of each severity-ordered cluster id, for ``k`` clusters."""
    names = CLUSTER_NAMES.get(k) or tuple(f"Cluster {i}" for i in range(k))
    name = None
    for i, label in enumerate(names):
        cond = F.col("cluster") == i
        name = F.when(cond, F.lit(label)) if name is None else name.when(cond, F.lit(label))
    return name


def radar_profile(profiles: DataFrame, features: Sequence[str]) -> DataFrame:
    """Cluster profiles in long form with polar angles and one shared axis limit.

    The input has one row per cluster; the largest value over its k times n
    cells is one number, read on the driver and attached as a literal.
    """
    n = len(features)
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(i).alias("i"),
                               F.col(f"mean_{f}").alias("value")) for i, f in enumerate(features)])
    long = profiles.select(F.col("cluster").cast("int").alias("cluster"), F.inline(cells))
    long = long.withColumn("angle", F.lit(2 * math.pi) * F.col("i") / F.lit(n))
    top = long.agg(F.max("value")).collect()[0][0]
    limit = F.lit(None).cast("double") if top is None else F.lit(1.1 * top)
    return long.withColumn("axis_limit", limit).select("cluster", "feature", "i", "value", "angle",
                                                       "axis_limit")
