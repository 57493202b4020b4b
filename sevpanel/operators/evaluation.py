"""Model evaluation: silhouette, agreement between runs, sweeps over k and seeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sum(cols: Sequence[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out + c
    return out


def choose2(x: Column) -> Column:
    """Number of unordered pairs among ``x`` items."""
    return x * (x - 1) / 2.0


def silhouette_value(assigned: DataFrame, z_cols: Sequence[str], cluster: str = "cluster") -> tuple[float, int, int]:
    """Mean silhouette with squared Euclidean distance: (score, points, clusters).

    For a point x and cluster C with n members, sum S of members and sum Q
    of their squared norms, the summed squared distance from x to C is
    n|x|^2 - 2 x.S + Q. So one aggregate per cluster (k rows, collected)
    and one pass over the points give the exact score without comparing
    points pairwise. Within its own cluster the sum is divided by n - 1;
    a single-member cluster scores 0.
    """
    stats = assigned.groupBy(cluster).agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.sum(c).alias(f"__s{i}") for i, c in enumerate(z_cols)],
        F.sum(_sum([F.col(c) * F.col(c) for c in z_cols])).alias("__q"),
    ).collect()
    if len(stats) < 2:
        raise ValueError("the silhouette needs at least two clusters")
    norm = _sum([F.col(c) * F.col(c) for c in z_cols])
    own = F.col(cluster)
    per_cluster = []
    for r in stats:
        dot = _sum([F.col(c) * F.lit(float(r[f"__s{i}"])) for i, c in enumerate(z_cols)])
        total = F.lit(float(r["__n"])) * norm - F.lit(2.0) * dot + F.lit(float(r["__q"]))
        total = F.greatest(total, F.lit(0.0))
        per_cluster.append((r[cluster], r["__n"], total))
    a = None
    size = None
    for cid, n, total in per_cluster:
        mine = total / F.lit(float(max(n - 1, 1)))
        a = F.when(own == cid, mine) if a is None else a.when(own == cid, mine)
        size = F.when(own == cid, F.lit(n)) if size is None else size.when(own == cid, F.lit(n))
    others = [F.when(own != cid, total / F.lit(float(n))) for cid, n, total in per_cluster]
    b = F.least(*others)
    s = (F.when(size <= 1, F.lit(0.0))
         .when((a == 0) & (b == 0), F.lit(0.0))
         .otherwise(F.try_divide(b - a, F.greatest(a, b))))
    row = assigned.agg(F.avg(s).alias("s"), F.count(F.lit(1)).alias("n")).collect()[0]
    return float(row["s"]), int(row["n"]), len(stats)


def silhouette(assigned: DataFrame, z_cols: Sequence[str], cluster: str = "cluster") -> DataFrame:
    """One-row table: ``silhouette``, ``n_areas``, ``n_clusters``."""
    score, n, k = silhouette_value(assigned, z_cols, cluster)
    spark = assigned.sparkSession
    return spark.createDataFrame([(score, n, k)], "silhouette double, n_areas bigint, n_clusters int")


def adjusted_rand_index(runs: DataFrame, run_cols: Sequence[str], key: str,
                        group_cols: Sequence[str] = (), cluster: str = "cluster") -> DataFrame:
    """Adjusted Rand index for every pair of runs (within each group).

    ``runs`` holds (group..., run..., key, cluster). Runs are paired by an
    equi-join on (group, key), so the work is the number of run pairs times
    the number of keys; the contingency counts and the pair sums are
    aggregates. Defined as 1 when the index's denominator is 0.
    """
    g = list(group_cols)
    a_cols = {c: f"{c}_a" for c in run_cols}
    b_cols = {c: f"{c}_b" for c in run_cols}
    left = runs.select(*g, key, *[F.col(c).alias(a) for c, a in a_cols.items()],
                       F.col(cluster).alias("__ca"))
    right = runs.select(*g, key, *[F.col(c).alias(b) for c, b in b_cols.items()],
                        F.col(cluster).alias("__cb"))
    first = F.struct(*[F.col(a) for a in a_cols.values()])
    second = F.struct(*[F.col(b) for b in b_cols.values()])
    pairs = left.join(right, g + [key]).filter(first < second)
    pair_keys = g + list(a_cols.values()) + list(b_cols.values())
    cells = pairs.groupBy(*pair_keys, "__ca", "__cb").agg(F.count(F.lit(1)).alias("__nij"))
    rows_ = cells.groupBy(*pair_keys, "__ca").agg(F.sum("__nij").alias("__ai"))
    cols_ = cells.groupBy(*pair_keys, "__cb").agg(F.sum("__nij").alias("__bj"))
    idx = cells.groupBy(*pair_keys).agg(F.sum(choose2(F.col("__nij"))).alias("__index"),
                                        F.sum("__nij").alias("n_areas"))
    sa = rows_.groupBy(*pair_keys).agg(F.sum(choose2(F.col("__ai"))).alias("__sa"))
    sb = cols_.groupBy(*pair_keys).agg(F.sum(choose2(F.col("__bj"))).alias("__sb"))
    out = idx.join(sa, pair_keys).join(sb, pair_keys)
    pairs_total = choose2(F.col("n_areas"))
    expected = F.coalesce(F.try_divide(F.col("__sa") * F.col("__sb"), pairs_total), F.lit(0.0))
    maximum = (F.col("__sa") + F.col("__sb")) / 2.0
    ari = F.when((maximum - expected) == 0, F.lit(1.0)).otherwise(
        F.try_divide(F.col("__index") - expected, maximum - expected))
    return out.select(*pair_keys, F.col("n_areas").cast("long"), ari.alias("ari"))
