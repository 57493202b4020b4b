"""Correlations and box-plot statistics."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sevpanel.functions.ordering import with_running_total
from sevpanel.functions.stats import pair_count, pearson
from sevpanel.session import materialize
from sevpanel.spec import DEFAULT_SPEC, PanelSpec

QUARTILES = (0.25, 0.5, 0.75)


def correlation_by_level(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC, x: str | None = None,
                         y: str | None = None, levels: Sequence[str] | None = None) -> DataFrame:
    """Pearson r of two measures within each listed level, one row per level.

    One grouped aggregate computes every level at once (partial per partition,
    so a level holding most rows is no problem). The listed levels are joined
    back as a tiny fixed table, so a level without pairs still gets its row,
    with ``n_pairs`` 0 and NULL r.
    """
    x = x or spec.share
    y = y or spec.pop_share
    chosen = list(levels) if levels is not None else list(spec.drought_levels)
    xs, ys = F.col(x), F.col(y)
    stats = rows.filter(F.col(spec.level).isin(chosen)).groupBy(spec.level).agg(
        pair_count(xs, ys).alias("n_pairs"), pearson(xs, ys).alias("r"))
    listed = rows.sparkSession.createDataFrame([(lv,) for lv in chosen], f"{spec.level} string")
    return (listed.join(F.broadcast(stats), spec.level, "left")
            .select(spec.level, F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"), "r"))


def correlation_matrix(rows: DataFrame, cols: Sequence[str] | None = None,
                       spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Pearson matrix of the measures in long form (``x``, ``y``, ``n_pairs``, ``r``).

    Each unordered pair is computed once, in a single aggregate, and written
    for both orders; the diagonal is exactly 1 where defined.
    """
    names = list(cols or spec.measures)
    aggs = []
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            if j < i:
                continue
            xa, xb = F.col(a), F.col(b)
            aggs.append(pair_count(xa, xb).alias(f"__n{i}_{j}"))
            if i == j:
                ok = (F.count(xa) >= 2) & (F.stddev_samp(xa) > 0)
                aggs.append(F.when(ok, F.lit(1.0)).alias(f"__r{i}_{j}"))
            else:
                aggs.append(pearson(xa, xb).alias(f"__r{i}_{j}"))
    one = rows.agg(*aggs)
    cells = []
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            lo, hi = min(i, j), max(i, j)
            cells.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"),
                                  F.col(f"__n{lo}_{hi}").alias("n_pairs"),
                                  F.col(f"__r{lo}_{hi}").cast("double").alias("r")))
    return one.select(F.inline(F.array(*cells)))


def _fences_and_whiskers(values: DataFrame, quartiles: DataFrame, spec: PanelSpec,
                         count_col: str | None) -> DataFrame:
    """Whiskers and outlier counts for given quartiles.

    ``values`` holds (level, value[, count]). The quartile table has one row
    per level; it is broadcast after a size check.
    """
    q = quartiles.withColumn("iqr", F.col("q3") - F.col("q1"))
    q = q.withColumn("__lo", F.col("q1") - 1.5 * F.col("iqr")).withColumn(
        "__hi", F.col("q3") + 1.5 * F.col("iqr"))
    fences = q.select(spec.level, "__lo", "__hi")
    joined = values.join(fences, spec.level)
    v = F.col("__v")
    weight = F.col(count_col) if count_col else F.lit(1)
    stats = joined.groupBy(spec.level).agg(
        F.min(F.when(v >= F.col("__lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("__hi"), v)).alias("upper_whisker"),
        F.sum(F.when((v < F.col("__lo")) | (v > F.col("__hi")), weight).otherwise(0))
        .cast("long").alias("n_outliers"),
    )
    return q.join(stats, spec.level).select(
        spec.level, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "n_outliers")


def box_stats(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC, measure: str | None = None) -> DataFrame:
    """Exact quartiles, Tukey whiskers and outlier counts per level.

    Quartiles interpolate linearly between the sorted values at 0-based
    position p(n-1). Values are first counted per (level, value), which
    collapses repeats before any shuffle; running counts over the ordered
    (level, value) rows, computed in parallel, locate the ranks needed, so
    no group's values are ever gathered in one task.
    """
    m = measure or spec.share
    values = materialize(rows.filter(F.col(m).isNotNull())
                         .groupBy(spec.level, F.col(m).alias("__v")).agg(F.count(F.lit(1)).alias("__c")))
    ranked = with_running_total(values, [F.col(spec.level).asc(), F.col("__v").asc()], "__c",
                                "__before", "__through")
    # One count for each level reaches the driver; levels follow each other in the running counts.
    counts = sorted(values.groupBy(spec.level).agg(F.sum("__c").alias("n")).collect(), key=lambda r: (r[0] is not None, r[0] or ""))
    wanted, start = [], 0
    for level, n in counts:
        for q, p in enumerate(QUARTILES):
            pos = p * (n - 1)
            wanted += [(level, n, q, pos, k, start + k) for k in sorted({math.floor(pos), math.ceil(pos)})]
        start += n
    targets = rows.sparkSession.createDataFrame(wanted, "__tl string, n long, __q int, __pos double, __k long, __rank long")
    hit = ranked.join(
        F.broadcast(targets),  # six ranks for each level at most
        F.col(spec.level).eqNullSafe(F.col("__tl"))
        & (F.col("__before") <= F.col("__rank")) & (F.col("__rank") < F.col("__through")),
    ).select(F.col("__tl").alias(spec.level), "n", "__q", "__pos", "__k", "__v")
    lo_hi = hit.groupBy(spec.level, "n", "__q", "__pos").agg(
        F.min_by("__v", "__k").alias("__vlo"), F.max_by("__v", "__k").alias("__vhi"),
        F.min("__k").alias("__klo"))
    quant = lo_hi.withColumn(
        "__val", F.col("__vlo") + (F.col("__pos") - F.col("__klo")) * (F.col("__vhi") - F.col("__vlo")))
    quartiles = quant.groupBy(spec.level, "n").agg(
        *[F.max(F.when(F.col("__q") == i, F.col("__val"))).alias(name)
          for i, name in enumerate(("q1", "median", "q3"))])
    return _fences_and_whiskers(values, quartiles, spec, "__c")


def box_stats_approx(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC, measure: str | None = None,
                     accuracy: int = 10_000) -> DataFrame:
    """Box-plot statistics with approximate quartiles, for very large inputs.

    ``percentile_approx`` keeps a fixed-size sketch per level and partition;
    its quartiles are observed values whose rank is within n/accuracy of the
    exact one. Whiskers and outlier counts are exact for those quartiles.
    """
    m = measure or spec.share
    values = rows.filter(F.col(m).isNotNull()).select(spec.level, F.col(m).alias("__v"))
    quartiles = values.groupBy(spec.level).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("__v", list(QUARTILES), accuracy).alias("__q"),
    ).select(spec.level, "n", *[F.col("__q")[i].alias(name)
                                for i, name in enumerate(("q1", "median", "q3"))])
    return _fences_and_whiskers(values, quartiles, spec, None)


def rank_correlation_by_level(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC, x: str | None = None, y: str | None = None) -> DataFrame:
    """Spearman correlation of two measures within each level: Pearson r of their ranks, ties averaged.

    Equal pairs of values are counted first. Ranks come from running counts over
    the distinct values, computed in parallel, so no level is sorted in one task.
    A level whose values do not vary has NULL ``rho``.
    """
    names = (x or spec.share, y or spec.pop_share)
    known = rows.where(F.col(names[0]).isNotNull() & F.col(names[1]).isNotNull())
    pairs = materialize(known.groupBy(spec.level, F.col(names[0]).alias("x"), F.col(names[1]).alias("y")).agg(F.count("*").alias("n")))
    ranked = pairs
    for name in ("x", "y"):
        values = pairs.groupBy(spec.level, name).agg(F.sum("n").alias("held"))
        running = with_running_total(values, [F.col(spec.level).asc(), F.col(name).asc()], "held")
        # Ranks count on from level to level; r does not change when a constant is added.
        rank = (F.col("cum_before") + F.col("cum_through") + 1) / 2
        ranked = ranked.join(running.select(spec.level, name, rank.alias(f"rank_{name}")), [spec.level, name])
    middle = ranked.groupBy(spec.level).agg(F.sum("n").alias("n_pairs"), *[
        (F.sum(F.col("n") * F.col(f"rank_{name}")) / F.sum("n")).alias(f"mid_{name}") for name in ("x", "y")])
    far = {name: F.col(f"rank_{name}") - F.col(f"mid_{name}") for name in ("x", "y")}
    moments = ranked.join(middle, spec.level).groupBy(spec.level, "n_pairs").agg(
        F.sum(F.col("n") * far["x"] * far["y"]).alias("xy"), F.sum(F.col("n") * far["x"] * far["x"]).alias("xx"),
        F.sum(F.col("n") * far["y"] * far["y"]).alias("yy"))
    varies = (F.col("xx") > 0) & (F.col("yy") > 0)
    return moments.select(spec.level, "n_pairs", F.when(varies, F.col("xy") / F.sqrt(F.col("xx")) / F.sqrt(F.col("yy"))).alias("rho"))


def monthly_sketches(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC, measure: str | None = None, k: int = 800) -> DataFrame:
    """A mergeable KLL sketch of a measure for each level and month, with the number of values ``n``.

    A sketch has a bounded size, whatever the number of values. Its ranks are
    off by about ``2.3 / k ** 0.9`` of ``n`` at most in 99 of 100 cases.
    """
    value, day = F.col(measure or spec.share), F.col(spec.date)
    known = rows.where(value.isNotNull() & day.isNotNull())
    return known.groupBy(spec.level, F.year(day).cast("int").alias("year"), F.month(day).cast("int").alias("month")).agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double(value, F.lit(k)).alias("sketch"))


def period_quartiles(sketches: DataFrame, by: Sequence[str], k: int = 800) -> DataFrame:
    """Approximate quartiles of any period, from the sketches of its months; ``by`` are columns such as level and year."""
    merged = sketches.groupBy(*by).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(k)).alias("__sketch"))
    return merged.select(*by, "n", *[F.kll_sketch_get_quantile_double("__sketch", F.lit(p)).alias(name)
                                     for p, name in zip(QUARTILES, ("q1", "median", "q3"))])
