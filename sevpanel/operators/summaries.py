"""Means, rankings, pivots and the period comparison.

Every mean here is a plain row mean over non-NULL area shares: an area-week
with five level rows adds five values, and every area weighs the same
whatever its size. Inputs are normally the non-baseline rows
(:func:`sevpanel.operators.cleaning.drop_baseline`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sevpanel.functions.ordering import top_n, with_position
from sevpanel.operators.cleaning import period_of
from sevpanel.spec import DEFAULT_SPEC, PanelSpec


def mean_by_date(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Mean area share per week; a NULL week forms its own row."""
    return rows.groupBy(spec.date).agg(F.avg(spec.share).alias("mean_area_pct"))


def mean_by_date_level(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Mean area share per (week, level)."""
    return rows.groupBy(spec.date, spec.level).agg(F.avg(spec.share).alias("mean_area_pct"))


def _level_means(rows: DataFrame, keys: Sequence[str], spec: PanelSpec,
                 levels: Sequence[str]) -> DataFrame:
    """One row per key with the mean share at each listed level, in one pass.

    A conditional average per level is the pivot with its values listed: one
    partial aggregate per partition, one shuffle, no value-discovery job.
    """
    lvl = F.col(spec.level)
    cells = [F.avg(F.when(lvl == name, F.col(spec.share))).alias(spec.feature_name(name))
             for name in levels]
    return rows.groupBy(*keys).agg(*cells)


def level_stack(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                levels: Sequence[str] | None = None) -> DataFrame:
    """Per week, the mean share at each level side by side, with running totals.

    ``rows`` are the rows at the listed levels. The ``cum_`` columns treat a
    missing level as 0, so they are never NULL and never decrease.
    """
    chosen = list(levels) if levels is not None else list(spec.drought_levels)
    wide = _level_means(rows, [spec.date], spec, chosen)
    names = [spec.feature_name(lv) for lv in chosen]
    running = None
    for name in names:
        part = F.coalesce(F.col(name), F.lit(0.0))
        running = part if running is None else running + part
        wide = wide.withColumn(f"cum_{name}", running)
    return wide


def entity_means(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC, key: str | None = None) -> DataFrame:
    """Mean area share per entity (or per ``key``)."""
    return rows.groupBy(key or spec.entity).agg(F.avg(spec.share).alias("mean_area_pct"))


def rank_entities(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC, n: int | None = None,
                  ascending: bool = False) -> DataFrame:
    """Entities ordered by mean area share with a gap-free position.

    NULL means go last and ties go to the smaller entity id. With ``n`` only
    the first ``n`` are kept, through a distributed top-k instead of a sort.
    """
    means = entity_means(rows, spec)
    m = F.col("mean_area_pct")
    order = [m.asc_nulls_last() if ascending else m.desc_nulls_last(), F.col(spec.entity).asc()]
    if n is not None:
        return top_n(means, order, n)
    return with_position(means, order)


def mean_sets(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Mean area and population share by every grouping that the summaries use, in one pass over the rows.

    ``by`` names the grouping: ``date``, ``date_level``, ``level``, ``entity`` or
    ``entity_level``; columns outside it are NULL. A mean of one value is that
    value, so the rows of a grouping can stand in for the panel in
    :func:`mean_by_date`, :func:`level_stack`, :func:`compare_measures`,
    :func:`rank_entities` and :func:`profile_matrix`.
    """
    keys = [spec.date, spec.level, spec.entity]
    sets = {"date": keys[:1], "date_level": keys[:2], "level": keys[1:2], "entity": keys[2:], "entity_level": keys[1:]}
    numbers = {name: sum((key not in own) << (2 - i) for i, key in enumerate(keys)) for name, own in sets.items()}
    name = F.coalesce(*[F.when(F.col("__set") == number, F.lit(name)) for name, number in numbers.items()])
    means = rows.groupingSets(list(sets.values()), *keys).agg(
        F.grouping_id(*keys).alias("__set"), F.avg(spec.share).alias(spec.share), F.avg(spec.pop_share).alias(spec.pop_share))
    return means.select(name.alias("by"), *keys, spec.share, spec.pop_share)


def state_rank(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """States by the mean area share of all their areas' rows.

    A state holding a large share of all rows is no problem: the means and
    the distinct area counts are combined per partition before the shuffle.
    """
    means = rows.groupBy(spec.state).agg(
        F.avg(spec.share).alias("mean_area_pct"),
        F.count_distinct(spec.entity).alias("n_areas"),
    )
    order = [F.col("mean_area_pct").desc_nulls_last(), F.col(spec.state).asc()]
    return with_position(means, order)


def compare_measures(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Mean area share beside mean population share, per level present."""
    return rows.groupBy(spec.level).agg(
        F.avg(spec.share).alias("mean_area_pct"),
        F.avg(spec.pop_share).alias("mean_pop_pct"),
    )


def entity_level_profile(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Mean area share per (entity, level) present."""
    return rows.groupBy(spec.entity, spec.level).agg(F.avg(spec.share).alias("mean_area_pct"))


def profile_matrix(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                   levels: Sequence[str] | None = None, no_cells: float | None = None) -> DataFrame:
    """Entities by levels with a row total and a position by that total.

    ``rows`` are the rows at the listed levels. The total adds the non-NULL
    cells only, so a missing level counts as absent rather than making the
    total NULL; it is ``no_cells`` where all are NULL.
    """
    chosen = list(levels) if levels is not None else list(spec.drought_levels)
    wide = _level_means(rows, [spec.entity], spec, chosen)
    names = [spec.feature_name(lv) for lv in chosen]
    cells = F.array(*[F.col(n) for n in names])
    present = F.filter(cells, lambda x: x.isNotNull())
    total = F.when(F.size(present) > 0,
                   F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x)).otherwise(F.lit(no_cells))
    wide = wide.withColumn("row_total", total)
    order = [F.col("row_total").desc_nulls_last(), F.col(spec.entity).asc()]
    return with_position(wide, order)


def period_change(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                  split_year: int | None = None) -> DataFrame:
    """Each entity's mean share before and after the split year, and the change.

    One conditional aggregate replaces the early/late join: an entity with no
    row in either period is dropped by its row counts (a NULL mean alone
    does not drop it). ``increased`` is false at zero change.
    """
    year = spec.split_year if split_year is None else split_year
    period = period_of(F.col(spec.date), year)
    share = F.col(spec.share)
    stats = rows.groupBy(spec.entity).agg(
        F.count_if(period == "early").alias("n_early"),
        F.count_if(period == "late").alias("n_late"),
        F.avg(F.when(period == "early", share)).alias("mean_early"),
        F.avg(F.when(period == "late", share)).alias("mean_late"),
    )
    both = stats.filter((F.col("n_early") > 0) & (F.col("n_late") > 0))
    change = F.col("mean_late") - F.col("mean_early")
    out = both.select(spec.entity, "mean_early", "mean_late", change.alias("change"))
    out = out.withColumn("increased", F.col("change") > 0)
    order = [F.col("change").desc_nulls_last(), F.col(spec.entity).asc()]
    return with_position(out, order)


def weighted_mean_by_date(rows: DataFrame, areas: DataFrame, weight: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Mean area share per date, each row weighted by a positive column of its area."""
    known = areas.filter(F.col(weight) > 0).select(spec.entity, F.col(weight).alias("__w"))
    w = F.when(F.col(spec.share).isNotNull(), F.col("__w"))
    means = rows.select(spec.entity, spec.date, spec.share).join(known, spec.entity, "left").groupBy(spec.date)
    return means.agg((F.sum(F.col(spec.share) * w) / F.sum(w)).alias(f"weighted_mean_{spec.share}"))


def level_duration(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per entity and non-baseline level, its longest run of consecutive weeks at or above that level.

    A week counts if any of its rows at the level or a higher one has a share
    above 0. Weeks of a run lie exactly 7 days apart; of equally long runs the
    earliest is given. Entities that never reach a level have 0 ``weeks`` and
    NULL dates. Rows without a date are left out.
    """
    levels = spec.drought_levels
    reached = F.coalesce(*[F.when((F.col(spec.level) == lv) & (F.col(spec.share) > 0), F.lit(i + 1))
                           for i, lv in reversed(list(enumerate(levels)))], F.lit(0))
    weeks = rows.where(F.col(spec.date).isNotNull()).groupBy(spec.entity, spec.date).agg(F.max(reached).alias("top"))
    level = F.explode(F.array(*[F.struct(F.lit(i + 1).alias("at"), F.lit(lv).alias("name")) for i, lv in enumerate(levels)]))
    cells = weeks.withColumn("lv", level).select(
        spec.entity, F.col("lv.name").alias(spec.level), spec.date, (F.col("top") >= F.col("lv.at")).alias("on"))
    # Among dates of one weekday, date less 7 days per position stays the same exactly along a run.
    order = Window.partitionBy(spec.entity, spec.level, "on", F.dayofweek(spec.date)).orderBy(spec.date)
    runs = cells.withColumn("run", F.date_sub(spec.date, 7 * F.row_number().over(order))).groupBy(
        spec.entity, spec.level, "on", F.dayofweek(spec.date), "run").agg(
        F.count("*").cast("int").alias("weeks"), F.min(spec.date).alias("first_week"), F.max(spec.date).alias("last_week"))
    longest = F.max(F.when(F.col("on"), F.struct("weeks", (-F.unix_date("first_week")).alias("early"), "first_week", "last_week")))
    return runs.groupBy(spec.entity, spec.level).agg(longest.alias("best")).select(
        spec.entity, spec.level, F.coalesce("best.weeks", F.lit(0)).alias("weeks"), "best.first_week", "best.last_week")
