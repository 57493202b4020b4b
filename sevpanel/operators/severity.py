"""The weighted severity index and the tables behind its maps.

For one week the index of an area is the sum over levels of its area share
times the level weight, divided by 100: 0 when nothing is dry, 5 when all of
it is in ``D4``. Monthly and annual values sum the weeks, so a month can reach
25; the normalised form divides by the number of weeks and stays on the 0 to
5 scale.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sevpanel.functions.dates import year_month_label
from sevpanel.functions.levels import level_weight
from sevpanel.functions.ordering import with_position
from sevpanel.spec import DEFAULT_SPEC, PanelSpec

YEARS = tuple(range(2001, 2022))


def weekly_status(clean: DataFrame, areas: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                  land: str = "land_area_sqmi") -> DataFrame:
    """Per state, week and level: the percent of land at that level or a higher one.

    The land of each area that reports in a week counts once; a level without
    a row is 0 and repeated rows count as their mean. ``change_1w`` and
    ``change_52w`` compare with the weeks exactly 7 and 364 days earlier, and
    are NULL where the state has no rows for those.
    """
    level, share, levels = F.col(spec.level), F.col(spec.share), spec.drought_levels
    rows = clean.where(F.col(spec.date).isNotNull() & share.isNotNull() & level.isin(list(spec.levels)))
    shares = rows.groupBy(spec.entity, spec.date).agg(
        *[F.coalesce(F.avg(F.when(level == name, share)), F.lit(0.0)).alias(name) for name in levels])
    register = areas.where(F.col(land) > 0).select(spec.entity, spec.state, land)
    at_least = dict(zip(levels[::-1], accumulate(map(F.col, levels[::-1]), add)))
    states = shares.join(register, spec.entity).groupBy(spec.state, spec.date).agg(
        *[(F.sum(F.col(land) * at_least[name]) / F.sum(land)).alias(name) for name in levels])
    weeks = Window.partitionBy(spec.state).orderBy(F.unix_date(spec.date))  # one row a week
    earlier = {f"{name}_{days}": F.max(name).over(weeks.rangeBetween(-days, -days)) for name in levels for days in (7, 364)}
    cells = [F.struct(F.lit(name).alias(spec.level), F.round(name, 4).alias("pct_land"),
                      F.round(F.col(name) - F.col(f"{name}_7"), 4).alias("change_1w"),
                      F.round(F.col(name) - F.col(f"{name}_364"), 4).alias("change_52w")) for name in levels]
    return states.withColumns(earlier).select(spec.state, spec.date, F.inline(F.array(*cells)))


def weighted_share(spec: PanelSpec = DEFAULT_SPEC) -> Column:
    """What a row adds to its area's index, times 100."""
    return F.col(spec.share) * level_weight(F.col(spec.level), spec)


def _index_by(clean: DataFrame, keys: Sequence, spec: PanelSpec, normalize: bool) -> DataFrame:
    total = F.sum(weighted_share(spec)) / F.lit(100.0)
    aggs = [total.alias("severity_index")]
    if normalize:
        aggs.append(F.count_distinct(F.col(spec.date)).alias("n_dates"))
    out = clean.groupBy(*keys).agg(*aggs)
    if normalize:
        out = out.withColumn("severity_index", F.try_divide(F.col("severity_index"), F.col("n_dates")))
    return out


def monthly_severity_index(clean: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                           normalize: bool = False) -> DataFrame:
    """Index per (area, year, month), summed over the month's weeks.

    Rows whose week did not parse form the group with NULL year and month.
    ``normalize=True`` divides by the number of distinct weeks (``n_dates``).
    The aggregate is partial per partition before the shuffle, so a hot area
    or state costs one small row per partition.
    """
    d = F.col(spec.date)
    keyed = clean.select(
        spec.entity, spec.level, spec.share, spec.date,
        F.year(d).cast("int").alias("year"), F.month(d).cast("int").alias("month"),
    )
    out = _index_by(keyed, [spec.entity, "year", "month"], spec, normalize)
    cols = [spec.entity, "year", "month",
            year_month_label(F.col("year"), F.col("month")).alias("year_month"),
            "severity_index"]
    if normalize:
        cols.append("n_dates")
    return out.select(*cols)


def annual_severity_index(clean: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                          normalize: bool = False) -> DataFrame:
    """Index per (area, year), summed over the year's weeks."""
    keyed = clean.select(spec.entity, spec.level, spec.share, spec.date,
                         F.year(F.col(spec.date)).cast("int").alias("year"))
    out = _index_by(keyed, [spec.entity, "year"], spec, normalize)
    cols = [spec.entity, "year", "severity_index"] + (["n_dates"] if normalize else [])
    return out.select(*cols)


def annual_index_matrix(annual: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                        years: Sequence[int] = YEARS) -> DataFrame:
    """Areas by years: one column per listed year, the mean and a rank.

    The mean is over the listed years and skips missing ones instead of counting them as 0. The pivot is
    a conditional aggregate with the years listed, so no job runs to discover
    them, and the rank is computed without a single-task window.
    """
    rows = annual.filter(F.col("year").isNotNull())
    listed = F.when(F.col("year").isin(list(years)), F.col("severity_index"))
    cells = [F.max(F.when(F.col("year") == y, F.col("severity_index"))).alias(f"y{y}") for y in years]
    wide = rows.groupBy(spec.entity).agg(*cells, F.avg(listed).alias("mean_index"))
    order = [F.col("mean_index").desc_nulls_last(), F.col(spec.entity).asc()]
    return with_position(wide, order)


def clamp(col, low: float = 0.0, high: float = 5.0):
    """Limit to [low, high]; NULL stays NULL."""
    return F.when(col < low, F.lit(low)).when(col > high, F.lit(high)).otherwise(col).cast("double")


def severity_frames(monthly: DataFrame, areas: DataFrame | None, spec: PanelSpec = DEFAULT_SPEC,
                    key: str | None = None, dates: DataFrame | None = None) -> DataFrame:
    """The table behind an animated monthly map.

    Each (area, month) gets its state from the area register, a frame number
    shared by all areas in that month, the index clamped to the 0 to 5 scale
    and the legend level nearest to it. With ``areas=None`` the rows are keyed
    by ``key`` (for example the state) and no register is joined. ``dates``, the
    weeks that the index was made from, save computing it twice. Frames are
    numbered over the distinct
    months present, a set bounded by the calendar span of the panel (twelve rows a
    year), so Spark broadcasts it by its own size threshold.
    """
    rows = monthly.filter(F.col("year").isNotNull())
    months = rows.select("year", "month") if dates is None else dates.where(F.col(spec.date).isNotNull()).select(
        F.year(spec.date).cast("int").alias("year"), F.month(spec.date).cast("int").alias("month"))
    frames = with_position(months.distinct(), [F.col("year").asc(), F.col("month").asc()], "frame")
    clamped = clamp(F.col("severity_index"))
    legend = None
    for name, weight in zip(spec.levels, spec.weights):
        cond = F.col("__band") == weight
        legend = F.when(cond, F.lit(name)) if legend is None else legend.when(cond, F.lit(name))
    out = rows.join(frames, ["year", "month"], "inner")
    if areas is not None:
        out = out.join(areas.select(F.col(spec.entity), F.col(spec.state)), spec.entity, "left")
        keys = [spec.entity, spec.state]
    else:
        keys = [key or spec.state]
    return (
        out.withColumn("index_clamped", clamped)
        .withColumn("__band", F.floor(F.col("index_clamped") + F.lit(0.5)).cast("int"))
        .withColumn("legend_level", legend)
        .select(*keys, "year", "month", "year_month", "frame", "index_clamped", "legend_level")
    )


def state_monthly_severity_index(clean: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Monthly index per state: the mean of its areas' monthly indexes.

    The table behind a state-level map. An area whose index is NULL (no row of
    the month has both a share and a known level) counts neither in the sum nor
    in ``n_areas``. Rows are summed per area first, partially before the
    shuffle, so a state with a large share of all rows is no hot spot.
    """
    d = F.col(spec.date)
    dated = clean.filter(d.isNotNull()).withColumns({"year": F.year(d).cast("int"), "month": F.month(d).cast("int")})
    out = _state_means(dated, ["year", "month"], spec)
    return out.select(spec.state, "year", "month",
                      year_month_label(F.col("year"), F.col("month")).alias("year_month"),
                      "severity_index", "n_areas")


def _state_means(dated: DataFrame, period: list[str], spec: PanelSpec) -> DataFrame:
    """Per state and period, the mean of its areas' non-NULL indexes and their number."""
    areas = dated.groupBy(spec.state, spec.entity, *period).agg((F.sum(weighted_share(spec)) / F.lit(100.0)).alias("__index"))
    return areas.groupBy(spec.state, *period).agg(
        F.avg("__index").alias("severity_index"), F.count("__index").alias("n_areas"))


def state_annual_severity_index(clean: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Annual index per state: the mean of its areas' annual indexes, as in the monthly table."""
    d = F.col(spec.date)
    dated = clean.filter(d.isNotNull()).withColumn("year", F.year(d).cast("int"))
    return _state_means(dated, ["year"], spec).select(spec.state, "year", "severity_index")
