"""How many people live in drought."""

from __future__ import annotations

from itertools import accumulate
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sevpanel.spec import DEFAULT_SPEC, PanelSpec


def population_exposure(clean: DataFrame, areas: DataFrame, states: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                        people: str = "pop_total", region: str = "climate_region") -> DataFrame:
    """People at or above each level, by year, for the nation, its regions and states.

    ``person_weeks`` adds up a year's dates; ``peak_people`` is the highest of
    them, first reached on ``peak_date``. Repeated rows of an area, date and
    level count as their mean. Areas are summed by state and date before
    anything wider, so the larger places cost no further pass over the panel.
    """
    levels, level = spec.drought_levels, F.col(spec.level)
    rows = clean.where(F.col(spec.date).isNotNull() & F.col(people).isNotNull() & level.isin(list(levels)))
    by_area = rows.groupBy(spec.entity, spec.date).agg(
        *[F.coalesce(F.avg(F.when(level == name, F.col(people))), F.lit(0.0)).alias(name) for name in levels])
    register = areas.select(spec.entity, spec.state).join(states.select(spec.state, region), spec.state).where(F.col(region).isNotNull())
    by_state = by_area.join(register, spec.entity).groupBy(region, spec.state, spec.date).agg(*[F.sum(name).alias(name) for name in levels])
    places = F.array(*[F.struct(F.lit(scope).alias("scope"), place.alias("place")) for scope, place in (
        ("nation", F.lit("nation")), ("region", F.col(region)), ("state", F.col(spec.state)))])
    by_place = by_state.select(F.inline(places), spec.date, *levels).groupBy("scope", "place", spec.date).agg(
        *[F.sum(name).alias(name) for name in levels])
    # Adding up from the highest level keeps a lower level from falling below it by rounding.
    at_least = dict(zip(levels[::-1], accumulate(map(F.col, levels[::-1]), add)))
    by_date = by_place.select("scope", "place", spec.date, *[at_least[name].alias(name) for name in levels])
    year = F.year(spec.date).cast("int").alias("year")
    yearly = by_date.groupBy("scope", "place", year).agg(*[F.struct(
        F.sum(name).alias("person_weeks"), F.min(F.struct((-F.col(name)).alias("less"), F.col(spec.date).alias("date"))).alias("peak")).alias(name)
        for name in levels])
    cells = F.array(*[F.struct(F.lit(name).alias(spec.level), F.col(f"{name}.person_weeks").alias("person_weeks"), F.col(f"{name}.peak").alias("peak"))
                      for name in levels])
    long = yearly.select("scope", "place", "year", F.inline(cells))
    peak = F.abs("peak.less")
    return long.select("scope", "place", "year", spec.level, "person_weeks", peak.alias("peak_people"),
                       F.when(peak > 0, F.col("peak.date")).alias("peak_date"))
