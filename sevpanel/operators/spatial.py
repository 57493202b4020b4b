"""Neighbouring areas, and severe areas among severe neighbours."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sevpanel.operators.trends import known_months
from sevpanel.session import materialize
from sevpanel.spec import DEFAULT_SPEC, PanelSpec


def _great_circle(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Angle between two places given in radians (haversine formula)."""
    h = F.pow(F.sin((other_lat - lat) / 2), 2) + F.cos(lat) * F.cos(other_lat) * F.pow(F.sin((other_lon - lon) / 2), 2)
    return 2 * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearest_neighbours(areas: DataFrame, k: int = 8, spec: PanelSpec = DEFAULT_SPEC,
                       lat: str = "centroid_lat", lon: str = "centroid_lon") -> DataFrame:
    """The ``k`` areas nearest to each one: ``neighbour``, by great-circle distance, then id.

    Places are points on the unit sphere, in a grid of cubes. An area meets only
    those in its own and the adjacent cubes; if its ``k``-th neighbour may lie
    further away than a cube is long, it is looked up again in larger cubes.
    So dense regions are settled in small cubes, and no step pairs up all areas.
    """
    phi, theta = F.radians(lat), F.radians(lon)
    points = materialize(areas.select(
        F.col(spec.entity).alias("id"), phi.alias("lat"), theta.alias("lon"), (F.cos(phi) * F.cos(theta)).alias("x"),
        (F.cos(phi) * F.sin(theta)).alias("y"), F.sin(phi).alias("z")).where("x IS NOT NULL AND y IS NOT NULL"))
    edge = min(2.0, math.sqrt(4 * math.pi * k / max(1, points.count())) / 4)
    left, found = points, []
    while not found or not left.isEmpty():
        cube = {f"c{a}": F.floor(F.col(a) / edge) for a in "xyz"}
        near = F.sequence(F.lit(-1), F.lit(1))
        asked = left.select("id", "lat", "lon", *[c.alias(name) for name, c in cube.items()])
        for name in cube:
            asked = asked.withColumn("step", F.explode(near)).withColumn(name, F.col(name) + F.col("step")).drop("step")
        others = points.select(F.col("id").alias("neighbour"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"),
                               *[c.alias(name) for name, c in cube.items()])
        pairs = asked.join(others, list(cube)).where("id <> neighbour").select(
            "id", "neighbour", _great_circle(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2")).alias("distance"))
        place = F.row_number().over(Window.partitionBy("id").orderBy("distance", "neighbour"))
        best = materialize(pairs.withColumn("place", place).where(F.col("place") <= k))
        if edge >= 2:  # the adjacent cubes hold the whole sphere
            found.append(best)
            break
        # A cube's edge is a chord; everything within that distance has been met.
        reach = 2 * math.asin(edge / 2) * (1 - 1e-9)
        done = best.where((F.col("place") == k) & (F.col("distance") < reach)).select("id")
        found.append(best.join(done, "id", "left_semi"))
        left, edge = materialize(left.join(done, "id", "left_anti")), min(2.0, edge * 3)
    return reduce(DataFrame.unionByName, found).select(F.col("id").alias(spec.entity), "neighbour", "distance")


def hot_spots(monthly: DataFrame, areas: DataFrame, k: int = 8, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Local Moran statistic of every area and month of a monthly index.

    An area is compared with the mean of its ``k`` nearest neighbours that have
    a value in the month. ``spot`` is ``hot`` where both lie above the month's
    mean over all areas, ``cold`` where both lie below it, else ``mixed``.
    """
    rows = known_months(monthly, spec).join(areas.select(spec.entity), spec.entity, "left_semi")
    month, key, value = ["year", "month"], [spec.entity, "year", "month"], F.col("severity_index")
    around = nearest_neighbours(areas, k, spec).select(F.col(spec.entity).alias("of"), F.col("neighbour").alias(spec.entity))
    beside = rows.join(around, spec.entity).groupBy(F.col("of").alias(spec.entity), *month).agg(
        F.count("*").cast("int").alias("n_neighbours"), F.avg(value).alias("neighbour_index"))
    whole = rows.groupBy(*month).agg(F.avg(value).alias("m"), F.var_pop(value).alias("v"), (F.min(value) < F.max(value)).alias("varies"))
    out = rows.join(beside, key, "left").join(whole, month)
    index, near, m = value, F.col("neighbour_index"), F.col("m")
    moran = F.when(F.col("varies"), (index - m) * (near - m) / F.col("v"))
    spot = F.when((index > m) & (near > m), "hot").when((index < m) & (near < m), "cold").otherwise("mixed")
    return out.select(*key, "severity_index", F.coalesce("n_neighbours", F.lit(0)).alias("n_neighbours"), "neighbour_index",
                      moran.alias("local_moran"), F.when(moran.isNotNull(), spot).alias("spot"))
