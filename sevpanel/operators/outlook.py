"""Forecasts of each area's severity some weeks ahead, and how far they can be trusted."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sevpanel.functions.levels import level_weight
from sevpanel.functions.ranges import in_ranges
from sevpanel.session import materialize
from sevpanel.spec import DEFAULT_SPEC, PanelSpec

DAYS_AHEAD = 28
#: Forecasts are made and tested from here on; everything before is for learning.
TEST_START = date(2019, 1, 1)
SIGNS = ("now", "trend", "season")


def weekly_index(clean: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Severity index of every area and date, ``index_now``; repeated rows of a level count as their mean."""
    level = F.col(spec.level)
    rows = clean.where(F.col(spec.date).isNotNull() & F.col(spec.share).isNotNull() & level.isin(list(spec.levels)))
    rows = in_ranges(rows.select(spec.entity, spec.date, spec.level, spec.share), [spec.entity])
    shares = rows.groupBy(spec.entity, spec.date, level).agg((F.avg(spec.share) * level_weight(level, spec)).alias("part"))
    return shares.groupBy(spec.entity, spec.date).agg((F.sum("part") / 100).alias("index_now"))


def drought_outlook(clean: DataFrame, spec: PanelSpec = DEFAULT_SPEC, start: date = TEST_START, days: int = DAYS_AHEAD) -> DataFrame:
    """Every area's index ``days`` ahead, for all dates from ``start`` on.

    A linear model weighs today's index, its change over the last ``days`` and
    how the season to come usually compares with today. Usual values and weights
    are learned from dates before ``start`` only. What an area lacks counts as
    no change; without anything to learn from, today's index is the forecast.
    """
    own = Window.partitionBy(spec.entity).orderBy(F.datediff(spec.date, F.lit(date(1970, 1, 1))))  # the weeks of one area
    weeks = weekly_index(clean, spec)
    past = weeks.where(F.col(spec.date) < F.lit(start))
    usual = past.groupBy(spec.entity, F.month(spec.date).alias("month")).agg(F.avg("index_now").alias("usual"))
    index = F.col("index_now")
    rows = weeks.withColumns({
        "actual": F.max("index_now").over(own.rangeBetween(days, days)), "before": F.max("index_now").over(own.rangeBetween(-days, -days)),
        "month": F.month(F.date_add(spec.date, days))}).join(usual, [spec.entity, "month"], "left")
    rows = materialize(rows.select(
        spec.entity, spec.date, "index_now", "actual", index.alias("now"), F.coalesce(index - F.col("before"), F.lit(0.0)).alias("trend"),
        F.coalesce(F.col("usual") - index, F.lit(0.0)).alias("season")))
    known = rows.where(F.col("actual").isNotNull() & (F.date_add(spec.date, days) < F.lit(start)))
    forecast = index
    if not known.isEmpty():
        change = VectorAssembler(inputCols=list(SIGNS), outputCol="signs").transform(known.withColumn("change", F.col("actual") - index))
        model = LinearRegression(featuresCol="signs", labelCol="change", regParam=1e-6, solver="normal").fit(change)
        forecast = index + model.intercept + sum(F.col(c) * float(w) for c, w in zip(SIGNS, model.coefficients))
    bounded = F.greatest(F.lit(0.0), F.least(F.lit(float(max(spec.weights))), forecast))
    return rows.where(F.col(spec.date) >= F.lit(start)).select(spec.entity, spec.date, "index_now", bounded.alias("forecast"), "actual")


def forecast_skill(outlook: DataFrame) -> DataFrame:
    """Root mean square error of the forecasts, beside that of expecting no change."""
    def error(column: str):
        return F.sqrt(F.avg(F.pow(F.col(column) - F.col("actual"), 2)))

    return outlook.agg(F.count("actual").alias("n"), error("forecast").alias("rmse_forecast"), error("index_now").alias("rmse_no_change"))
