"""How the panel departs from its own past: unusual months and lasting shifts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sevpanel.spec import DEFAULT_SPEC, PanelSpec

#: Costs of two divisions that differ by no more count as equal.
TOLERANCE = 1e-9


def known_months(monthly: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows of a monthly index with a year and a value, rounded to six decimals."""
    rows = monthly.where(F.col("year").isNotNull() & F.col("severity_index").isNotNull())
    return rows.select(spec.entity, "year", "month", (F.round("severity_index", 6) + F.lit(0.0)).alias("severity_index"))


def index_anomalies(monthly: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Each month's severity index against the same calendar month of the entity's other years.

    ``normal`` is the mean over all years that have a value, ``severity_rank``
    is 1 for the most severe. A window holds one row for each year.
    """
    own = Window.partitionBy(spec.entity, "month")
    rows = known_months(monthly, spec).withColumns({
        "n_years": F.count("*").over(own).cast("int"), "normal": F.avg("severity_index").over(own),
        "severity_rank": F.rank().over(own.orderBy(F.col("severity_index").desc())).cast("int")})
    return rows.select(spec.entity, "year", "month", "severity_index", "n_years", "normal",
                       (F.round(F.col("severity_index") - F.col("normal"), 9) + F.lit(0.0)).alias("anomaly"), "severity_rank")


def best_periods(values: Sequence[float]) -> list[int]:
    """Where the periods of a series begin that give the lowest cost.

    The cost is the sum of squared deviations from each period's mean, plus for
    each cut ln(n) times the mean squared difference of neighbouring values.
    Equal costs go to fewer cuts, then to earlier ones. Found by dynamic
    programming over the end of the series and the number of periods.
    """
    x, n = np.asarray(values, float), len(values)
    if n < 2:
        return [0][:n]
    spread = [[float(((x[a:b] - x[a:b].mean()) ** 2).sum()) for b in range(a + 1, n + 1)] for a in range(n)]
    penalty = float(np.log(n) * (np.diff(x) ** 2).mean())
    # By number of periods: the lowest cost and first beginnings for every end.
    found = [{end: (spread[0][end - 1], (0,)) for end in range(1, n + 1)}]
    for periods in range(2, n + 1):
        now = {}
        for end in range(periods, n + 1):
            options = [(cost + spread[start][end - start - 1], (*begins, start))
                       for start, (cost, begins) in found[-1].items() if start < end]
            least = min(cost for cost, _ in options)
            now[end] = min((o for o in options if o[0] <= least + TOLERANCE), key=lambda o: o[1])
        found.append(now)
    totals = [now[n][0] + cuts * penalty for cuts, now in enumerate(found)]
    return list(found[next(i for i, t in enumerate(totals) if t <= min(totals) + TOLERANCE)][n][1])


def break_years(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC, key: str | None = None) -> DataFrame:
    """Periods of years between which a state's mean affected share shifted.

    ``rows`` are non-baseline rows. They are averaged by state and year in
    Spark; what is left for a task of its own is one value for each year.
    """
    key = key or spec.state
    known = rows.where(F.col(spec.date).isNotNull() & F.col(spec.share).isNotNull())
    yearly = known.groupBy(key, F.year(spec.date).cast("int").alias("year")).agg(F.avg(spec.share).alias("value"))

    def divide(years: pd.DataFrame) -> pd.DataFrame:
        years = years.sort_values("year", ignore_index=True)
        begins = best_periods(years["value"])
        parts = [years.iloc[a:b] for a, b in zip(begins, [*begins[1:], len(years)])]
        means = pd.Series([p["value"].mean() for p in parts])
        return pd.DataFrame({
            key: years[key].iloc[0], "period": range(1, len(parts) + 1), "first_year": [p["year"].iloc[0] for p in parts],
            "last_year": [p["year"].iloc[-1] for p in parts], "n_years": [len(p) for p in parts], "mean_area_pct": means, "change": means.diff()})

    kind = rows.schema[key].dataType.simpleString()
    return yearly.groupBy(key).applyInPandas(
        divide, f"{key} {kind}, period int, first_year int, last_year int, n_years int, mean_area_pct double, change double"
    ).withColumn("change", F.nanvl("change", F.lit(None)))
