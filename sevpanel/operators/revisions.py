"""Late corrections: pick the winning correction per key and apply it.

A correction is identified by ``revision_id``; a redelivered id is a copy of
the same row. For each (area, week key, level) the correction with the latest
``revised_at`` wins, ties going to the larger ``revision_id``. The winner does
not depend on storage or arrival order, so applying the feed in any batching
gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sevpanel.functions.dates import parse_date_key
from sevpanel.operators.severity import monthly_severity_index
from sevpanel.spec import DEFAULT_SPEC, PanelSpec

REVISION_VALUES = ("revision_id", "revised_at", "source")


def revision_key(spec: PanelSpec = DEFAULT_SPEC) -> list[str]:
    return [spec.entity, spec.date_key, spec.level]


def latest_revisions(revs: DataFrame, spec: PanelSpec = DEFAULT_SPEC, by: Sequence[str] = ()) -> DataFrame:
    """One row per key: the winning correction and the number of distinct ids received.

    ``by`` replaces the key; it must contain the usual one.

    The winner is the maximum of a struct that starts with (revised_at,
    revision_id); Spark keeps a running maximum per key in each partition, so
    a key corrected many times costs one row per partition in the shuffle.
    """
    key = revision_key(spec)
    payload = F.struct(F.col("revised_at"), F.col("revision_id"), F.col("source"),
                       *[F.col(m) for m in spec.measures])
    best = revs.groupBy(*(by or key)).agg(
        F.max(payload).alias("__w"),
        F.count_distinct("revision_id").alias("n_received"),
    )
    return best.select(
        *key, F.col("__w.revision_id").alias("revision_id"), F.col("__w.revised_at").alias("revised_at"),
        F.col("__w.source").alias("source"), *[F.col(f"__w.{m}").alias(m) for m in spec.measures],
        "n_received",
    )


def winners_as_panel_rows(winners: DataFrame, areas: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                          keep: Sequence[str] = ()) -> DataFrame:
    """Winning corrections shaped as clean-panel rows, plus the columns to ``keep``.

    The state comes from the area register, the week key is parsed and the
    population share capped as in cleaning.
    """
    register = areas.select(spec.entity, spec.state)
    pop = F.col(spec.pop_share)
    rows = winners.join(register, spec.entity, "left").select(
        spec.entity, spec.state,
        parse_date_key(F.col(spec.date_key), spec.date_format).alias(spec.date),
        spec.level, spec.share, "area_total",
        F.when(pop > spec.cap, F.lit(float(spec.cap))).otherwise(pop).cast("double").alias(spec.pop_share),
        "pop_total", *keep,
    )
    return rows.select(*spec.clean_columns, *keep)


def apply_winners(clean: DataFrame, rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Replace clean rows that match a winner's key by the winner's row.

    Rows with the same (area, date, level) as a winner are removed by an
    anti-join and the winner rows are added; a winner without a match is
    simply added. A key with a NULL part, such as a malformed week, names no
    row: such a winner replaces only exact copies of itself. Applying the same
    winners again changes nothing.
    """
    keys = [spec.entity, spec.date, spec.level]
    unkeyed = F.greatest(*[F.col(c).isNull() for c in keys])
    matched = [F.col(c) if c in keys else F.when(unkeyed, F.col(c)) for c in rows.columns]
    won = rows.select(*[m.alias(f"__{c}") for m, c in zip(matched, rows.columns)]).distinct()
    same = [m.eqNullSafe(F.col(f"__{c}")) for m, c in zip(matched, rows.columns)]
    return clean.join(won, reduce(and_, same), "left_anti").unionByName(rows)


def apply_revisions(clean: DataFrame, revs: DataFrame, areas: DataFrame,
                    spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The clean panel with the winning corrections applied."""
    winners = latest_revisions(revs, spec)
    return apply_winners(clean, winners_as_panel_rows(winners, areas, spec), spec)


def revision_impact(clean: DataFrame, revs: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Monthly severity index before and after the corrections, for the months they touch.

    Only these months' panel rows are aggregated. Corrections with a malformed
    week are left out. ``n_corrected`` counts distinct (week, level) keys; an
    index is NULL where the entity has no row that month.
    """
    month = [spec.entity, "year", "month"]
    needed = [spec.entity, spec.date, spec.level, spec.share]
    rows = latest_revisions(revs, spec).withColumn(spec.date, parse_date_key(F.col(spec.date_key), spec.date_format))
    rows = rows.where(F.col(spec.date).isNotNull()).select(*needed)
    dated = [F.year(spec.date).alias("year"), F.month(spec.date).alias("month")]
    touched = rows.select(spec.entity, *dated).groupBy(*month).agg(F.count("*").alias("n_corrected"))
    panel = clean.select(*needed, *dated).join(touched, month, "left_semi").select(*needed)

    def index(of: DataFrame, name: str) -> DataFrame:
        return monthly_severity_index(of, spec).select(*month, F.col("severity_index").alias(name))

    both = touched.join(index(panel, "index_before"), month, "left").join(
        index(apply_winners(panel, rows, spec), "index_after"), month, "left")
    change = F.round(F.col("index_after") - F.col("index_before"), 6) + F.lit(0.0)
    return both.select(*month, "n_corrected", "index_before", "index_after", change.alias("change"))
