"""Every value the panel has had, with the time for which it was known."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sevpanel.operators.revisions import latest_revisions, revision_key, winners_as_panel_rows
from sevpanel.spec import DEFAULT_SPEC, PanelSpec


def panel_history(clean: DataFrame, revs: DataFrame, areas: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Clean-panel rows and all corrections, each with ``known_from`` and ``known_to``.

    An original row is known from the start (NULL) until the first correction
    of its (area, week, level), a correction from its ``revised_at`` until the
    next one; the values in force have a NULL ``known_to``. Of corrections
    issued at the same time the largest ``revision_id`` counts, so neither
    redelivery nor arrival order changes anything.
    """
    issued = latest_revisions(revs, spec, by=[*revision_key(spec), "revised_at"])
    # A key's window holds its own corrections only.
    later = F.lead("revised_at").over(Window.partitionBy(*revision_key(spec)).orderBy("revised_at"))
    rows = winners_as_panel_rows(issued.withColumns({"known_from": F.col("revised_at"), "known_to": later}), areas, spec,
                                 keep=["known_from", "known_to"])
    key = [spec.entity, spec.date, spec.level]
    first = rows.groupBy(*key).agg(F.min("known_from").alias("known_to"))
    original = clean.join(first, key, "left").select(*spec.clean_columns, F.lit(None).cast("timestamp").alias("known_from"), "known_to")
    return original.unionByName(rows)


def known_at(history: DataFrame, when: datetime | None = None, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The panel as it was known at a time, or as it is now."""
    if when is None:
        return history.where(F.col("known_to").isNull()).select(*spec.clean_columns)
    begun = F.col("known_from").isNull() | (F.col("known_from") <= F.lit(when))
    return history.where(begun & (F.col("known_to").isNull() | (F.col("known_to") > F.lit(when)))).select(*spec.clean_columns)
