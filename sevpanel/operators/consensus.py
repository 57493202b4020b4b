"""Groups on which several clustering runs agree."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def agreed_groups(patterns: Sequence[tuple[int, ...]], least: int) -> list[int]:
    """A group number for each pattern of clusters: patterns that share ``least`` runs are linked, directly or through others."""
    group = list(range(len(patterns)))

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    for i, a in enumerate(patterns):
        for j in range(i):
            if sum(x == y for x, y in zip(a, patterns[j])) >= least:
                group[top(i)] = top(j)
    return [top(i) for i in range(len(patterns))]


def consensus_clusters(runs: DataFrame, key: str, columns: Sequence[str], severity: str, least: int) -> DataFrame:
    """Group entities that at least ``least`` runs put into the same cluster.

    ``runs`` has each entity's cluster in every run (``columns``) and its
    ``severity``. Entities with the same clusters in all runs belong together in
    any case, so only their distinct patterns, at most k to the power of the
    number of runs, are compared. Adds ``consensus_group`` (0 is the least
    severe, ties by smallest key), ``n_areas`` and ``support``, the mean share
    of runs that put an entity together with another one of its group.
    """
    cells = runs.groupBy(*columns).agg(F.count("*").alias("n"), F.sum(severity).alias("total"), F.min(key).alias("first")).collect()
    patterns = [tuple(r[c] for c in columns) for r in cells]
    members: dict[int, list[int]] = {}
    for i, group in enumerate(agreed_groups(patterns, least)):
        members.setdefault(group, []).append(i)

    def rank(own: list[int]) -> tuple[float, int]:
        return sum(cells[i]["total"] for i in own) / sum(cells[i]["n"] for i in own), min(cells[i]["first"] for i in own)

    rows = []
    for number, own in enumerate(sorted(members.values(), key=rank)):
        size = sum(cells[i]["n"] for i in own)
        for i in own:
            together = sum(cells[j]["n"] * sum(x == y for x, y in zip(patterns[i], patterns[j])) for j in own) - len(columns)
            rows.append((*patterns[i], number, size, together / (len(columns) * (size - 1)) if size > 1 else 1.0))
    kinds = ", ".join(f"{c} int" for c in columns)
    groups = runs.sparkSession.createDataFrame(rows, f"{kinds}, consensus_group int, n_areas long, support double")
    return runs.select(key, *columns).join(F.broadcast(groups), list(columns)).select(key, *columns, "consensus_group", "n_areas", "support")
