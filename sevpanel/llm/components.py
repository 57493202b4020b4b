"""Connected components of very large graphs, by local contraction.

Every round each node points to the neighbour (or itself) that comes first in
a fresh pseudo-random order, and the edges move up to the nodes pointed to. A
round removes a constant share of the nodes on average, whatever the shape of
the graph, so long chains take a logarithmic number of rounds too. Each round
is two aggregates and joins on single nodes; nothing is gathered per
component, and no edge or label passes through the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sevpanel.session import work_root


def fixed(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder, so that later steps neither repeat nor lose them."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _order(node: Column, turn: int) -> Column:
    return F.struct(F.xxhash64(node, F.lit(turn)).alias("at"), node.alias("node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` for every node of an edge table ``a``, ``b``.

    Nodes of one component share a root, itself one of its nodes. Loops and
    repeated or reversed edges change nothing; edges with a null end are
    ignored. An empty table gives an empty result.
    """
    edges = fixed(edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL"))
    steps: list[DataFrame] = []
    while not steps or not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = both.groupBy(F.col("a").alias("node")).agg(F.min(_order(F.col("b"), len(steps))).alias("least"))
        step = step.select("node", F.least("least", _order(F.col("node"), len(steps)))["node"].alias("root"))
        steps.append(fixed(step))
        ups = [steps[-1].select(F.col("node").alias(x), F.col("root").alias(f"{x}_up")) for x in ("a", "b")]
        moved = edges.where("a <> b").join(ups[0], "a").join(ups[1], "b").where("a_up <> b_up")
        edges = fixed(moved.select(F.least("a_up", "b_up").alias("a"), F.greatest("a_up", "b_up").alias("b")).distinct())

    def follow(labels: DataFrame, step: DataFrame) -> DataFrame:
        """Labels of a round's nodes from those of the nodes they pointed to, which may have no edges left."""
        later = labels.select(F.col("node").alias("root"), F.col("root").alias("last"))
        return step.join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))

    return reduce(follow, reversed(steps[:-1]), steps[-1])
