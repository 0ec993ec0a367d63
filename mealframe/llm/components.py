"""Connected components of a graph held as a table of edges.

The graph never leaves the executors: each round replaces edges by edges to the
smallest neighbour, in a few joins and map-side combined minima, until every
node points straight at the smallest node it can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealframe.sources.tables import cut_lineage


def _is_settled(edges: DataFrame) -> bool:
    """True when every node has one edge, to a node that has none of its own."""
    many = edges.groupBy("node").count().where("count > 1").select("node")
    chained = edges.join(edges.select(F.col("node").alias("root")), "root", "left_semi").select("node")
    return many.unionByName(chained).isEmpty()


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them and the node itself.

    With `larger_only`, a node's larger neighbours move and the node is reached
    from either end of an edge; otherwise its smaller neighbours and itself move.
    """
    ends = edges.select(F.col("node").alias("at"), F.col("root").alias("near"))
    if larger_only:
        ends = ends.unionByName(edges.select(F.col("root").alias("at"), F.col("node").alias("near")))
    least = ends.groupBy("at").agg(F.min("near").alias("least")).select(
        "at", F.least("at", "least").alias("least"))
    linked = ends.join(least, "at")
    if larger_only:
        moved = linked.where("near > at").select(F.col("near").alias("node"), F.col("least").alias("root"))
    else:
        moved = linked.select(F.col("near").alias("node"), F.col("least").alias("root")).unionByName(
            least.select(F.col("at").alias("node"), F.col("least").alias("root")))
    return moved.where("node > root").distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """One row per node that has an edge: `node` and `root`, its smallest reachable node.

    Self-loops, repeated edges and edges with a null end add nothing. A node
    that is its own root is returned too. An empty table gives an empty table.
    """
    settled = cut_lineage(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "edges")
    while not _is_settled(settled):
        settled = cut_lineage(
            _towards_smallest(_towards_smallest(settled, larger_only=True), larger_only=False), "edges")
    return settled.unionByName(settled.select(F.col("root").alias("node"), "root").distinct())
