"""Connected components of a link table, found by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossguard.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component is its smallest node.

    Each round hangs every node's neighbours, then every node itself, below the
    smallest neighbour. Chains shrink by a constant factor a round and no row
    ever holds a node's whole neighbourhood, so a hub with many links is only a
    key of a partial aggregate.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a != b").distinct())
    nodes = materialize(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    while not edges.isEmpty():
        stars = _to_smallest(edges, both_ways=True)
        smaller = materialize(_to_smallest(stars, both_ways=False))
        if _is_done(smaller):
            edges = smaller
            break
        edges = smaller
    return nodes.join(edges.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component"))


def _to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link neighbours to the smallest node around their hub.

    Both ways: every node is a hub and its larger neighbours move. One way: a
    node's smaller neighbours, and the node itself, move.
    """
    near = edges.select(F.col("a").alias("hub"), F.col("b").alias("near"))
    if both_ways:
        near = near.union(edges.select("b", "a"))
    least = near.groupBy("hub").agg(F.least("hub", F.min("near")).alias("least"))
    joined = near.join(least, "hub")
    moved = (joined.where("near > hub") if both_ways else joined.where("near != least")).select(
        F.col("near").alias("a"), F.col("least").alias("b"))
    if not both_ways:
        moved = moved.union(least.select("hub", "least"))
    return moved.where("a != b").distinct()


def _is_done(edges: DataFrame) -> bool:
    """True once every node hangs directly below a root: one link each, and no root has one."""
    return (edges.groupBy("a").count().where("count > 1").isEmpty()
            and edges.join(edges.select(F.col("b").alias("a")).distinct(), "a", "left_semi").isEmpty())
