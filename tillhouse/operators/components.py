"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import stored


def _star(edges: DataFrame) -> DataFrame:
    """One step: ties each node's neighbours to the smallest node among them and itself.

    ``edges`` runs from a node to its neighbours (node, near). A node with very many neighbours
    meets only its single minimum in the join, which Spark can split.
    """
    least = edges.groupBy("node").agg(F.min("near").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return edges.join(least, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected edges (a, b); root is the smallest node reachable.

    Alternates large-star and small-star steps, which need rounds in the order of the logarithm
    of the longest path squared, and keeps each round's edges in the checkpoint folder. Loops,
    repeated edges and an empty table are fine; edges with a null end are left out.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).union(
            edges.select(F.col("b").alias("node"), F.col("a").alias("near")))
        large = _star(both).where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b")).distinct()
        down = _star(large.select(F.col("a").alias("node"), F.col("b").alias("near")))
        small = down.select(F.col("near").alias("a"), F.col("least").alias("b")).union(
            down.select(F.col("node").alias("a"), F.col("least").alias("b"))).where("a <> b").distinct()
        edges = stored(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(stars.select("root", "root").distinct())
