"""Distributed union-find: label every node of an edge list with the smallest node it can reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqlake.llm.common import stored


def _hung_on_minimum(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Give every node's neighbours the smallest node of its neighbourhood.

    With ``larger_only`` each node passes its minimum to larger neighbours; otherwise each node hangs itself
    and its smaller neighbours on the smallest. The minima are written first: then both sides of the join
    are shuffled for it, and Spark can split the partition of a node with very many neighbours.
    """
    if larger_only:
        near = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges
    least = stored(near.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")), "components")
    least = least.withColumn("m", F.least("node", "m"))
    passed = near.join(least, near["a"] == least["node"]).select("a", "b", "m")
    if larger_only:
        hung = passed.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        hung = passed.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("node", "m"))
    return hung.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` of longs to ``(node, component)``, component being the smallest reachable node.

    Alternates the two star operations until the edges no longer change; each pass about halves the depth of
    the trees. Loops, repeated edges and edges with a null end are ignored; a node without edges is not returned.
    """
    now = edges.select(F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b"))
    now = stored(now.where("a != b").distinct(), "components")
    state = None
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == state or not found[0]:
            break
        state = tuple(found)
        now = stored(_hung_on_minimum(_hung_on_minimum(now, True), False), "components")
    members = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(now.select("b", "b").distinct())
