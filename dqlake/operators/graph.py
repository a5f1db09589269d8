"""Flow graphs for charts: node totals, longest-path stages, cycles.

Graphs here are small derived tables (nodes are code values, links are
distinct pairs of them), but every step is still a DataFrame job. Longest
paths are found by repeated relaxation joins over the links (one round per
layer), with the frontier checkpointed to the shared folder every few rounds
so lineage stays short; a graph whose frontier is still non-empty after
|V| rounds has a cycle and is refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqlake.session import ensure_checkpoint_dir


class CycleError(ValueError):
    """The graph has a directed cycle, so no flow chart can be drawn."""


def flag_links(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Links with ``source_known`` / ``target_known`` flags (both ends resolved by name)."""
    n = nodes.select(F.col("node").alias("n"))
    return (
        links.join(n.withColumn("source_known", F.lit(True)), links["source"] == F.col("n"), "left").drop("n")
        .join(n.withColumn("target_known", F.lit(True)), F.col("target") == F.col("n"), "left").drop("n")
        .select("source", "target", "value",
                F.coalesce("source_known", F.lit(False)).alias("source_known"),
                F.coalesce("target_known", F.lit(False)).alias("target_known"))
    )


def node_values(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """A node's value is the larger of its inflow and outflow sums."""
    inflow = links.groupBy(F.col("target").alias("node")).agg(F.sum("value").alias("inflow"))
    outflow = links.groupBy(F.col("source").alias("node")).agg(F.sum("value").alias("outflow"))
    return nodes.join(inflow, "node", "left").join(outflow, "node", "left").select(
        "node", F.greatest(F.coalesce("inflow", F.lit(0)), F.coalesce("outflow", F.lit(0))).alias("value")
    )


def longest_from_sources(nodes: DataFrame, edges: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """(node, dist): the longest path, in links, from any node without inflow.

    ``edges`` are distinct (src, dst) pairs. Raises ``CycleError`` on a cycle.
    """
    spark = nodes.sparkSession
    e = edges.select("src", "dst").distinct()
    n_nodes = nodes.count()
    has_in = e.select(F.col("dst").alias("node")).distinct()
    dist = nodes.select("node").join(has_in, "node", "left_anti").withColumn("dist", F.lit(0))
    frontier = dist
    best = dist
    rounds = 0
    while True:
        step = frontier.join(e, frontier["node"] == e["src"]).select(F.col("dst").alias("node"), (F.col("dist") + 1).alias("dist")) \
            .groupBy("node").agg(F.max("dist").alias("dist"))
        if rounds % checkpoint_every == checkpoint_every - 1:
            ensure_checkpoint_dir(spark)
            step = step.checkpoint()
        if step.isEmpty():
            break
        rounds += 1
        if rounds > n_nodes:
            raise CycleError("the graph has a directed cycle")
        best = best.unionByName(step).groupBy("node").agg(F.max("dist").alias("dist"))
        frontier = step
    # In a DAG every node is reachable from a node without inflow; nodes that are not
    # sit on or behind a cycle.
    if not nodes.select("node").join(best, "node", "left_anti").isEmpty():
        raise CycleError("the graph has a directed cycle")
    return nodes.select("node").join(best, "node", "left").select("node", F.coalesce("dist", F.lit(0)).cast("int").alias("dist"))


def stages(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """depth, height and the left/right/justify/center stage of every node."""
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    # Every relaxation round reads the nodes and links again: materialise them once.
    nodes = nodes.select("node").checkpoint(eager=True)
    e = links.select(F.col("source").alias("src"), F.col("target").alias("dst")).distinct().checkpoint(eager=True)
    depth = longest_from_sources(nodes, e).withColumnRenamed("dist", "depth")
    rev = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    height = longest_from_sources(nodes, rev).withColumnRenamed("dist", "height")
    has_in = e.select(F.col("dst").alias("node")).distinct().withColumn("has_in", F.lit(True))
    has_out = e.select(F.col("src").alias("node")).distinct().withColumn("has_out", F.lit(True))
    min_target_depth = e.join(depth.select(F.col("node").alias("dst"), "depth"), "dst").groupBy(F.col("src").alias("node")) \
        .agg(F.min("depth").alias("min_t"))
    g = depth.join(height, "node").join(has_in, "node", "left").join(has_out, "node", "left") \
        .join(min_target_depth, "node", "left")
    d_max = g.agg(F.max("depth").alias("D"))
    g = g.crossJoin(d_max)  # one-row aggregate
    return g.select(
        "node", "depth", "height",
        F.col("depth").alias("left"),
        (F.col("D") - F.col("height")).cast("int").alias("right"),
        F.when(F.col("has_out").isNull(), F.col("D")).otherwise(F.col("depth")).cast("int").alias("justify"),
        F.when(F.col("has_in").isNotNull(), F.col("depth"))
        .when(F.col("min_t").isNotNull(), F.col("min_t") - 1)
        .otherwise(F.lit(0)).cast("int").alias("center"),
    )


def reachability(edges: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """(src, dst) pairs with a directed path from src to dst, by repeated joins to a fixed point."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = edges.select("src", "dst").distinct().checkpoint(eager=True)
    reach = e
    n = reach.count()
    rounds = 0
    while True:
        nxt = reach.join(e.select(F.col("src").alias("mid"), F.col("dst").alias("nd")), reach["dst"] == F.col("mid")) \
            .select("src", F.col("nd").alias("dst"))
        reach2 = reach.unionByName(nxt).distinct()
        rounds += 1
        if rounds % checkpoint_every == 0:
            ensure_checkpoint_dir(spark)
            reach2 = reach2.checkpoint()
        n2 = reach2.count()
        reach = reach2
        if n2 == n:
            return reach
        n = n2


def strongly_connected(edges: DataFrame) -> DataFrame:
    """Nodes lying on a directed cycle: (node, component, size, links).

    ``component`` is the smallest node of the strongly connected component,
    ``links`` the number of distinct links inside it.
    """
    e = edges.select("src", "dst").distinct()
    r = reachability(e)
    back = r.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(True).alias("mutual"))
    mutual = r.join(back, ["src", "dst"]).select(F.col("src").alias("node"), F.col("dst").alias("other"))
    on_cycle = mutual.where(F.col("node") == F.col("other")).select("node").distinct()
    comp = mutual.join(on_cycle, "node", "left_semi").groupBy("node").agg(
        F.min("other").alias("component"), F.count_distinct("other").cast("int").alias("size")
    )
    inner = e.join(comp.select(F.col("node").alias("src"), F.col("component").alias("c1")), "src") \
        .join(comp.select(F.col("node").alias("dst"), F.col("component").alias("c2")), "dst") \
        .where(F.col("c1") == F.col("c2")).groupBy(F.col("c1").alias("component")).agg(F.count(F.lit(1)).alias("links"))
    return comp.join(inner, "component", "left").select(
        "node", "component", "size", F.coalesce("links", F.lit(0)).cast("bigint").alias("links")
    )
