"""Graph algorithms over edge DataFrames, by iterated joins.

Each round is one join and one aggregation; lineage is cut with a reliable
checkpoint every round so plans stay small and a lost executor recomputes
only the current round. The number of rounds is bounded by the longest
shortest path (diameter) of the graph, which is small for the job graphs and
proximity graphs these are used on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkload.session import cut_lineage


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node on an edge, where ``component`` is
    the smallest node id of its connected component (edges are undirected)."""
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
    both = e.union(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    both = cut_lineage(both)
    labels = cut_lineage(
        both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("label")).withColumnRenamed("u", "node")
    )
    while True:
        # Each node takes the smallest label among itself and its neighbours.
        offered = both.join(labels.withColumnRenamed("node", "u"), "u").select(
            F.col("v").alias("node"), "label"
        )
        new = (
            labels.unionByName(offered)
            .groupBy("node")
            .agg(F.min("label").alias("label"))
        )
        new = cut_lineage(new)
        changed = (
            new.join(labels.withColumnRenamed("label", "_old"), "node")
            .where(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = new
        if changed == 0:
            break
    return labels.withColumnRenamed("label", "component")


def reachability(edges: DataFrame, sources: DataFrame | None = None) -> DataFrame:
    """Transitive closure of directed edges ``(graph, u, v)`` within each graph:
    ``(graph, src, dst, depth)`` for every node ``dst`` reachable from ``src``
    by one or more edges, with the fewest edges ``depth``. With ``sources``
    ``(graph, src)``, only paths from those nodes are followed.

    Semi-naive evaluation: each round extends only the pairs found in the
    previous round by one edge."""
    base = edges.select("graph", F.col("u").alias("src"), F.col("v").alias("dst")).distinct()
    base = cut_lineage(base.withColumn("depth", F.lit(1)))
    closure = base if sources is None else cut_lineage(base.join(sources, ["graph", "src"], "left_semi"))
    frontier = closure
    while True:
        step = frontier.join(
            base.select("graph", F.col("src").alias("dst"), F.col("dst").alias("_next")), ["graph", "dst"]
        ).select("graph", "src", F.col("_next").alias("dst"), (F.col("depth") + 1).alias("depth"))
        fresh = step.join(closure.select("graph", "src", "dst"), ["graph", "src", "dst"], "left_anti")
        fresh = cut_lineage(fresh.groupBy("graph", "src", "dst").agg(F.min("depth").alias("depth")))
        if fresh.limit(1).count() == 0:
            break
        closure = cut_lineage(closure.unionByName(fresh))
        frontier = fresh
    return closure


def cyclic_graphs(edges: DataFrame) -> DataFrame:
    """``(graph)`` for each graph whose directed edges ``(graph, u, v)`` hold a cycle.

    Edges from nodes that nothing leads to are taken away until none is left to
    take; only cycles and what follows them remain."""
    left, before = cut_lineage(edges.select("graph", "u", "v").distinct()), None
    while (count := left.count()) not in (0, before):
        before = count
        entered = left.select("graph", F.col("v").alias("u")).distinct()
        left = cut_lineage(left.join(entered, ["graph", "u"], "left_semi"))
    return left.select("graph").distinct()
