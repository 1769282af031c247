"""Connected components of a graph held as an edge DataFrame.

The alternating large-star / small-star algorithm (Kiveris, Lattanzi,
Mirrokni, Rastogi, Vassilvitskii, "Connected Components in MapReduce and
Beyond", SoCC 2014) rewires edges so that every node ends up pointing at the
smallest node of its component, in O(log^2 n) rounds. Each round is a
grouped minimum and a join, so the work is spread over all tasks however
large a component is; the edge set is checkpointed each round to keep the
plan short, and only one number per round (changed edges) reaches the
driver.

Nodes are identified by a group (e.g. network type and quarter) plus a
``long`` id; components never cross groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilescope.session import ensure_checkpoint_dir


def _both_ways(edges: DataFrame, group: list[str]) -> DataFrame:
    return edges.select(*group, "a", "b").unionByName(
        edges.select(*group, F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame, group: list[str]) -> DataFrame:
    adj = _both_ways(edges, group)
    low = adj.groupBy(*group, "a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return (adj.where(F.col("b") > F.col("a")).join(low, [*group, "a"])
            .select(*group, F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame, group: list[str]) -> DataFrame:
    adj = _both_ways(edges, group).where(F.col("b") < F.col("a"))
    low = adj.groupBy(*group, "a").agg(F.min("b").alias("m"))
    spokes = adj.join(low, [*group, "a"]).select(*group, F.col("b").alias("a"), F.col("m").alias("b"))
    centre = low.select(*group, "a", F.col("m").alias("b"))
    return spokes.unionByName(centre).where(F.col("a") != F.col("b")).distinct()


def _canonical(edges: DataFrame, group: list[str]) -> DataFrame:
    return edges.select(*group, F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def component_labels(nodes: DataFrame, edges: DataFrame, group: list[str]) -> DataFrame:
    """``nodes`` (group, node) and undirected ``edges`` (group, a, b) to
    (group, node, label), the label being the smallest node of the node's
    component."""
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    cur = _canonical(edges, group).checkpoint(eager=True)
    while True:
        nxt = _canonical(_small_star(_large_star(cur, group), group), group).checkpoint(eager=True)
        changed = nxt.exceptAll(cur).count() + cur.exceptAll(nxt).count()
        cur = nxt
        if changed == 0:
            break
    # At convergence every node but the smallest points at the smallest.
    pointers = cur.select(*group, F.col("a").alias("node"), F.col("b").alias("label"))
    return (nodes.select(*group, "node").distinct().join(pointers, [*group, "node"], "left")
            .select(*group, "node", F.coalesce(F.col("label"), F.col("node")).alias("label")))
