"""Connected components of an undirected graph given as an edge DataFrame.

Uses the alternating large-star / small-star algorithm of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): every round is a
few aggregations and joins keyed by node id, and the number of rounds grows with
``log^2`` of the graph size. The neighbours of one node, which may be a whole
component, are spread over tasks by salted joins.
Each round's edge set is checkpointed into the shared checkpoint folder to
cut the lineage (and so a lost executor only costs the current round).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deposit_analytics.operators.joins import lookup_join


def _canonical(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Undirected edges as distinct (lo, hi) pairs with lo < hi."""
    return (edges.select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi"))
            .where(F.col("lo") < F.col("hi"))
            .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
        edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    larger = both.where(F.col("v") > F.col("u"))
    return _canonical(lookup_join(larger, smallest, "u", how="inner"), "v", "m")


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    smallest = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = down.join(smallest, "u")
    return _canonical(linked.select("v", "m").unionByName(
        smallest.select(F.col("u").alias("v"), "m")), "v", "m")


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every component is a star centred on its smallest node."""
    centres = edges.select(F.col("lo").alias("node")).distinct()
    leaves = edges.groupBy(F.col("hi").alias("node")).agg(F.count(F.lit(1)).alias("links"))
    two_parents = leaves.where(F.col("links") > 1).limit(1).count()
    centre_is_leaf = centres.join(leaves, "node", "left_semi").limit(1).count()
    return two_parents == 0 and centre_is_leaf == 0


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` (the smallest node id of its component) for every
    node that has at least one edge to a different node."""
    current = _canonical(edges, src, dst).checkpoint()
    while not _is_star_forest(current):
        current = _small_star(_large_star(current)).checkpoint()
    leaves = current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    centres = current.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return leaves.unionByName(centres)
