"""Connected components of an undirected graph held as an edge DataFrame.

Alternating "large-star" and "small-star" rounds (Kiveris et al., 2014)
turn every component into a star around its smallest node in O(log^2 n)
rounds.  Each round is a grouped minimum and a join, both partitioned by
node.  The minima are written before the join: only then does adaptive execution
split a node with a very large neighbourhood over several tasks.  Edges are checkpointed after
every round so lineage stays short and a lost executor recomputes one
round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.session import checkpoint_root


def _clean(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("a") != F.col("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")).checkpoint()
    return _clean(both.join(low, "u").filter(F.col("v") > F.col("u"))
                  .select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    low = oriented.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")).checkpoint()
    leaves = oriented.join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    centres = low.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return _clean(leaves.unionByName(centres))


def _is_star_forest(edges: DataFrame) -> bool:
    """Every edge joins a leaf to its component's smallest node."""
    leaves = edges.select(F.col("a").alias("n"))
    centres = edges.select(F.col("b").alias("n")).distinct()
    both_roles = leaves.join(centres, "n", "left_semi").limit(1).count()
    if both_roles:
        return False
    per_leaf = edges.groupBy("a").agg(F.count(F.lit(1)).alias("k")).filter(F.col("k") > 1).limit(1).count()
    return per_leaf == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component``: each node of ``edges(a, b)`` with the smallest
    node of its component (string order)."""
    checkpoint_root(edges.sparkSession)
    e = _clean(edges.select(F.col("a").cast("string").alias("a"), F.col("b").cast("string").alias("b")))
    e = e.checkpoint(eager=True)
    while not _is_star_forest(e):
        e = _small_star(_large_star(e)).checkpoint(eager=True)
    leaves = e.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = e.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return leaves.unionByName(centres)
