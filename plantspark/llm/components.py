"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. Each step is a min aggregation
with map-side combine, followed by a join. The minima are rebalanced to give the join its own shuffle,
so Spark can split skewed partitions and no single task receives all neighbours of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantspark.sources.scratch import checkpoint


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    min_parents = edges.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("smallest")
    )
    joined = edges.join(min_parents.hint("rebalance"), "parent", "left")
    return joined.select("node", F.coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    parent = F.col("parent")
    child = F.when(parent == F.col("smallest"), F.col("node")).otherwise(parent)
    joined = edges.join(min_parents.hint("rebalance"), "node")
    return joined.select(child.alias("node"), F.col("smallest").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = edges.select("node").union(edges.select("parent").distinct())
    return endpoints.groupBy("node").count().filter(F.col("count") > 1).count() == 0


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Roots themselves have no row in the result.
    """
    parent_edges = edges.select(
        F.greatest(*edges.columns).alias("node"),
        F.least(*edges.columns).alias("parent"),
    )
    parent_edges = checkpoint(
        parent_edges.filter(F.col("node") != F.col("parent")).distinct()
    )
    while not _is_star_forest(parent_edges):
        parent_edges = checkpoint(_small_star(_large_star(parent_edges)).distinct())
    return parent_edges.withColumnRenamed("parent", "root")
