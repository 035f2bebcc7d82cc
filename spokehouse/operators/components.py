"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It converges in few
iterations even on long chains and never increases the edge count. Each step is a per-node minimum and a join,
so a node's adjacency list is never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from spokehouse.operators.joins import lookup_join
from spokehouse.sources.scratch import IterationCheckpointer


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by the component's smallest node.

    ``edges`` has the columns ``a`` and ``b``.
    """
    oriented_edges = edges.where("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    checkpointer = IterationCheckpointer(edges.sparkSession)
    oriented_edges = checkpointer.advance(oriented_edges.distinct())
    while not _is_star_forest(oriented_edges):
        oriented_edges = checkpointer.advance(_small_star(_large_star(oriented_edges)))
    return oriented_edges.selectExpr(
        "explode(array(high, low)) AS node", "low AS component"
    ).distinct()


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(edges, _min_neighbours(edges, "low"), "low")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _min_neighbours(edges, "high"), "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or a leaf attached to exactly one centre."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, is_leaf)")
    nodes = endpoints.groupBy("node").agg(
        expr("sum(is_leaf) > 0 AND count(*) > 1 AS unsettled")
    )
    return nodes.where("unsettled").isEmpty()
