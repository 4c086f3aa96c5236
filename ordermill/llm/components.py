"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. The number of edges
never grows, and paths shorten by a constant factor in every iteration. Neighbours are only
aggregated or joined, never collected, so the algorithm tolerates skew from high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup_join
from ordermill.sources.scratch import stage_dataframe, stage_with_stats


def connected_components(id_pairs: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node, where root is its component's minimum id."""
    endpoints = id_pairs.toDF("a", "b").where("a <> b")
    edges = stage_dataframe(
        endpoints.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
    )
    while (non_star_nodes := stage_with_stats(_find_non_star_nodes(edges))).rows:
        joined = lookup_join(edges, non_star_nodes, ["root"])
        edges = stage_dataframe(
            _apply_small_star(
                joined.selectExpr("node", "coalesce(least, root) AS root")
            )
        )
    return edges


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that are neither a star's centre nor a leaf, with their minimum neighbour."""
    symmetric_edges = edges.select("root", "node").union(edges.select("node", "root"))
    neighbour_stats = symmetric_edges.groupBy("root").agg(
        F.min("node").alias("least"), F.count("*").alias("n")
    )
    return neighbour_stats.where("least < root AND n > 1").select("root", "least")


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    root_bounds = edges.groupBy("node").agg(
        F.min("root").alias("least"), F.max("root").alias("most")
    )
    multi_root_nodes = root_bounds.where("least < most").select("node", "least")
    return (
        lookup_join(edges, multi_root_nodes, ["node"])
        .selectExpr(
            "if(root > least, root, node) AS node", "coalesce(least, root) AS root"
        )
        .distinct()
    )
