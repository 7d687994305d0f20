"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A path of n nodes takes
about log n iterations, the edge count never grows, and no node's adjacency list is ever collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.operators.keyed import lookup_join
from vendaval.session import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own."""
    graph = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    graph = materialize(graph.where(F.col("node") != F.col("root")).distinct(), "links")
    while not _has_converged(graph):
        graph = materialize(_small_star(_large_star(graph)), "links")
    return graph


def _with_lowest_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    min_neighbours = edges.groupBy(F.col("node").alias(endpoint_col)).agg(
        F.min("root").alias("lowest")
    )
    return lookup_join(edges, min_neighbours, endpoint_col)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    rewired = _with_lowest_neighbour(edges, "root").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )
    return rewired.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour, and reconnect its other smaller neighbours to that neighbour."""
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        _with_lowest_neighbour(edges, "node")
        .select(node.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another root."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "id")
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("links"),
        F.bool_or(F.col("role") == "node").alias("has_root"),
    )
    return degrees.where(F.col("has_root") & (F.col("links") > 1)).isEmpty()
