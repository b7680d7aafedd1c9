"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It never increases
the edge count, needs only aggregations and joins, and roughly halves path lengths in each iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tillworks.operators.frames import materialize
from tillworks.operators.joins import join_dimension


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column undirected edge list to its ``root``, the minimum node in its component.

    Root nodes have no row of their own.
    """
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    oriented_edges = materialize(
        oriented_edges.filter(col("high") != col("low")).distinct()
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)))
    return oriented_edges.toDF("node", "root")


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_dimension(edges, _find_min_neighbours(edges, "low"), ["low"])
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = join_dimension(
        edges, _find_min_neighbours(edges, "high"), ["high"], "inner"
    )
    source_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(
        source_node.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or(col("end") == "high").alias("is_leaf")
    )
    return degrees.filter(col("is_leaf") & (col("degree") > 1)).isEmpty()
