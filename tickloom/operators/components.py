"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). In
practice it converges in a logarithmic number of iterations, even on a path graph, and it never
increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from tickloom.sources.reuse import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum, given edges ``(high, low)`` with ``high > low``.

    The result has the same two columns, and no row for the minimum nodes themselves.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _min_lower_neighbour(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_column)).agg(
        F.min("low").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it is smaller."""
    joined = edges.join(materialize(_min_lower_neighbour(edges, "low")), "low", "left")
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    joined = edges.join(materialize(_min_lower_neighbour(edges, "high")), "high")
    node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(node.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a lower neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees.filter((col("is_high") == 1) & (col("edges") > 1)).isEmpty()
