"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Long paths shorten geometrically, the number of edges never grows, and a node's neighbours are aggregated
with ``min`` instead of being collected. Edges are directed from the ``high`` to the ``low`` node id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginmill.operators.joins import lookup_join
from marginmill.scratch import make_iteration_materializer


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to the lowest id among the node and its neighbours."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, "low", "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest id among them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    edges_with_min = lookup_join(edges, _lowest_neighbours(edges), "high")
    return edges_with_min.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a lower neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.sum("is_high").alias("downward")
    )
    return degrees.filter("downward > 0 AND edges > 1").isEmpty()


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Label each ``node`` that is connected to another with its ``component``, the lowest reachable id."""
    checkpoint = make_iteration_materializer(input_edges.sparkSession)
    edges = checkpoint(
        input_edges.select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        ).filter("high != low")
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    roots = edges.select("low", "low").distinct()
    return edges.union(roots).toDF("node", "component")
