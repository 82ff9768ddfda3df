"""Compute connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Neither step increases
the edge count, and each iteration halves a path, so long paths need only logarithmically many iterations.
Adjacency lists are never collected, so nodes may have arbitrarily high degree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from pawledger.operators.skew import with_group_aggregates
from pawledger.session import materialize_to_parquet


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Given a two-column edge list, label each ``node`` with the smallest node in its ``component``.

    The smallest node of each component has no row of its own.
    """
    node_columns = edge_list.columns
    oriented_edges = edge_list.select(
        greatest(*node_columns).alias("high"), least(*node_columns).alias("low")
    )
    edges = materialize_to_parquet(oriented_edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = materialize_to_parquet(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    edges_with_min = with_group_aggregates(
        edges,
        "low",
        "high",
        F.min("lower").alias("lowest"),
        others=edges.toDF("low", "lower"),
    )
    return edges_with_min.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    edges_with_min = with_group_aggregates(
        edges, "high", "low", F.min("low").alias("lowest")
    )
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return edges_with_min.select(
        new_high.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), bool_or(col("end") == "high").alias("is_leaf")
    )
    return degrees.filter("is_leaf AND links > 1").isEmpty()
