"""Connected components using alternating large-star and small-star steps.

The algorithm follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
takes at most O(log^2 n) iterations regardless of path length and never increases the edge count.
Neighbours are only aggregated with `min`, so high-degree nodes are not a bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from ticket_marts.operators.joins import lookup
from ticket_marts.storage.scratch import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-isolated `node` in an edge list with its `component` (minimum node id)."""
    edges = df.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = materialize(edges.distinct(), "components")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct(), "components")
    endpoints = explode(array("high", "low"))
    return edges.select(
        endpoints.alias("node"), col("low").alias("component")
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, "low").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return lookup(edges, _min_neighbours(edges), "high").select(
        new_high.alias("high"), col("least").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("side", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.min("side").alias("side")
    )
    return degrees.filter((col("side") == 0) & (col("degree") > 1)).isEmpty()
