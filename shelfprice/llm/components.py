"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each node's minimum neighbour is aggregated and joined back to its edges. Adjacency lists are never
materialized, and adaptive query execution can split partitions skewed by high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from shelfprice.operators.joins import lookup_join
from shelfprice.session import checkpointed


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (``id``, ``root``), return each ``id`` with its component's minimum as ``root``.

    The minimum id of each component has no row of its own.
    """
    oriented_edges = input_edges.filter(col("id") != col("root")).select(
        greatest("id", "root").alias("id"), least("id", "root").alias("root")
    )
    edges = checkpointed(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpointed(_apply_small_star(_apply_large_star(edges)).distinct())
    return edges


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("id", "root")
    joined_df = lookup_join(edges, min_neighbours, ["root"])
    return joined_df.select("id", coalesce("lowest", "root").alias("root"))


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_id = when(col("root") == col("lowest"), col("id")).otherwise(col("root"))
    joined_df = lookup_join(edges, _get_min_neighbours(edges), ["id"], "inner")
    return joined_df.select(source_id.alias("id"), col("lowest").alias("root"))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("id").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(posexplode(array("root", "id")).alias("points", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return nodes.filter((col("points") == 1) & (col("edges") > 1)).isEmpty()
