"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    posexplode,
    struct,
    when,
)

from creditloom.llm.distributed import stored, with_group_aggregates


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    both_directions = array(
        struct(col("high").alias("node"), col("low").alias("neighbour")),
        struct(col("low").alias("node"), col("high").alias("neighbour")),
    )
    min_agg = {"low": (F.min, least("node", "neighbour"))}
    adjacency = with_group_aggregates(
        edges.select(inline(both_directions)), "node", "neighbour", min_agg
    )
    return adjacency.where(col("neighbour") > col("node")).select(
        col("neighbour").alias("high"), "low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    adjacency = with_group_aggregates(
        edges, "high", "low", {"lowest": (F.min, col("low"))}
    )
    source_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return adjacency.select(
        source_node.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        ((F.max("is_high") == 1) & (count("*") > 1)).alias("unsettled")
    )
    return nodes.where("unsettled").count() == 0


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label the nodes of the two-column ``edge_list`` with the minimum node in their connected component.

    Returns ``node`` and ``component`` for each connected node other than the component's minimum. Self-loops,
    duplicate edges and edges with a null endpoint are ignored. The number of iterations grows logarithmically
    with component size. High-degree nodes are salted, and the result of every step is materialized.
    """
    endpoints = [
        greatest(*edge_list.columns).alias("high"),
        least(*edge_list.columns).alias("low"),
    ]
    edges = edge_list.select(*endpoints).where(col("high") > col("low"))
    while True:
        edges = stored(_small_star(stored(_large_star(edges))))
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
