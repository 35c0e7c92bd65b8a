"""Connected components by alternating star contraction (Kiveris et al., 2014).

A chain of n edges converges in about log n iterations rather than n. Each iteration only aggregates and joins
each node's minimum neighbour, salting the roots of large components, so no task holds a full adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from tillhouse.operators.lookup import find_hot_key_hashes, join_lookup
from tillhouse.storage import RollingCheckpoint


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _run_star_contraction(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step on edges with ``high`` > ``low``. ``moved`` flags changed edges."""
    low, min_neighbour = col("low"), col("least")
    large_star_edges = join_lookup(
        edges,
        _find_min_neighbours(edges, "low"),
        ["low"],
        hot=find_hot_key_hashes(edges, ["low"]),
    ).select(
        "high",
        coalesce(min_neighbour, low).alias("low"),
        min_neighbour.isNotNull().alias("moved"),
    )
    return (
        join_lookup(
            large_star_edges,
            _find_min_neighbours(large_star_edges, "high"),
            ["high"],
            hot=find_hot_key_hashes(edges, ["high"]),
        )
        .groupBy(
            when(low == min_neighbour, col("high")).otherwise(low).alias("high"),
            min_neighbour.alias("low"),
        )
        .agg(bool_or(col("moved") | (low != min_neighbour)).alias("moved"))
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the minimum node in its component.

    Root nodes have no row of their own in the result.
    """
    node_columns = edge_list.columns
    edges = edge_list.select(
        greatest(*node_columns).alias("high"), least(*node_columns).alias("low")
    )
    checkpoint = RollingCheckpoint(edge_list.sparkSession, "edges")
    edges, active_edge_count = checkpoint.replace(
        edges.filter(col("high") > col("low"))
    )
    while active_edge_count:
        edges, active_edge_count = checkpoint.replace(
            _run_star_contraction(edges), col("moved")
        )
    return edges.select(col("high").alias("node"), col("low").alias("root"))
