"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

The iteration count grows with the logarithm of a component's size, not with its diameter. Each iteration uses min
aggregations and joins that Spark can split, so a high-degree node's neighbors are never collected in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from tillsight.llm.frames import stored
from tillsight.operators.joins import skew_aware_join


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` rows for a graph of ``(node, other)`` edges.

    Each component is identified by its smallest node, which has no row of its own.
    """
    oriented_df = input_edges_df.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    edges_df = stored(oriented_df.filter(col("node") != col("other")).distinct())
    while not _is_star_forest(edges_df):
        edges_df = stored(_small_star(stored(_large_star(edges_df))))
    return edges_df.withColumnRenamed("other", "component")


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.union(edges_df.select("other", "node"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    node_stats_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(F.min("other").alias("least"), count("*").alias("degree"))
    )
    return (
        node_stats_df.filter((col("least") < col("node")) & (col("degree") > 1)).count()
        == 0
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of that node and its neighbors."""
    min_neighbors_df = edges_df.groupBy(col("node").alias("centre")).agg(
        F.min("other").alias("least")
    )
    joined_df = skew_aware_join(
        edges_df.withColumnRenamed("other", "centre"),
        min_neighbors_df,
        "centre",
        how="left",
    )
    return joined_df.select("node", coalesce("least", "centre").alias("other"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    joined_df = skew_aware_join(
        edges_df, edges_df.groupBy("node").agg(F.min("other").alias("least")), "node"
    )
    leaf = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    return joined_df.select(leaf.alias("node"), col("least").alias("other")).distinct()
