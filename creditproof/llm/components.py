"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, stack, when

from creditproof.operators.joins import with_group_minimum
from creditproof.sources.workspace import write_temp_table


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in the ``(high, low)`` edges; ``root`` is the component minimum.

    The edge count never grows, the number of iterations is roughly logarithmic even for chains, and each iteration
    is checkpointed to the shared directory. No task has to hold all of a node's neighbours.
    """
    edges = write_temp_table(edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        edges = write_temp_table(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return nodes.filter("least < node AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    with_min = with_group_minimum(
        _symmetrize_edges(edges), "node", "neighbour", least=least("node", "neighbour")
    )
    return (
        with_min.filter("neighbour > node")
        .select("neighbour", "least")
        .toDF("high", "low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min = with_group_minimum(edges, "high", "low", least=col("low"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return with_min.select(new_high, "least").toDF("high", "low").distinct()
