"""Connected components, using the alternating large-star/small-star algorithm of Kiveris et al. (SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtally.operators.skew import group_sizes
from claimtally.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the minimum node of its connected component, as `component`.

    `edges` has the columns `high` and `low`, with high > low. Each iteration rewires edges towards lower
    nodes without adding any, until every component is a star. Long paths halve in length per iteration.
    """
    edges = materialize(edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    leaves = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = leaves.select(F.col("component").alias("node"), "component").distinct()
    return leaves.unionByName(roots)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directed_edges = edges.select(
        F.col("high").alias("node"), F.col("low").alias("neighbour")
    )
    return directed_edges.union(directed_edges.select("neighbour", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("lowest"))
    )
    return degrees.filter(
        (F.col("lowest") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum node of its neighbourhood."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    joined = group_sizes(edges, "low").join(
        edges, min_neighbours, "left", spread_by="high"
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = group_sizes(edges, "high").join(edges, min_neighbours, spread_by="low")
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()
