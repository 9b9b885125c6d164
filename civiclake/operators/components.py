"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and in practice even a long chain converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.operators.joins import join_lookup
from civiclake.sources.scratch import materialize, delete_materialized


def _with_parent(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``parent``, the minimum neighbor of the given endpoint, or null if it has no smaller neighbor."""
    parents = edges.groupBy(F.col("high").alias(endpoint_col)).agg(
        F.min("low").alias("parent")
    )
    return join_lookup(edges, parents, [endpoint_col], spread_by=["high", "low"])


def _large_star(edges: DataFrame) -> DataFrame:
    return _with_parent(edges, "low").select(
        "high", F.coalesce("parent", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    node = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("low")
    )
    reparented = _with_parent(edges, "high").select(
        node.alias("high"), F.col("parent").alias("low")
    )
    return reparented.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        F.bool_or(F.col("end") == "high").alias("is_leaf"), F.count("*").alias("degree")
    )
    return nodes.filter(F.col("is_leaf") & (F.col("degree") > 1)).isEmpty()


def with_component(
    nodes: DataFrame, node_col: str, input_edges: DataFrame, output_col: str
) -> DataFrame:
    """Label each distinct node with the smallest node in its connected component, which may be itself.

    ``input_edges`` has two columns of the node's type, which may be any sortable type.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges = materialize(edges.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        large_star_edges = materialize(_large_star(edges))
        edges = materialize(_small_star(large_star_edges))
        delete_materialized(previous_edges, large_star_edges)
    return nodes.join(edges.toDF(node_col, output_col), node_col, "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )
