"""Compute connected components at scale using repeated graph contraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from plumbline.sources.scratch import as_table

# Duplicates usually form stars and cliques, which fully contract within this many levels.
_LEVELS_BY_ID = 4


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with its ``component``.

    The component ID is the minimum reachable node ID. At each level, every node merges into its
    lowest-ranked neighbor, until no edges remain. Early levels rank nodes by ID. Later levels rank
    them by hash, which shrinks any graph by a constant factor, so even a long chain needs only
    O(log n) levels (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Self-loops and edges with a null endpoint are ignored.

    Each level is materialized as a table in the shared directory. Joins therefore read from plain
    scans, which lets adaptive query execution split partitions skewed by high-degree nodes.
    """
    return _contract(_deduplicate_edges(edges_df), level=0)


def _contract(edges_df: DataFrame, level: int) -> DataFrame:
    def rank(node: str) -> Column:
        return col(node) if level < _LEVELS_BY_ID else xxhash64(node, lit(level))

    min_endpoint = when(rank("a") < rank("b"), col("a")).otherwise(col("b"))
    candidates_df = edges_df.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("leader")
    )
    representative = min_by("leader", rank("leader")).alias("component")
    labels_df = as_table(candidates_df.groupBy("node").agg(representative))

    remaining_edges_df = _deduplicate_edges(
        relabel_nodes(relabel_nodes(edges_df, "a", labels_df), "b", labels_df)
    )
    if not remaining_edges_df.isEmpty():
        labels_df = as_table(
            relabel_nodes(
                labels_df, "component", _contract(remaining_edges_df, level + 1)
            )
        )
    if level == _LEVELS_BY_ID:
        min_nodes_df = (
            labels_df.groupBy("component").agg(F.min("node")).toDF("node", "component")
        )
        labels_df = relabel_nodes(labels_df, "component", as_table(min_nodes_df))
    return labels_df


def relabel_nodes(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unlabeled nodes unchanged."""
    labels_df = labels_df.select(
        col("node").alias(column), col("component").alias("_label")
    )
    labeled_df = df.join(labels_df, column, "left").withColumn(
        column, coalesce("_label", column)
    )
    return labeled_df.select(*df.columns)


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return as_table(edges_df.filter(col("a") != col("b")).select(*endpoints).distinct())
