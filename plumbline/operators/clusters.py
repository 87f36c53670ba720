"""Cluster rows that match on any of several keys, directly or transitively."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, posexplode

from plumbline.functions.columns import named
from plumbline.functions.verdicts import DUPLICATE
from plumbline.operators.components import connected_components
from plumbline.operators.skew import with_group_aggregates


def check_duplicate_clusters(
    df: DataFrame, row_id: str, keys: Sequence[Column]
) -> DataFrame:
    """Flag rows connected directly or transitively by shared keys. Null keys never match.

    ``row_id`` must be a unique integer column. Values are compared only within the same key.
    Adds ``cluster_id`` (the cluster's minimum ``row_id``) and ``num`` (the cluster size).
    """
    members_df = connected_components(_build_star_edges(df, row_id, keys)).toDF(
        "_member", "cluster_id"
    )
    members_df = with_group_aggregates(members_df, ["cluster_id"], num=count("*"))
    clustered_df = df.join(members_df, named(row_id) == col("_member"), "left").drop(
        "_member"
    )
    singleton_defaults = {"cluster_id": named(row_id), "num": lit(1)}
    clustered_df = clustered_df.withColumns(
        {name: coalesce(name, value) for name, value in singleton_defaults.items()}
    )
    return DUPLICATE.attach(clustered_df, col("num") == 1)


def _build_star_edges(df: DataFrame, row_id: str, keys: Sequence[Column]) -> DataFrame:
    """Link each row to the minimum row ID with the same key, which avoids generating all pairs."""
    exploded_keys = posexplode(array(*[key.cast("string") for key in keys])).alias(
        "kind", "key"
    )
    row_keys_df = df.select(named(row_id).cast("long").alias("b"), exploded_keys)
    row_keys_df = row_keys_df.filter(col("key").isNotNull())
    edges_df = with_group_aggregates(row_keys_df, ["key", "kind"], a=F.min("b"))
    return edges_df.select("a", "b")
