"""Distributed row numbers and running totals that avoid a single-partition sort.

Rows are range-partitioned and materialized, since range boundaries are sampled and could change
on recomputation. Each partition is then processed independently and offset by the totals of the
preceding partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from plumbline.functions.columns import named
from plumbline.operators.skew import null_safe_join
from plumbline.session import shuffle_partitions
from plumbline.sources.scratch import materialize

_PARTITION_COLUMN = "_part"

# monotonically_increasing_id() uses this many low bits for the row index, below the partition ID.
_INDEX_BITS = 33


def number_rows(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Number rows from 1 by ascending ``order_by``: nulls first, NaN last, ties consecutive."""
    sort_keys = [named(key) for key in order_by]
    n_partitions = shuffle_partitions(df.sparkSession)
    # Use the input partition ID as a tiebreaker so a long run of equal rows can span partitions.
    partitioned_df = df.withColumn(
        _PARTITION_COLUMN, spark_partition_id()
    ).repartitionByRange(n_partitions, *sort_keys, _PARTITION_COLUMN)
    sorted_df = partitioned_df.drop(_PARTITION_COLUMN).sortWithinPartitions(*sort_keys)
    sorted_df = materialize(sorted_df.withColumn(name, monotonically_increasing_id()))
    partition_id = shiftright(named(name), _INDEX_BITS).cast("int")
    row_index = named(name).bitwiseAND(2**_INDEX_BITS - 1)

    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    ordered_sizes = [
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    ]
    offsets = lit(np.array([0, *accumulate(ordered_sizes)], dtype="int64"))
    return sorted_df.withColumn(name, offsets[partition_id] + row_index + 1)


def running_totals(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Compute running totals of bigint ``weights`` within ``by`` groups of any size.

    Adds ``<weight>_through`` (the inclusive cumulative sum, sorted by ``order_by``) and
    ``<weight>_total`` (the group total). Rows must be unique on ``by`` and ``order_by`` combined,
    so aggregate duplicates first. If the weights are counts, ``<weight>_through`` is the rank of
    the row's last occurrence.
    """
    if not by:
        single_group_df = df.withColumn("_group", lit(True))
        return running_totals(single_group_df, ["_group"], order_by, weights).drop(
            "_group"
        )

    group_keys = [named(name) for name in by]
    sort_keys = [named(name) for name in order_by]
    partitioned_df = materialize(
        df.repartitionByRange(*group_keys, *sort_keys).withColumn(
            _PARTITION_COLUMN, spark_partition_id()
        )
    )
    local_window = Window.partitionBy(_PARTITION_COLUMN, *group_keys)
    running_window = local_window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {}
    for weight in weights:
        totals[f"{weight}_through"] = F.sum(weight).over(running_window)
        totals[f"{weight}_total"] = F.sum(weight).over(local_window)

    n_partitions = partitioned_df.rdd.getNumPartitions()
    if n_partitions > 1:
        offsets_df = broadcast(_totals_of_split_groups(partitioned_df, by, weights))
        # Repartition by ID, since the window's hash partitioning would put several IDs in one task.
        partitioned_df = null_safe_join(
            partitioned_df.repartitionById(n_partitions, _PARTITION_COLUMN),
            offsets_df,
            [_PARTITION_COLUMN, *by],
            "left",
        )
        for weight in weights:
            totals[f"{weight}_through"] += coalesce(f"_{weight}_before", lit(0))
            totals[f"{weight}_total"] = coalesce(
                f"_{weight}_total", totals[f"{weight}_total"]
            )
    return partitioned_df.withColumns(totals).select(
        *map(named, [*df.columns, *totals])
    )


def _totals_of_split_groups(
    partitioned_df: DataFrame, by: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Compute per-partition offsets and group totals for groups that span multiple partitions.

    Only a partition's first and last groups can cross a boundary, so the result has at most two
    rows per partition.
    """
    group_window = Window.partitionBy(*map(named, by))
    preceding_window = group_window.orderBy(_PARTITION_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals_df = partitioned_df.groupBy(_PARTITION_COLUMN, *map(named, by)).agg(
        *[F.sum(w).alias(w) for w in weights]
    )
    return (
        subtotals_df.select(
            _PARTITION_COLUMN,
            *map(named, by),
            *[
                F.sum(weight).over(preceding_window).alias(f"_{weight}_before")
                for weight in weights
            ],
            *[
                F.sum(weight).over(group_window).alias(f"_{weight}_total")
                for weight in weights
            ],
            count("*").over(group_window).alias("_pieces"),
        )
        .filter(col("_pieces") > 1)
        .drop("_pieces")
    )
