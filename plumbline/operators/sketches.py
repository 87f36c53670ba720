"""Cheap estimates for deciding where an exact duplicate check or comparison is worth running.

Each estimate takes one scan and shuffles only fixed-size HyperLogLog sketches.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from plumbline.functions.columns import named
from plumbline.operators.compare import IS_SOURCE, union_sides

# 2**16 registers give a standard error of 0.4 percent.
_LOG_REGISTERS = 16


def estimate_uniqueness(
    df: DataFrame, candidate_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per candidate key (``key_name``) with its approximate distinct count.

    ``surplus_ratio`` is the fraction of rows that deduplicating on the key would remove.
    """
    # Hash in a separate projection: inside the aggregate it would be interpreted, without codegen.
    hashes_df = df.select(*map(row_hash, candidate_keys.values()))
    hashes_df = hashes_df.toDF(*[f"key{index}" for index in range(len(candidate_keys))])
    estimates = [
        struct(
            lit(name).alias("key_name"),
            count("*").alias("n_total"),
            estimate_distinct_count(named(column)).alias("n_distinct"),
        )
        for name, column in zip(candidate_keys, hashes_df.columns)
    ]
    key_stats_df = hashes_df.agg(array(*estimates).alias("estimates")).select(
        inline("estimates")
    )
    n_duplicates = col("n_total") - col("n_distinct")
    return key_stats_df.withColumn("surplus_ratio", try_divide(n_duplicates, "n_total"))


def estimate_overlap(
    source_df: DataFrame, replica_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate per-group distinct row counts for each side, their union and symmetric difference."""
    hash_col = row_hash(source_df.columns)
    is_source = col(IS_SOURCE)
    hashes_df = union_sides(source_df, replica_df).select(
        *map(named, by), is_source, hash_col.alias("_row")
    )
    counts_df = hashes_df.groupBy(*map(named, by)).agg(
        estimate_distinct_count(when(is_source, col("_row"))).alias("n_source"),
        estimate_distinct_count(when(~is_source, col("_row"))).alias("n_copy"),
        estimate_distinct_count(col("_row")).alias("n_either"),
    )
    n_unmatched = 2 * col("n_either") - col("n_source") - col("n_copy")
    return counts_df.withColumn(
        "n_different", least(greatest(n_unmatched, lit(0)), "n_either")
    )


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of ``columns``, including null flags since Spark's hash skips nulls."""
    values = [named(name) for name in columns]
    return xxhash64(*values, *[value.isNull() for value in values])


def estimate_distinct_count(hash_col: Column) -> Column:
    """Return an aggregate estimating distinct non-null hashes, capped at their row count."""
    return least(
        hll_sketch_estimate(hll_sketch_agg(hash_col, _LOG_REGISTERS)), count(hash_col)
    )
