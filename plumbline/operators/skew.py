"""Skew-resistant joins and group aggregates.

Hot keys are detected in a random sample. Their rows use a broadcast join to avoid a shuffle, unless
the other side is too large, in which case they fall back to a join that adaptive query execution
can split. Sampling affects only the execution strategy, never the result.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from plumbline.functions.columns import (
    ColumnOrName,
    as_column,
    to_comparable_key,
    named,
    unique_column_name,
)
from plumbline.session import broadcast_threshold
from plumbline.sources.scratch import materialize

# A key is hot if it has roughly HOT_KEY_ROWS rows or more and is among the MAX_HOT_KEYS most
# frequent. Keys beyond that limit are shuffled; each has less than 1/MAX_HOT_KEYS of the rows.
HOT_KEY_ROWS = 5_000
MAX_HOT_KEYS = 5_000
MAX_HOT_KEY_BYTES = 8 * 2**20
# Broadcast size limit for the rows of a table that match the hot keys.
MAX_HOT_ROW_BYTES = 64 * 2**20

_SAMPLE_FRACTION = 0.005
_FIELD_BYTES = 8
_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join without duplicating the key columns."""
    aliases = {
        key: unique_column_name(left, f"_right_key{index}")
        for index, key in enumerate(keys)
    }
    conditions = [named(key).eqNullSafe(named(alias)) for key, alias in aliases.items()]
    joined_df = left.join(
        right.withColumnsRenamed(aliases), reduce(and_, conditions), how
    )
    return joined_df.drop(*aliases.values())


def fits_broadcast(df: DataFrame) -> bool:
    """Measure the in-memory size of ``df`` and check it against the session's broadcast threshold."""
    return _measure_table_bytes(df) <= broadcast_threshold(df.sparkSession)


def key_hash(df: DataFrame, keys: Sequence[ColumnOrName]) -> Column:
    """Return a hash that is the same for equal keys.

    Collated strings are excluded because equal values may have different bytes.
    """
    key_cols = [as_column(key) for key in keys]
    hash_inputs = [
        to_comparable_key(column, field.dataType)
        for column, field in zip(key_cols, df.select(*key_cols).schema)
        if " collate " not in field.dataType.simpleString()
    ]
    return xxhash64(lit(0), *hash_inputs)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the top hot keys within the size limit with a broadcast hint; ``None`` if none are hot."""
    key_cols = [named(key) for key in keys]
    n_sampled = col("_n_drawn")
    sample_df = df.select(*key_cols).sample(_SAMPLE_FRACTION, seed=1)
    counts_df = sample_df.groupBy(*key_cols).agg(count("*").alias("_n_drawn"))
    frequent_df = counts_df.filter(n_sampled >= HOT_KEY_ROWS * _SAMPLE_FRACTION)
    # Materialize so that every branch and task retry splits the rows on the same keys.
    hot_keys_df = materialize(frequent_df.orderBy(n_sampled.desc()).limit(MAX_HOT_KEYS))

    key_stats = sorted(
        hot_keys_df.select(n_sampled, _row_bytes(hot_keys_df)).collect(), reverse=True
    )
    if not key_stats:
        return None
    cumulative_bytes = accumulate(size for _, size in key_stats)
    count_cutoff = next(
        (
            n
            for (n, _), total in zip(key_stats, cumulative_bytes)
            if total > MAX_HOT_KEY_BYTES
        ),
        0,
    )
    return broadcast(hot_keys_df.filter(n_sampled > count_cutoff).select(*key_cols))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, as a skew-resistant alternative to a window over ``keys``.

    Hot groups are identified by hash, so key length does not matter, and aggregated map-side. All
    other rows are shuffled once.
    """
    window = Window.partitionBy(*map(named, keys))
    window_exprs = {
        name: aggregate.over(window) for name, aggregate in aggregates.items()
    }
    hash_col = unique_column_name(df, "_hash")
    hashed_df = df.withColumn(hash_col, key_hash(df, keys))
    hot_keys_df = find_hot_keys(hashed_df, [hash_col])
    if hot_keys_df is None:
        return df.withColumns(window_exprs)

    hot_df, cold_df = (
        part.drop(hash_col) for part in _split(hashed_df, hot_keys_df, [hash_col])
    )
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    hot_aggs_df = materialize(hot_df.groupBy(*map(named, keys)).agg(*agg_exprs))
    if _measure_table_bytes(hot_aggs_df) <= MAX_HOT_ROW_BYTES:
        hot_aggs_df = broadcast(hot_aggs_df)
    hot_joined_df = null_safe_join(hot_df.drop(*aggregates), hot_aggs_df, keys, "inner")
    return cold_df.withColumns(window_exprs).unionByName(hot_joined_df)


def join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table that has at most one row per key, with ``null_safe_join`` semantics.

    ``lookup_df`` is measured and broadcast if small enough. Otherwise only its hot-key rows are
    broadcast, if they fit. It is read more than once, so pass a table scan or a checkpoint.
    """
    if fits_broadcast(lookup_df):
        return null_safe_join(df, broadcast(lookup_df), keys, how)
    hot_keys_df = find_hot_keys(df, keys)
    hot_lookup_df = (
        None
        if hot_keys_df is None
        else materialize(null_safe_join(lookup_df, hot_keys_df, keys, "left_semi"))
    )
    if hot_lookup_df is None or _measure_table_bytes(hot_lookup_df) > MAX_HOT_ROW_BYTES:
        return null_safe_join(df, lookup_df, keys, how)

    hot_df, cold_df = _split(df, hot_keys_df, keys)
    hot_df = null_safe_join(hot_df, broadcast(hot_lookup_df), keys, how)
    return null_safe_join(cold_df, lookup_df, keys, how).unionByName(hot_df)


def _measure_table_bytes(df: DataFrame) -> int:
    ((total_bytes,),) = df.agg(F.sum(_row_bytes(df))).collect()
    return total_bytes or 0


def _row_bytes(df: DataFrame) -> Column:
    variable_width_sizes = [
        coalesce(octet_length(named(field.name).cast("string")), lit(0))
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH)
    ]
    return sum(variable_width_sizes, lit(_FIELD_BYTES * (len(df.columns) + 1)))


def _split(
    df: DataFrame, hot_keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    return null_safe_join(df, hot_keys_df, keys, "left_semi"), null_safe_join(
        df, hot_keys_df, keys, "left_anti"
    )
