"""Duplicate checks.

Null equals null and NaN equals NaN. Every occurrence is flagged, including the first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, struct, when

from plumbline.functions.columns import (
    ColumnOrName,
    as_column,
    to_comparable_key,
    is_sortable,
    named,
)
from plumbline.functions.verdicts import DUPLICATE
from plumbline.operators.assessment import assess
from plumbline.operators.screening import split_by_bitmap_filter
from plumbline.operators.skew import key_hash, join_lookup_table, with_group_aggregates
from plumbline.sources.scratch import materialize


def count_equal_rows(
    sample: DataFrame, keys: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a column ``name`` counting the rows with the same ``keys``, including the row itself."""
    plain_keys, derived_keys = [], {}
    for key, field in zip(keys, sample.select(*map(as_column, keys)).schema):
        if isinstance(key, str) and is_sortable(field.dataType):
            plain_keys.append(key)
        else:
            derived_keys[f"_key{len(derived_keys)}"] = to_comparable_key(
                as_column(key), field.dataType
            )
    key_names = [*dict.fromkeys(plain_keys), *derived_keys]
    counted_df = with_group_aggregates(
        sample.withColumns(derived_keys), key_names, **{name: count("*")}
    )
    return counted_df.drop(*derived_keys)


def count_equal_wide_rows(
    sample: DataFrame, keys: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Compute ``count_equal_rows`` for keys that are expensive to shuffle, such as whole rows.

    Key hashes are counted first, so only candidate duplicates are shuffled. Candidates are then
    compared by value, so hash collisions cannot cause false matches.
    """
    row_hash = key_hash(sample, keys)
    duplicate_hashes_df = (
        sample.groupBy(row_hash.alias("hash")).count().filter("count > 1")
    )
    candidates_df, unique_df = split_by_bitmap_filter(
        sample, row_hash, duplicate_hashes_df.select("hash")
    )
    counted_df = count_equal_rows(materialize(candidates_df), keys, name)
    return unique_df.withColumn(name, lit(1).cast("long")).unionByName(counted_df)


def check_duplicates(
    sample: DataFrame, keys: Sequence[ColumnOrName] | None = None
) -> DataFrame:
    """Flag rows with duplicate ``keys`` and add the occurrence count as ``num``.

    ``keys`` accepts column names or expressions and defaults to all columns.
    """
    if keys is None:
        counted_df = count_equal_wide_rows(sample, sample.columns, "num")
    else:
        counted_df = count_equal_rows(sample, keys, "num")
    return DUPLICATE.attach(counted_df, col("num") == 1)


def legacy_row_key(columns: Sequence[ColumnOrName]) -> Column:
    """Build the legacy whole-row key by concatenating the values without a separator.

    Keys can collide: ('1', '23') matches ('12', '3'), and all rows containing a null match
    each other.
    """
    return concat(*[as_column(column).cast("string") for column in columns])


def assess_duplicates(
    sample: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Summarize the rows with duplicate ``keys`` within each group. Only the keys are shuffled."""
    counts_df = sample.groupBy(*map(named, dict.fromkeys([*by, *keys]))).agg(
        count("*").alias("num")
    )
    return assess_key_counts(counts_df, by)


def assess_key_counts(
    counts_df: DataFrame, by: Sequence[str] = (), **measures: Column
) -> DataFrame:
    """Compute ``assess_duplicates`` from one row per key, with its row count in ``num``."""
    checked_df = DUPLICATE.attach(counts_df, col("num") == 1)
    return assess(checked_df, by, weight=col("num"), measures=measures)


def classify_repeats(
    sample: DataFrame, keys: Sequence[str], arrival_column: str
) -> DataFrame:
    """Return one row per duplicate key, with the type of duplication in ``kind``.

    ``copy``: all rows are identical. ``resent``: they differ only in ``arrival_column``.
    ``conflict``: they differ in other columns. Keys are counted first, so only rows with
    duplicate keys are compared, and each step aggregates map-side before shuffling.
    """
    counts_df = sample.groupBy(*map(named, keys)).agg(count("*").alias("_n"))
    duplicate_keys_df = materialize(counts_df.filter(col("_n") > 1).drop("_n"))
    duplicates_df = join_lookup_table(sample, duplicate_keys_df, keys, "left_semi")

    content_columns = [named(name) for name in sample.columns if name != arrival_column]
    row_counts_df = duplicates_df.groupBy(*content_columns, named(arrival_column)).agg(
        count("*").alias("_copies")
    )
    versions_df = row_counts_df.groupBy(*content_columns).agg(
        F.sum("_copies").alias("_copies"),
        count("*").alias("_arrivals"),
        F.min(named(arrival_column)).alias("_first"),
        F.max(named(arrival_column)).alias("_last"),
    )
    n_distinct_rows = F.sum("_arrivals")
    n_versions = count("*")
    kind = when(n_distinct_rows == 1, "copy").when(n_versions == 1, "resent")
    return versions_df.groupBy(*map(named, keys)).agg(
        F.sum("_copies").alias("num"),
        n_distinct_rows.alias("n_distinct_rows"),
        n_versions.alias("n_versions"),
        kind.otherwise("conflict").alias("kind"),
        F.min("_first").alias(f"first_{arrival_column}"),
        F.max("_last").alias(f"last_{arrival_column}"),
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key with the ``order_by`` values of its latest row. Nulls sort lowest."""
    latest = F.max(struct(*map(named, order_by))).alias("_newest")
    return (
        df.groupBy(*map(named, keys)).agg(latest).select(*map(named, keys), "_newest.*")
    )
