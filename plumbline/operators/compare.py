"""Compare two DataFrames with the same column names.

The inputs are unioned and aggregated rather than joined, so duplicate rows are combined map-side
and both sides share a single shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from plumbline.functions.columns import named, all_not_null
from plumbline.functions.verdicts import BASIS, COMPARE, RESULT
from plumbline.operators.ranking import running_totals

IS_SOURCE = "_is_source"


def align_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Reorder the columns to match ``names``, which must list exactly the columns of ``df``."""
    if sorted(map(str.lower, df.columns)) != sorted(map(str.lower, names)):
        raise ValueError(
            f"the samples differ in their columns: {list(names)}, {df.columns}"
        )
    return df if df.columns == list(names) else df.select(*map(named, names))


def union_sides(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Union the source and target by column name, adding an ``IS_SOURCE`` flag."""
    flagged_target_df = align_columns(target_df, source_df.columns).withColumn(
        IS_SOURCE, lit(False)
    )
    return source_df.withColumn(IS_SOURCE, lit(True)).union(flagged_target_df)


def compare_counts(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Count each distinct row per side (``n_source``, ``n_copy``) using null-safe equality.

    ``set_result`` reports whether the row is on both sides, and ``count_result`` whether its
    counts match.
    """
    n_source = col("n_source")
    n_target = col("n_copy")
    results = {
        "set_result": COMPARE.result((n_source > 0) & (n_target > 0)),
        "count_result": COMPARE.result(n_source == n_target),
    }
    grouped = union_sides(source_df, target_df).groupBy(*map(named, source_df.columns))
    return grouped.agg(*_side_counts("n_source", "n_copy")).withColumns(results)


def compare_rows(
    source_df: DataFrame, target_df: DataFrame, null_safe: bool = False
) -> DataFrame:
    """Return each distinct row with its result and row numbers, ``rn_source`` and ``rn_copy``.

    A row found on both sides is reported once as ``same``, regardless of duplicates. Unless
    ``null_safe`` is set, a row containing a null never matches and is reported once per side.

    Row numbers are 1-based, with each side sorted by all columns, so duplicates are consecutive.
    They are returned as a range (a struct of ``first`` and ``last``), or null if the row is
    missing from that side.
    """
    columns = [named(name) for name in source_df.columns]
    count_columns = ["_n_source", "_n_copy"]
    counts_df = (
        union_sides(source_df, target_df)
        .groupBy(*columns)
        .agg(*_side_counts(*count_columns))
    )
    ranked_df = running_totals(counts_df, [], source_df.columns, count_columns)

    in_source, in_target = (col(count_column) > 0 for count_column in count_columns)
    can_match = lit(null_safe) | all_not_null(columns)
    per_side_flags = array(
        _display_values(lit(True), lit(False)), _display_values(lit(False), lit(True))
    )
    combined_flags = array(_display_values(in_source, in_target))
    exploded_df = ranked_df.select(
        "*",
        inline(
            when(in_source & in_target & ~can_match, per_side_flags).otherwise(
                combined_flags
            )
        ),
    )
    side_flags = col("_shows_source"), col("_shows_copy")
    positions = [
        when(side_flag, _position_span(count_column)).alias(name)
        for side_flag, count_column, name in zip(
            side_flags, count_columns, ["rn_source", "rn_copy"], strict=True
        )
    ]
    checked_df = COMPARE.attach(exploded_df, side_flags[0] & side_flags[1])
    return checked_df.select(*columns, *positions, RESULT, BASIS)


def list_positions(span: Column) -> Column:
    """Expand a row number range into an array. The job fails if the array is too large."""
    return sequence(span["first"], span["last"])


def compare_totals(
    source_df: DataFrame, target_df: DataFrame, by: Sequence[str], amount_column: str
) -> DataFrame:
    """Compare row counts and sums of ``amount_column`` per group; ``same`` if both match."""
    columns = [named(name) for name in [*by, amount_column]]
    combined_df = union_sides(source_df.select(*columns), target_df.select(*columns))
    totals_df = combined_df.groupBy(*map(named, by)).agg(
        *_side_counts("n_source", "n_copy"),
        _total(col(IS_SOURCE), amount_column).alias("source_total"),
        _total(~col(IS_SOURCE), amount_column).alias("copy_total"),
    )
    totals_df = totals_df.withColumn(
        "difference", col("copy_total") - col("source_total")
    )
    totals_match = (col("n_source") == col("n_copy")) & (col("difference") == 0)
    return COMPARE.attach(totals_df, totals_match)


def compare_keyed(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Diff the target against the source by key. The source must have one row per key.

    ``status`` is the first applicable value of ``only_source``, ``only_copy``, ``changed``,
    ``repeated`` and ``same``. ``changed_columns`` lists the columns in which any target row
    differs, using null-safe equality; it is null for keys found on only one side.
    """
    value_columns = [name for name in source_df.columns if name not in keys]
    changed_columns = concat_ws(
        ",", *[when(_varies(named(name)), name) for name in value_columns]
    )
    per_key_df = (
        union_sides(source_df, target_df)
        .groupBy(*map(named, keys))
        .agg(*_side_counts("_n_source", "n_copies"), changed_columns.alias("_changed"))
    )
    in_source = col("_n_source") > 0
    n_target = col("n_copies")
    status = (
        when(n_target == 0, "only_source")
        .when(~in_source, "only_copy")
        .when(col("_changed") != "", "changed")
        .when(n_target > 1, "repeated")
        .otherwise("same")
    )
    return per_key_df.select(
        *map(named, keys),
        n_target,
        when(in_source & (n_target > 0), col("_changed")).alias("changed_columns"),
        status.alias("status"),
    )


def _side_counts(source_alias: str, target_alias: str) -> list[Column]:
    is_source = col(IS_SOURCE)
    return [
        count_if(is_source).alias(source_alias),
        count_if(~is_source).alias(target_alias),
    ]


def _display_values(show_source: Column, show_target: Column) -> Column:
    return struct(show_source.alias("_shows_source"), show_target.alias("_shows_copy"))


def _position_span(count_column: str) -> Column:
    last = col(f"{count_column}_through")
    return struct((last - col(count_column) + 1).alias("first"), last.alias("last"))


def _total(condition: Column, amount_column: str) -> Column:
    return coalesce(F.sum(when(condition, named(amount_column))), lit(0))


def _varies(value: Column) -> Column:
    """Build an aggregate testing whether a group has multiple distinct values, including null."""
    return (F.min(value) != F.max(value)) | count(value).between(1, count("*") - 1)
