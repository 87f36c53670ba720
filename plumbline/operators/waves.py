"""Period-over-period (wave) checks: limit how far a value may deviate from the previous period.

The baseline is either the value at the same rank, which compares two distributions, or the value
for the same entity. Ranks ascend from 1 with nulls first and NaN last.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from plumbline.bounds import Bounds
from plumbline.functions.columns import (
    ColumnOrName,
    as_double,
    is_sortable,
    named,
    unique_column_name,
)
from plumbline.operators.assessment import assess
from plumbline.operators.completeness import calendar, count_per_period
from plumbline.operators.quantiles import count_values, rank_values
from plumbline.operators.ranges import check_relative_range
from plumbline.operators.ranking import number_rows
from plumbline.session import shuffle_partitions

# Ranks are paired in blocks of this size to bound the work per window partition.
RANKS_PER_BLOCK = 32_768


def check_wave(
    current_df: DataFrame, earlier: DataFrame, column: str, lower: str, upper: str
) -> DataFrame:
    """Check each current row against ``x``, the earlier value at the same rank ``rn``.

    Rows are ranked by ``column``, with ties broken by the other columns. A rank found only in
    ``earlier`` adds a row of nulls; one missing from it is undecided. Limits are formulas in ``x``.
    """
    tiebreakers = [
        f.name
        for f in current_df.schema
        if f.name != column and is_sortable(f.dataType)
    ]
    ranked_df = number_rows(current_df, [column, *tiebreakers], "rn")
    counts_df = earlier.groupBy(named(column).alias("value")).agg(count("*").alias("n"))
    baseline_col = unique_column_name(ranked_df, "_x")
    pairs_df = _with_previous_period_value(
        ranked_df, _split_into_blocks(rank_values(counts_df)), baseline_col
    )
    return check_relative_range(pairs_df, [column], baseline_col, lower, upper).drop(
        baseline_col
    )


def check_wave_values(
    current_df: DataFrame,
    earlier: DataFrame,
    column: ColumnOrName,
    lower: str,
    upper: str,
) -> DataFrame:
    """Check values like ``check_wave``, omitting other columns to avoid sorting or shuffling rows.

    Returns one row per ``pair_rank`` with ``y`` and ``x``. ``rn`` is null for ranks beyond the end
    of ``current_df``.
    """
    period_dfs = [
        df.select(lit(period).alias("period"), as_double(column).alias("value"))
        for period, df in enumerate([earlier, current_df])
    ]
    ranges_df = pair_by_rank(
        period_dfs[0].union(period_dfs[1]), "value", col("period"), range(1, 2)
    )
    checked_df = check_relative_range(ranges_df, ["y"], "x", lower, upper)
    pairs_df = checked_df.withColumn("pair_rank", _explode_ranks())
    rn = when(col("in_current"), col("pair_rank")).alias("rn")
    return pairs_df.select("pair_rank", rn, "y", "x", "result", "basis")


def assess_waves(
    df: DataFrame,
    column: ColumnOrName,
    period: Column,
    periods: range,
    lower: str,
    upper: str,
) -> DataFrame:
    """Assess each of ``periods`` against its previous period in a single scan.

    Returns the ``assess`` columns plus ``period`` and the row counts ``n_current``, ``n_previous``.
    """
    ranges_df = pair_by_rank(df, column, period, periods)
    range_length = col("last_rank") - col("first_rank") + 1
    row_counts = {
        "n_current": F.sum(when(col("in_current"), range_length)),
        "n_previous": F.sum(when(col("in_earlier"), range_length)),
    }
    checked_df = check_relative_range(ranges_df, ["y"], "x", lower, upper)
    calendar_df = calendar(df.sparkSession, periods)
    assessed_df = assess(
        checked_df,
        ["period"],
        groups=calendar_df,
        weight=range_length,
        measures=row_counts,
    )
    return assessed_df.fillna(0, list(row_counts))


def check_volume_wave(
    df: DataFrame, column: ColumnOrName, bounds: Bounds, lower: str, upper: str
) -> DataFrame:
    """Check the row count ``y`` of each ``period`` against the previous period's count ``x``."""
    counts_df = count_per_period(df, column, bounds.with_previous())
    lag, n_rows = col("_lag"), col("n_rows")
    # Each count serves as y in its own period and as x in the next.
    pairs_df = (
        counts_df.withColumn("_lag", explode(lit([0, 1])))
        .groupBy((col("period") + lag).alias("period"))
        .agg(
            F.max(when(lag == 0, n_rows)).alias("y"),
            F.max(when(lag == 1, n_rows)).alias("x"),
        )
        .dropna()
    )
    return check_relative_range(pairs_df, ["y"], "x", lower, upper)


def pair_by_rank(
    df: DataFrame, column: ColumnOrName, period: Column, periods: range
) -> DataFrame:
    """Pair the values in each of ``periods`` with the previous period's values by rank.

    Operates on value counts. Returns rank ranges (``first_rank`` to ``last_rank``) over which both
    the current ``y`` and the earlier ``x`` are constant. ``in_current`` and ``in_earlier`` indicate
    whether each period contains those ranks.
    """
    values_df = df.select(period.alias("period"), as_double(column).alias("value"))
    values_df = values_df.filter(
        col("period").between(periods.start - 1, periods.stop - 1)
    )
    ranges_df = _split_into_blocks(
        rank_values(count_values(values_df, "value", ["period"]), ["period"])
    )

    # Each rank range serves as current in its own period and as earlier in the next.
    lag = col("_lag")
    sides_df = ranges_df.withColumn("_lag", explode(lit([0, 1]))).select(
        (col("period") + lag).alias("period"),
        "block",
        "last_rank",
        when(lag == 0, struct("value")).alias("current"),
        when(lag == 1, struct("value")).alias("earlier"),
    )
    sides_df = sides_df.filter(col("period").between(periods.start, periods.stop - 1))
    return _merge_sides(_repartition_rank_ranges(sides_df, "period", "block"))


def with_previous(
    df: DataFrame, keys: Sequence[str], day: str, column: str, name: str, adjacent: bool
) -> DataFrame:
    """Add each entity's previous value as ``name``. ``df`` must have one row per entity and day.

    Uses the previous calendar day if ``adjacent``, otherwise the latest earlier day with a row.
    """
    window = Window.partitionBy(*map(named, keys)).orderBy(named(day))
    previous = F.lag(named(column)).over(window)
    if adjacent:
        previous = when(
            datediff(named(day), F.lag(named(day)).over(window)) == 1, previous
        )
    return df.withColumn(name, previous)


def _block_of(rank_col: str) -> Column:
    return expr(f"({rank_col} - 1) div {RANKS_PER_BLOCK}")


def _split_into_blocks(ranked_df: DataFrame) -> DataFrame:
    first_block = _block_of("first_rank")
    last_block = _block_of("last_rank")
    block_offset = col("block") * RANKS_PER_BLOCK
    clipped_ranks = {
        "first_rank": greatest("first_rank", block_offset + 1),
        "last_rank": least("last_rank", block_offset + RANKS_PER_BLOCK),
    }
    return ranked_df.withColumn(
        "block", explode(sequence(first_block, last_block))
    ).withColumns(clipped_ranks)


def _repartition_rank_ranges(ranges_df: DataFrame, *keys: str) -> DataFrame:
    """Spread rank ranges over all shuffle partitions, since a few ranges can cover many ranks."""
    return ranges_df.repartition(shuffle_partitions(ranges_df.sparkSession), *keys)


def _explode_ranks() -> Column:
    return explode(sequence("first_rank", "last_rank"))


def _with_previous_period_value(
    df: DataFrame, ranges_df: DataFrame, name: str
) -> DataFrame:
    """Add the value of the rank range containing each ``rn``, padding missing ranks with null rows.

    Each range sorts just before the rows it covers, so it is shuffled once, not once per rank.
    Rows within a block are emitted in rank order, which compresses well.
    """
    block_col = unique_column_name(df, "_block")
    rank = col("rn")
    rank_range = col(name)
    range_starts_df = ranges_df.select(
        col("first_rank").alias("rn"), struct("value", "last_rank").alias(name)
    )
    union_df = df.unionByName(range_starts_df, allowMissingColumns=True).withColumn(
        block_col, _block_of("rn")
    )

    is_data_row = rank_range.isNull()
    block_window = Window.partitionBy(block_col)
    asc_window = block_window.orderBy(rank, is_data_row)
    running_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_range_col = unique_column_name(df, "_latest")
    max_rank_col = unique_column_name(df, "_last_row")
    filled_df = _repartition_rank_ranges(union_df, block_col).select(
        "*",
        last(rank_range, ignorenulls=True).over(running_window).alias(last_range_col),
        F.max(when(is_data_row, rank)).over(block_window).alias(max_rank_col),
    )
    value = when(rank <= col(last_range_col)["last_rank"], col(last_range_col)["value"])
    n_output_rows = when(is_data_row, 1).otherwise(
        rank_range["last_rank"] - greatest(rank - 1, max_rank_col)
    )
    output_cols = {
        name: array_repeat(value, n_output_rows.cast("int")),
        "rn": when(is_data_row, rank),
    }
    return (
        filled_df.withColumns(output_cols)
        .withColumn(name, explode(name))
        .drop(block_col, last_range_col, max_rank_col)
    )


def _merge_sides(sides_df: DataFrame) -> DataFrame:
    """Merge both sides' ranges by forward-filling values within each block, highest rank first."""
    desc_window = Window.partitionBy("period", "block").orderBy(desc("last_rank"))
    running_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    next_range_end = coalesce(
        lead("last_rank").over(desc_window), col("block") * RANKS_PER_BLOCK
    )
    ranges_df = sides_df.select(
        "period",
        (next_range_end + 1).alias("first_rank"),
        "last_rank",
        last("current", ignorenulls=True).over(running_window).alias("current"),
        last("earlier", ignorenulls=True).over(running_window).alias("earlier"),
    )
    return ranges_df.filter(col("first_rank") <= col("last_rank")).select(
        "period",
        "first_rank",
        "last_rank",
        col("current.value").alias("y"),
        col("earlier.value").alias("x"),
        col("current").isNotNull().alias("in_current"),
        col("earlier").isNotNull().alias("in_earlier"),
    )
