"""Completeness checks that find the days or hours in a range with no rows.

The date column may contain dates, timestamps, strings or date keys. Null, unparseable and
out-of-bounds values belong to no period. The input is reduced to its distinct periods map-side, so
group size is bounded by the calendar. For dates and timestamps, the bounds filter is pushed down
to the scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    hour,
    lag,
    lit,
    when,
)
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from plumbline.bounds import Bounds
from plumbline.functions.columns import ColumnOrName, as_column, named
from plumbline.functions.dates import HOURS_PER_DAY, to_period, period_to_key
from plumbline.functions.verdicts import MISSING, summary

_PERIODS_PER_TASK = 500_000


def calendar(spark: SparkSession, periods: range) -> DataFrame:
    """Generate one row per ``period`` on the executors."""
    n_partitions = len(periods) // _PERIODS_PER_TASK + 1
    return spark.range(
        periods.start, periods.start + len(periods), 1, n_partitions
    ).toDF("period")


def count_per_period(df: DataFrame, column: ColumnOrName, bounds: Bounds) -> DataFrame:
    """Return the row count ``n_rows`` for every ``period`` in the bounds, including empty ones."""
    pruned_df = _prune_to_bounds(df, column, bounds)
    dates_df = pruned_df.select(as_column(column).alias("date"), lit(1).alias("n_rows"))
    if isinstance(dates_df.schema["date"].dataType, StringType):
        # Pre-aggregate: date strings have low cardinality and are much cheaper to count than parse.
        dates_df = dates_df.groupBy("date").agg(count("*").alias("n_rows"))
    periods_df = _with_period(dates_df, "date", bounds, ["n_rows"])
    counts_df = periods_df.groupBy("period").agg(F.sum("n_rows").alias("n_rows"))
    calendar_df = calendar(df.sparkSession, bounds.periods)
    return calendar_df.join(counts_df, "period", "left").fillna(0, ["n_rows"])


def check_missing_dates(
    df: DataFrame, column: ColumnOrName, bounds: Bounds
) -> DataFrame:
    """Return each day or hour in the bounds as ``date_tag``; ``tag`` is 1 if present, else 0."""
    periods_df = count_per_period(df, column, bounds).select(
        period_to_key("period", bounds.grain).alias("date_tag"),
        (col("n_rows") > 0).cast("long").alias("tag"),
    )
    return MISSING.attach(periods_df, col("tag") == 1)


def missing_spans(
    df: DataFrame, column: ColumnOrName, bounds: Bounds, entities_df: DataFrame
) -> DataFrame:
    """Find the gaps for each entity in ``entities_df``, whose columns form the key into ``df``.

    Returns one row per maximal run of missing periods, with ``first_period``, ``last_period``
    and ``n_periods``.
    """
    keys = entities_df.columns
    observed_df = _with_period(
        _prune_to_bounds(df, column, bounds), column, bounds, keys
    )
    # A sentinel just past the bounds closes the trailing gap and identifies the expected entities.
    sentinels_df = entities_df.withColumn("period", lit(bounds.periods.stop))
    gaps_df = _with_gap_before(
        observed_df.unionByName(sentinels_df).distinct(), keys, bounds
    )
    max_period = F.max("period").over(Window.partitionBy(*map(named, keys)))
    return (
        gaps_df.withColumn("_expected", max_period == bounds.periods.stop)
        .filter(col("_expected") & (col("_gap") > 0))
        .select(
            *map(named, keys),
            (col("period") - col("_gap")).alias("first_period"),
            (col("period") - 1).alias("last_period"),
            col("_gap").alias("n_periods"),
        )
    )


def assess_completeness(
    df: DataFrame, column: ColumnOrName, bounds: Bounds, by: Sequence[str]
) -> DataFrame:
    """Summarize the missing periods of each entity without enumerating them.

    Returns ``n_present``, ``n_missing``, ``first_missing`` (a period), ``longest_gap`` and
    ``summary``. An entity with no parseable dates is missing every period.
    """
    periods = bounds.periods
    gaps_df = _with_gap_before(
        _with_period(df, column, bounds, by).distinct(), by, bounds
    )

    n_present = count_if(col("period") >= periods.start)
    trailing_gap_start = F.max("period") + 1
    trailing_gap_length = greatest(periods.stop - trailing_gap_start, lit(0))
    first_gap_start = F.min(when(col("_gap") > 0, col("period") - col("_gap")))
    stats_df = gaps_df.groupBy(*map(named, by)).agg(
        n_present.alias("n_present"),
        (len(periods) - n_present).alias("n_missing"),
        coalesce(
            first_gap_start, when(trailing_gap_length > 0, trailing_gap_start)
        ).alias("first_missing"),
        greatest(F.max("_gap"), trailing_gap_length).alias("longest_gap"),
    )
    return stats_df.withColumn("summary", summary("n_missing", lit(len(periods))))


def hour_bitmask(timestamp: ColumnOrName) -> Column:
    """Aggregate a day's timestamps into a bitmask with one bit set per hour that has rows."""
    return bit_or(call_function("shiftleft", lit(1), hour(as_column(timestamp))))


def assess_hours(daily_df: DataFrame, mask_column: str) -> DataFrame:
    """Replace an ``hour_bitmask`` column with ``n_missing``, ``missing_hours`` and ``summary``."""
    bitmask = named(mask_column)
    missing_hours = [
        when(bitmask.bitwiseAND(1 << h) == 0, f"{h:02}") for h in range(HOURS_PER_DAY)
    ]
    n_missing = (HOURS_PER_DAY - bit_count(bitmask)).cast("long")
    results = {
        "n_missing": n_missing,
        "missing_hours": concat_ws(",", *missing_hours),
        "summary": summary(n_missing, lit(HOURS_PER_DAY)),
    }
    return daily_df.withColumns(results).drop(mask_column)


def _prune_to_bounds(df: DataFrame, column: ColumnOrName, bounds: Bounds) -> DataFrame:
    """Filter to the bounds if the column is a date or timestamp, allowing predicate pushdown."""
    data_type = df.select(as_column(column)).schema[0].dataType
    is_temporal = isinstance(data_type, (DateType, TimestampType, TimestampNTZType))
    return df.filter(bounds.contain(column)) if is_temporal else df


def _with_period(
    df: DataFrame, column: ColumnOrName, bounds: Bounds, keep: Sequence[str]
) -> DataFrame:
    """Select the ``keep`` columns and each row's ``period``.

    Null, unparseable and out-of-bounds dates map to the period just before the bounds.
    """
    data_type = df.select(as_column(column)).schema[0].dataType
    first = bounds.periods.start
    last = bounds.periods.stop - 1
    period = col("period")
    periods_df = df.withColumn("period", to_period(column, data_type, bounds.grain))
    period_or_sentinel = coalesce(
        when(period.between(first, last), period), lit(first - 1)
    )
    return periods_df.select(*map(named, keep), period_or_sentinel.alias("period"))


def _with_gap_before(
    periods_df: DataFrame, keys: Sequence[str], bounds: Bounds
) -> DataFrame:
    previous_period = lag("period").over(
        Window.partitionBy(*map(named, keys)).orderBy("period")
    )
    gap_start = coalesce(previous_period + 1, lit(bounds.periods.start))
    return periods_df.withColumn("_gap", col("period") - gap_start)
