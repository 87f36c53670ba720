"""Single-stream checks, each maintaining a persisted findings table.

Stateful checks are aggregations, so a hot key is combined map-side into one small state row.
No watermarks are set, so arbitrarily late rows can still update a result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from plumbline.bounds import Bounds
from plumbline.functions.columns import as_double
from plumbline.functions.dates import Grain, hour_start, period_to_date, time_to_period
from plumbline.functions.numbers import is_finite
from plumbline.functions.verdicts import RESULT, is_unqualified
from plumbline.operators.assessment import assess
from plumbline.operators.completeness import assess_hours, hour_bitmask
from plumbline.operators.outliers import check_fences, fences
from plumbline.operators.quantiles import QUARTILES, exact_quantiles
from plumbline.operators.skew import fits_broadcast
from plumbline.sources.tables import BatchTable
from plumbline.streaming.sinks import (
    ROCKSDB_STATE_SETTINGS,
    Monitor,
    create_append_monitor,
    state_partition_settings,
    create_upsert_monitor,
)

_HOURS_PER_DECADE = 87_660
# Salt buckets for a fence table too large to broadcast; spreads a hot key over this many tasks.
_FENCE_REPLICATION_FACTOR = 32


def monitor_rows(
    stream_df: DataFrame,
    columns: Sequence[str],
    checks: Mapping[str, Column],
    path: str,
) -> Monitor:
    """Create a stateless monitor that appends ``columns`` and the results of row-level ``checks``."""
    result_columns = [check.alias(name) for name, check in checks.items()]
    return create_append_monitor(stream_df.select(*columns, *result_columns), path)


def monitor_hours(checked_df: DataFrame, time_column: str, path: str) -> Monitor:
    """Aggregate checked rows into a pass/fail result per ``hour_start``. State: one row per hour."""
    timestamped_df = checked_df.filter(col(time_column).isNotNull())
    hourly_df = assess(
        timestamped_df.withColumn("period", time_to_period(time_column, Grain.HOUR)),
        ["period"],
    )
    hourly_df = hourly_df.select(hour_start("period").alias("hour_start"), "*").drop(
        "period"
    )
    settings = state_partition_settings(checked_df.sparkSession, _HOURS_PER_DECADE)
    return create_upsert_monitor(hourly_df, ["hour_start"], path, settings=settings)


def monitor_duplicates(
    stream_df: DataFrame, keys: Sequence[str], arrival_column: str, path: str
) -> Monitor:
    """Report duplicate keys in the micro-batch where they recur. State: one row per key, on disk."""
    counts_df = stream_df.groupBy(*keys).agg(
        count("*").alias("num"),
        F.min(arrival_column).alias(f"first_{arrival_column}"),
        F.max(arrival_column).alias(f"last_{arrival_column}"),
    )
    return create_upsert_monitor(
        counts_df.filter(col("num") > 1), keys, path, settings=ROCKSDB_STATE_SETTINGS
    )


def monitor_completeness(
    stream_df: DataFrame,
    time_column: str,
    entities_df: DataFrame,
    days: Bounds,
    day_column: str,
    path: str,
) -> Monitor:
    """Track missing hours per entity for each of ``days``, with the date in ``day_column``.

    The table is seeded with every hour missing. State: one bitmask per entity and day.
    """
    if days.grain is not Grain.DAY or not days.periods:
        raise ValueError(f"{days} is no range of days")
    keys = [*entities_df.columns, day_column]
    in_range_df = stream_df.filter(days.contain(time_column)).withColumn(
        day_column, col(time_column).cast("date")
    )
    masks_df = in_range_df.groupBy(*keys).agg(hour_bitmask(time_column).alias("_hours"))
    masks_df = masks_df.join(_broadcast_if_small(entities_df), entities_df.columns)

    periods = explode(sequence(lit(days.periods[0]), lit(days.periods[-1])))
    empty_masks_df = entities_df.withColumn(day_column, periods).withColumns(
        {day_column: period_to_date(day_column, Grain.DAY), "_hours": lit(0)}
    )
    seed_df = assess_hours(empty_masks_df, "_hours")
    settings = state_partition_settings(
        stream_df.sparkSession, entities_df.count() * len(days.periods)
    )
    return create_upsert_monitor(
        assess_hours(masks_df, "_hours"), keys, path, seed_df, settings
    )


def store_fences(
    history_df: DataFrame, column: str, group_by: Sequence[str], path: str
) -> DataFrame:
    """Compute and store each group's ``lower_fence`` and ``upper_fence`` from its finite values.

    Existing fences are reused, so a restarted monitor applies the same thresholds.
    """
    fence_columns = [lit(0.0).alias(name) for name in ("lower_fence", "upper_fence")]
    table = BatchTable(
        history_df.sparkSession,
        path,
        history_df.select(*group_by, *fence_columns).schema,
    )
    if not table.has("fences"):
        valid_df = history_df.dropna(subset=group_by).filter(
            is_finite(as_double(column))
        )
        lower, upper = fences(col("q1"), col("q3"))
        quartiles_df = exact_quantiles(valid_df, column, QUARTILES, group_by)
        table.append(
            quartiles_df.withColumns({"lower_fence": lower, "upper_fence": upper}),
            "fences",
        )
    return table.read(["fences"])


def monitor_outliers(
    stream_df: DataFrame,
    column: str,
    group_by: Sequence[str],
    fences_df: DataFrame,
    path: str,
) -> Monitor:
    """Create a stateless monitor that appends rows outside their group's stored fences."""
    if fits_broadcast(fences_df):
        joined_df = stream_df.join(broadcast(fences_df), list(group_by))
    else:
        salted_df = stream_df.withColumn(
            "_salt", spark_partition_id() % _FENCE_REPLICATION_FACTOR
        )
        replicated_df = fences_df.withColumn(
            "_salt", explode(lit([*range(_FENCE_REPLICATION_FACTOR)]))
        )
        joined_df = salted_df.join(replicated_df, [*group_by, "_salt"])
    checked_df = check_fences(joined_df, column, col("lower_fence"), col("upper_fence"))
    outliers_df = checked_df.filter(is_unqualified(RESULT))
    return create_append_monitor(
        outliers_df.select(*stream_df.columns, "lower_fence", "upper_fence"), path
    )


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    return broadcast(df) if fits_broadcast(df) else df
