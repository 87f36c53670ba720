"""Learn an hourly row count baseline and check data volume against it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    median,
    pmod,
    weekday,
    when,
)

from plumbline.bounds import Bounds
from plumbline.functions.dates import (
    HOURS_PER_DAY,
    Grain,
    period_to_date,
    period_to_key,
)
from plumbline.operators.completeness import count_per_period
from plumbline.operators.ranges import check_relative_range

# Weekday and weekend medians are shrunk toward the overall median, which is weighted as this
# many observations. A month has too few weekends for a reliable estimate on their own.
_PRIOR_WEIGHT = 8
_SATURDAY = 5


def learn_hourly_volume(
    df: DataFrame, timestamp_col: str, training_bounds: Bounds
) -> DataFrame:
    """Return the expected ``working_day`` and ``weekend`` row counts for each ``hour`` of the day.

    Medians are robust to incomplete or inflated hours in the training range. Days with no rows
    are treated as outages rather than low-volume days and are excluded.
    """
    hourly_df = _count_rows_by_hour(df, timestamp_col, training_bounds)
    day_total = F.sum("n_rows").over(
        Window.partitionBy(period_to_date("period", Grain.HOUR))
    )
    hourly_df = hourly_df.withColumn("day_total", day_total).filter(
        col("day_total") > 0
    )
    return hourly_df.groupBy("hour").agg(
        _smoothed_median(~col("is_weekend")).alias("working_day"),
        _smoothed_median(col("is_weekend")).alias("weekend"),
    )


def check_hourly_volume(
    df: DataFrame,
    timestamp_col: str,
    bounds: Bounds,
    baseline_df: DataFrame,
    lower: str,
    upper: str,
) -> DataFrame:
    """Check each hour's ``n_rows`` against limits given as formulas of its ``expected`` count."""
    # Safe to broadcast: the baseline has one row per hour of the day.
    hourly_df = _count_rows_by_hour(df, timestamp_col, bounds).join(
        broadcast(baseline_df), "hour", "left"
    )
    expected = when(col("is_weekend"), col("weekend")).otherwise(col("working_day"))
    hourly_df = hourly_df.select(
        period_to_key("period", Grain.HOUR).alias("date_tag"),
        "n_rows",
        coalesce(expected, lit(0.0)).alias("expected"),
    )
    return check_relative_range(hourly_df, ["n_rows"], "expected", lower, upper)


def _count_rows_by_hour(df: DataFrame, timestamp_col: str, bounds: Bounds) -> DataFrame:
    if bounds.grain is not Grain.HOUR:
        raise ValueError(f"{bounds} is no range of hours")
    hourly_df = count_per_period(
        df.filter(bounds.contain(timestamp_col)), timestamp_col, bounds
    )
    is_weekend = weekday(period_to_date("period", Grain.HOUR)) >= _SATURDAY
    return hourly_df.withColumns(
        {"hour": pmod("period", HOURS_PER_DAY), "is_weekend": is_weekend}
    )


def _smoothed_median(in_group: Column) -> Column:
    overall_median = median("n_rows")
    group_median = coalesce(median(when(in_group, col("n_rows"))), overall_median)
    n_obs = count_if(in_group)
    return (group_median * n_obs + overall_median * _PRIOR_WEIGHT) / (
        n_obs + _PRIOR_WEIGHT
    )
