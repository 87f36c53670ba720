"""Streaming checks, demonstrated by replaying the stored tables in three batches.

The query stops after each batch and restarts for the next. Every job returns the final
contents of its sink.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plumbline.functions.verdicts import NULL, RANGE
from plumbline.jobs import sql_parts as sql
from plumbline.jobs.metering import (
    DAYS,
    PAYMENT_COLUMNS,
    PHASES,
    load_readings,
    split_history,
    table,
    usage_meets_forecast,
    is_voltage_in_range,
)
from plumbline.sources.scratch import new_scratch_path
from plumbline.streaming import monitors
from plumbline.streaming.replay import Replay
from plumbline.streaming.replicas import ReplicaComparison

# Batch boundaries by arrival time, for all rows and for rows after the historical period.
DELIVERY_CUTS = ["2024-02-21 12:30:00", "2024-03-12 12:30:00"]
LATER_DELIVERY_CUTS = ["2024-03-11 12:30:00", "2024-03-21 12:30:00"]

MAX_COPY_DELAY = timedelta(hours=24)


def _set_up_replay(
    spark: SparkSession, store: str | None, cuts: Sequence[str] = DELIVERY_CUTS
) -> tuple[Replay, str]:
    """Create a replay and return it with the monitor's base path."""
    path = store or new_scratch_path(spark, "monitor")
    return Replay(spark, path, cuts), path


def stream_row_checks(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Run the voltage, forecast and null checks on each incoming reading."""
    id_cols = ["reading_id", "loaded_at"]
    readings = load_readings(spark, data_dir).select(
        *id_cols, "kwh", "forecast_kwh", *PHASES
    )
    result_cols = {
        "range_result": RANGE.result(is_voltage_in_range()),
        "relative_result": RANGE.result(usage_meets_forecast()),
        "null_result": NULL.result(col("kwh").isNotNull()),
    }
    replay, path = _set_up_replay(spark, store)
    stream = replay.stream(readings, "loaded_at")
    return replay.run(monitors.monitor_rows(stream, id_cols, result_cols, path))


STREAM_ROW_CHECKS_SQL = f"""
SELECT reading_id, loaded_at, if({sql.VOLTAGE_IN_RANGE}, 'in_range', 'out_of_range') AS range_result,
    CASE {sql.MEETS_FORECAST} WHEN true THEN 'in_range' WHEN false THEN 'out_of_range' END
        AS relative_result,
    if(kwh IS NULL, 'null', 'not_null') AS null_result
FROM meter_reading
"""


def stream_hourly_assessment(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Maintain a voltage assessment per event-time hour, updating it as late data arrives."""
    readings = load_readings(spark, data_dir).select("read_at", "loaded_at", *PHASES)
    replay, path = _set_up_replay(spark, store)
    checked = RANGE.attach(replay.stream(readings, "loaded_at"), is_voltage_in_range())
    return replay.run(monitors.monitor_hours(checked, "read_at", path)).drop(
        "n_undecided"
    )


STREAM_HOURLY_ASSESSMENT_SQL = f"""
SELECT date_trunc('hour', read_at) AS hour_start, count(*) AS n_total,
    count(*) FILTER (NOT {sql.VOLTAGE_IN_RANGE}) AS n_unqualified, n_unqualified / n_total AS ratio,
    {sql.summary()} AS summary
FROM meter_reading WHERE read_at IS NOT NULL GROUP BY hour_start
"""


def stream_duplicate_keys(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Report duplicate reading IDs, regardless of the time between their arrivals."""
    readings = load_readings(spark, data_dir).select("reading_id", "loaded_at")
    replay, path = _set_up_replay(spark, store)
    stream = replay.stream(readings, "loaded_at")
    return replay.run(
        monitors.monitor_duplicates(stream, ["reading_id"], "loaded_at", path)
    )


STREAM_DUPLICATE_KEYS_SQL = """
SELECT reading_id, count(*) AS num, min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at
FROM meter_reading GROUP BY reading_id HAVING num > 1
"""


def stream_missing_hours(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Track missing hours per station and day, clearing gaps as late readings arrive."""
    stations = table(spark, data_dir, "station").select("station_id")
    readings = load_readings(spark, data_dir).select(
        "station_id", "read_at", "loaded_at"
    )
    replay, path = _set_up_replay(spark, store)
    stream = replay.stream(readings, "loaded_at")
    monitor = monitors.monitor_completeness(
        stream, "read_at", stations, DAYS, "read_day", path
    )
    return replay.run(monitor)


STREAM_MISSING_HOURS_SQL = f"""
WITH expected AS (
    SELECT station_id, unnest((SELECT list(hour) FROM {sql.HOURS})) AS hour FROM station
), seen AS (
    SELECT DISTINCT station_id, date_trunc('hour', read_at) AS hour, true AS seen FROM meter_reading
)
SELECT station_id, CAST(hour AS DATE) AS read_day, 24 - count(seen.seen) AS n_missing,
    coalesce(string_agg(strftime(hour, '%H'), ',' ORDER BY hour) FILTER (seen.seen IS NULL), '')
        AS missing_hours,
    {sql.summary("n_missing", "24")} AS summary
FROM expected LEFT JOIN seen USING (station_id, hour) GROUP BY station_id, read_day
"""


def stream_outlier_baseline(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Alert on new readings whose usage is outside their station's historical IQR fences."""
    readings = load_readings(spark, data_dir).select(
        "reading_id", "station_id", "kwh", "loaded_at"
    )
    history, new_readings = split_history(readings)
    replay, path = _set_up_replay(spark, store, LATER_DELIVERY_CUTS)
    fences = monitors.store_fences(history, "kwh", ["station_id"], f"{path}/fences")
    stream = replay.stream(new_readings, "loaded_at").drop("loaded_at")
    return replay.run(
        monitors.monitor_outliers(stream, "kwh", ["station_id"], fences, path)
    )


STREAM_OUTLIER_BASELINE_SQL = f"""
WITH quartiles AS (
    SELECT station_id, {sql.quartiles("kwh")}
    FROM meter_reading WHERE {sql.IS_HISTORICAL} AND isfinite(kwh) GROUP BY station_id
)
SELECT reading_id, station_id, kwh,
    q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM meter_reading JOIN quartiles USING (station_id)
WHERE NOT {sql.IS_HISTORICAL} AND ({sql.is_low_outlier("kwh")} OR {sql.is_high_outlier("kwh")})
"""


def stream_compare(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Flag payments with no matching record replicated to the warehouse within 24 hours."""
    replay, path = _set_up_replay(spark, store)
    comparison = ReplicaComparison(
        source=replay.stream(table(spark, data_dir, "payment"), "paid_at"),
        copy=replay.stream(table(spark, data_dir, "payment_copy"), "copied_at"),
        keys=["payment_id"],
        times=("paid_at", "copied_at"),
        max_delay=MAX_COPY_DELAY,
        path=path,
    )
    replay.run(comparison.monitor)
    comparison.settle()
    return comparison.monitor.read().select(
        "payment_id", "n_matches", "first_copied_at", "result"
    )


STREAM_COMPARE_SQL = f"""
SELECT p.payment_id, count(copied_at) AS n_matches, min(copied_at) AS first_copied_at,
    if(n_matches > 0, 'same', 'different') AS result
FROM payment p LEFT JOIN payment_copy c
    ON {" AND ".join(f"p.{name} = c.{name}" for name in PAYMENT_COLUMNS)}
    AND copied_at BETWEEN paid_at AND paid_at + INTERVAL 24 HOUR
GROUP BY p.payment_id
"""
