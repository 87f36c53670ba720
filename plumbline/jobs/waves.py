"""Period-over-period fluctuation (wave) checks on readings and usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plumbline.bounds import Bounds
from plumbline.functions.columns import as_double
from plumbline.functions.dates import (
    Grain,
    period_to_date,
    period_to_key,
    time_to_period,
)
from plumbline.jobs import sql_parts as sql
from plumbline.jobs.metering import DAYS, HOURS, load_daily_usage, load_readings
from plumbline.operators.duplicates import latest_per_key
from plumbline.operators.ranges import check_relative_range
from plumbline.operators.waves import (
    assess_waves,
    check_volume_wave,
    check_wave,
    check_wave_values,
    with_previous,
)

USE_WAVE_LIMITS = ("y>=0.9*x", "y<=1.1*x")
VOLUME_WAVE_LIMITS = ("y>=0.5*x", "y<=1.5*x")

# Start on the second day so the comparison period, one day earlier, is fully covered by readings.
WAVE_PERIOD = Bounds("2024-02-02", DAYS.end)

_HAS_HELD = sql.within_relative_limits("y", "x", 0.9, 1.1)


def wave_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a period's usage values, paired by rank, with the period shifted back one day."""
    readings = load_readings(spark, data_dir)
    current = readings.filter(WAVE_PERIOD.contain("read_at"))
    previous = readings.filter(WAVE_PERIOD.previous().contain("read_at"))
    return check_wave_values(current, previous, "kwh", *USE_WAVE_LIMITS)


WAVE_PERIOD_SQL = f"""
WITH later AS (
    SELECT row_number() OVER (ORDER BY kwh NULLS FIRST) AS rn, kwh AS y FROM meter_reading
    WHERE CAST(read_at AS DATE) BETWEEN '2024-02-02' AND '2024-03-31'
), earlier AS (
    SELECT row_number() OVER (ORDER BY kwh NULLS FIRST) AS xrn, kwh AS x FROM meter_reading
    WHERE CAST(read_at AS DATE) BETWEEN '2024-02-01' AND '2024-03-30'
)
SELECT coalesce(rn, xrn) AS pair_rank, rn, y, x, {sql.range_verdict(_HAS_HELD)}
FROM later FULL JOIN earlier ON rn = xrn
"""


def wave_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``wave_period`` check at row level to identify readings outside the tolerance."""
    readings = load_readings(spark, data_dir)
    current, previous = (
        readings.filter(bounds.contain("read_at")).select("reading_id", "kwh")
        for bounds in (WAVE_PERIOD, WAVE_PERIOD.previous())
    )
    return check_wave(current, previous, "kwh", *USE_WAVE_LIMITS)


WAVE_ROWS_SQL = f"""
SELECT reading_id, y AS kwh, rn, result, basis FROM ({WAVE_PERIOD_SQL}) LEFT JOIN (
    SELECT reading_id, row_number() OVER (ORDER BY kwh NULLS FIRST, reading_id) AS rn
    FROM meter_reading WHERE CAST(read_at AS DATE) BETWEEN '2024-02-02' AND '2024-03-31'
) USING (rn)
"""


def wave_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect day-over-day shifts in the usage distribution."""
    day = time_to_period("read_at", Grain.DAY)
    readings = load_readings(spark, data_dir).filter(
        DAYS.with_previous().contain("read_at")
    )
    stats = assess_waves(readings, "kwh", day, DAYS.periods, *USE_WAVE_LIMITS)
    counts = ["n_current", "n_previous", "n_total", "n_undecided", "n_unqualified"]
    return stats.select(
        period_to_date("period", Grain.DAY).alias("read_day"), *counts, "summary"
    )


WAVE_DAILY_SQL = f"""
WITH ranked AS (
    SELECT CAST(read_at AS DATE) AS day, kwh,
        row_number() OVER (PARTITION BY day ORDER BY kwh NULLS FIRST) AS rn
    FROM meter_reading
), pairs AS (
    SELECT coalesce(a.day, b.day + 1) AS day, a.rn, b.rn AS xrn, a.kwh AS y, b.kwh AS x
    FROM ranked a FULL JOIN ranked b ON a.day = b.day + 1 AND a.rn = b.rn
)
SELECT day AS read_day, count(rn) AS n_current, count(xrn) AS n_previous,
    greatest(n_current, n_previous) AS n_total, n_total - count(x) AS n_undecided,
    count(*) FILTER (NOT {_HAS_HELD}) AS n_unqualified, {sql.summary()} AS summary
FROM {sql.DAYS} LEFT JOIN pairs USING (day) GROUP BY day
"""


def wave_by_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each meter's usage day over day, using the latest record for each day."""
    usage = load_daily_usage(spark, data_dir)
    reports = latest_per_key(usage, ["meter_id", "usage_day"], ["received_at", "kwh"])
    reports = reports.filter(col("usage_day").isNotNull())
    daily_usage = reports.select("meter_id", "usage_day", as_double("kwh").alias("y"))
    lagged = with_previous(
        daily_usage, ["meter_id"], "usage_day", "y", "x", adjacent=True
    )
    return check_relative_range(lagged, ["y"], "x", *USE_WAVE_LIMITS)


WAVE_BY_METER_SQL = f"""
WITH reports AS (
    SELECT meter_id, {sql.USAGE_DAY} AS usage_day, CAST(kwh AS DOUBLE) AS y FROM daily_usage
    WHERE usage_day IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY meter_id, usage_day ORDER BY received_at DESC, kwh DESC NULLS LAST) = 1
)
SELECT *, {sql.range_verdict(_HAS_HELD)} FROM (
    SELECT a.*, b.y AS x
    FROM reports a LEFT JOIN reports b ON a.meter_id = b.meter_id AND a.usage_day = b.usage_day + 1
)
"""


def wave_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours whose reading count spikes or drops relative to the previous hour."""
    checked = check_volume_wave(
        load_readings(spark, data_dir), "read_at", HOURS, *VOLUME_WAVE_LIMITS
    )
    date_tag = period_to_key("period", Grain.HOUR).cast("int").alias("date_tag")
    return checked.select(date_tag, "y", "x", "result", "basis")


WAVE_HOURLY_VOLUME_SQL = f"""
WITH counts AS (
    SELECT date_trunc('hour', read_at) AS hour, count(*) AS n FROM meter_reading GROUP BY hour
)
SELECT *, {sql.range_verdict(sql.within_relative_limits("y", "x", 0.5, 1.5))} FROM (
    SELECT CAST(strftime(h.hour, '%Y%m%d%H') AS INT) AS date_tag,
        coalesce(a.n, 0) AS y, coalesce(b.n, 0) AS x
    FROM {sql.HOURS} h
    LEFT JOIN counts a ON a.hour = h.hour LEFT JOIN counts b ON b.hour = h.hour - INTERVAL 1 HOUR
)
"""
