"""Completeness checks for missing days and hours in the feeds, and date key normalization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from plumbline.functions.dates import Grain, period_to_date, period_to_key, shift_day
from plumbline.jobs import sql_parts as sql
from plumbline.jobs.metering import DAYS, HOURS, load_readings, table
from plumbline.operators.completeness import (
    assess_completeness,
    check_missing_dates,
    missing_spans,
)

_VERDICT = sql.result_and_basis(
    "(tag = 1)", "missing", "present", "no rows for this date"
)


def date_key_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct date string in the usage feed to its date keys, or null if unparseable."""
    usage_df = table(spark, data_dir, "daily_usage")
    date_strings_df = usage_df.groupBy("day_text").agg(count("*").alias("n_rows"))
    day_offsets = {"date_key": 0, "day_before": -1, "week_after": 7}
    return date_strings_df.withColumns(
        {name: shift_day("day_text", n) for name, n in day_offsets.items()}
    )


DATE_KEY_NORMALIZE_SQL = f"""
SELECT day_text, n_rows, CAST(strftime(day, '%Y%m%d') AS INT) AS date_key,
    CAST(strftime(day - 1, '%Y%m%d') AS INT) AS day_before,
    CAST(strftime(day + 7, '%Y%m%d') AS INT) AS week_after
FROM (SELECT day_text, count(*) AS n_rows, {sql.USAGE_DAY} AS day FROM daily_usage GROUP BY 1)
"""


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with no rows in the usage feed."""
    checked_df = check_missing_dates(
        table(spark, data_dir, "daily_usage"), "day_text", DAYS
    )
    return checked_df.withColumn("date_tag", col("date_tag").cast("int"))


MISSING_DAYS_SQL = f"""
SELECT *, {_VERDICT} FROM (
    SELECT CAST(strftime(day, '%Y%m%d') AS INT) AS date_tag, least(count(meter_id), 1) AS tag
    FROM {sql.DAYS} LEFT JOIN daily_usage ON {sql.DAY_DIGITS} = strftime(day, '%Y%m%d')
    GROUP BY day
)
"""


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours with no meter readings."""
    checked_df = check_missing_dates(load_readings(spark, data_dir), "read_at", HOURS)
    return checked_df.withColumn("date_tag", col("date_tag").cast("int"))


MISSING_HOURS_SQL = f"""
SELECT *, {_VERDICT} FROM (
    SELECT CAST(strftime(hour, '%Y%m%d%H') AS INT) AS date_tag, least(count(read_at), 1) AS tag
    FROM {sql.HOURS} LEFT JOIN meter_reading ON date_trunc('hour', read_at) = hour
    GROUP BY hour
)
"""


def missing_days_per_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or fail each meter in the usage feed on missing days, and report its longest gap."""
    usage_df = table(spark, data_dir, "daily_usage")
    completeness_df = assess_completeness(usage_df, "day_text", DAYS, ["meter_id"])
    return completeness_df.withColumn(
        "first_missing", period_to_date("first_missing", Grain.DAY)
    )


MISSING_DAYS_PER_METER_SQL = f"""
WITH meters AS (SELECT DISTINCT meter_id FROM daily_usage),
absent AS (
    SELECT meter_id, unnest((SELECT list(day) FROM {sql.DAYS})) AS day FROM meters
    EXCEPT SELECT meter_id, {sql.USAGE_DAY} FROM daily_usage
), gaps AS (
    SELECT meter_id, min(day) AS first_day, count(*) AS length FROM (
        SELECT *, day - CAST(row_number() OVER (PARTITION BY meter_id ORDER BY day) AS INT) AS gap
        FROM absent
    ) GROUP BY meter_id, gap
)
SELECT meter_id, CAST(60 - coalesce(sum(length), 0) AS BIGINT) AS n_present,
    60 - n_present AS n_missing, min(first_day) AS first_missing,
    coalesce(max(length), 0) AS longest_gap, {sql.summary("n_missing", "60")} AS summary
FROM meters LEFT JOIN gaps USING (meter_id) GROUP BY meter_id
"""


def missing_hour_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's outages as ranges of consecutive hours with no readings."""
    stations_df = table(spark, data_dir, "station").select("station_id")
    return missing_spans(
        load_readings(spark, data_dir), "read_at", HOURS, stations_df
    ).select(
        "station_id",
        period_to_key("first_period", Grain.HOUR).cast("int").alias("first_hour"),
        period_to_key("last_period", Grain.HOUR).cast("int").alias("last_hour"),
        col("n_periods").alias("n_hours"),
    )


MISSING_HOUR_SPANS_SQL = f"""
WITH absent AS (
    SELECT station_id, unnest((SELECT list(hour) FROM {sql.HOURS})) AS hour FROM station
    EXCEPT SELECT station_id, date_trunc('hour', read_at) FROM meter_reading
)
SELECT station_id, CAST(strftime(min(hour), '%Y%m%d%H') AS INT) AS first_hour,
    CAST(strftime(max(hour), '%Y%m%d%H') AS INT) AS last_hour, count(*) AS n_hours
FROM (
    SELECT *, hour - to_hours(row_number() OVER (PARTITION BY station_id ORDER BY hour)) AS gap
    FROM absent
)
GROUP BY station_id, gap
"""
