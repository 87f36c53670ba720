"""Range checks with constant and relative limits on raw, joined and derived values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from plumbline.functions.verdicts import RANGE
from plumbline.jobs import sql_parts as sql
from plumbline.jobs.metering import (
    FORECAST_LIMITS,
    PHASES,
    VOLTAGE_LIMITS,
    load_daily_readings,
    load_daily_usage,
    load_readings,
    table,
)
from plumbline.operators.assessment import assess, assess_drawn
from plumbline.operators.duplicates import latest_per_key
from plumbline.operators.ranges import (
    NullPolicy,
    check_range,
    check_relative_range,
    in_range,
)
from plumbline.operators.skew import join_lookup_table
from plumbline.operators.waves import with_previous

USE_LIMITS = (0, 10)
MAX_COUNTER_STEP_KWH = 200
MAX_DELAY_SECONDS = 3600


def range_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings where any phase is outside the voltage limits."""
    readings = load_readings(spark, data_dir).select("reading_id", *PHASES)
    return check_range(readings, PHASES, *VOLTAGE_LIMITS)


RANGE_CONSTANT_SQL = f"""
SELECT reading_id, volt_a, volt_b, volt_c, {sql.range_verdict(sql.VOLTAGE_IN_RANGE)} FROM meter_reading
"""


def range_relative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings whose usage is outside the forecast tolerance."""
    readings = load_readings(spark, data_dir).select(
        "reading_id", "kwh", "forecast_kwh"
    )
    return check_relative_range(readings, ["kwh"], "forecast_kwh", *FORECAST_LIMITS)


RANGE_RELATIVE_SQL = f"""
SELECT reading_id, kwh, forecast_kwh, {sql.range_verdict(sql.MEETS_FORECAST)} FROM meter_reading
"""


def range_null_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess usage per day under each null policy to show how the policy affects the result."""
    policies = [policy.value for policy in NullPolicy]
    outcomes = [
        in_range(["kwh"], *USE_LIMITS, policy).alias(policy) for policy in policies
    ]
    counts = load_daily_readings(spark, data_dir).groupBy("read_day", *outcomes).count()
    by_policy = counts.unpivot(
        ["read_day", "count"], policies, "null_policy", "is_good"
    )
    checked = RANGE.attach(by_policy, col("is_good"))
    return assess(checked, ["read_day", "null_policy"], weight=col("count")).select(
        "read_day", "null_policy", "n_total", "n_unqualified", "n_undecided", "summary"
    )


RANGE_NULL_POLICIES_SQL = f"""
SELECT CAST(read_at AS DATE) AS read_day, null_policy, count(*) AS n_total,
    count(*) FILTER (if(kwh IS NULL, null_policy = 'fail', NOT {sql.within("kwh", 0, 10)}))
        AS n_unqualified,
    count(*) FILTER (kwh IS NULL AND null_policy = 'skip') AS n_undecided,
    {sql.summary()} AS summary
FROM (SELECT *, unnest(['zero', 'fail', 'skip']) AS null_policy FROM meter_reading)
GROUP BY read_day, null_policy
"""


def overall_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or fail each station on the fraction of its readings outside the forecast tolerance."""
    stations = table(spark, data_dir, "station").select("station_id")
    readings = load_readings(spark, data_dir)
    checked = check_relative_range(readings, ["kwh"], "forecast_kwh", *FORECAST_LIMITS)
    return assess(checked, ["station_id"], groups=stations)


OVERALL_ASSESSMENT_SQL = f"""
SELECT station_id, count(reading_id) AS n_total,
    count(reading_id) FILTER (forecast_kwh IS NULL) AS n_undecided,
    count(*) FILTER (NOT {sql.MEETS_FORECAST}) AS n_unqualified,
    n_unqualified / nullif(n_total, 0) AS ratio, {sql.summary()} AS summary
FROM station LEFT JOIN meter_reading USING (station_id)
GROUP BY station_id
"""


def assessment_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily voltage failure rate from a 10% random sample of readings."""
    position_cols = {
        "file": col("_metadata.file_name"),
        "row": col("_metadata.row_index"),
    }
    readings = load_daily_readings(spark, data_dir).withColumns(position_cols)
    checked = check_range(readings, PHASES, *VOLTAGE_LIMITS)
    return assess_drawn(checked, ["reading_id", *position_cols], 0.1, ["read_day"])


def joined_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per district and day that phases are within 10% of the station's nominal voltage."""
    stations = table(spark, data_dir, "station").select(
        "station_id", "district", "nominal_volt"
    )
    enriched = join_lookup_table(
        load_daily_readings(spark, data_dir), stations, ["station_id"]
    )
    checked = check_relative_range(
        enriched, PHASES, "nominal_volt", "y>=0.9*x", "y<=1.1*x"
    )
    return assess(checked, ["district", "read_day"]).drop("ratio")


JOINED_RANGE_CHECK_SQL = f"""
SELECT district, CAST(read_at AS DATE) AS read_day, count(*) AS n_total,
    count(*) FILTER (nominal_volt IS NULL) AS n_undecided,
    count(*) FILTER (NOT ({" AND ".join(sql.within_relative_limits(phase, "nominal_volt", 0.9, 1.1) for phase in PHASES)}))
        AS n_unqualified,
    {sql.summary()} AS summary
FROM meter_reading LEFT JOIN station USING (station_id)
GROUP BY district, read_day
"""


def counter_step_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag decreases and spikes in a meter's cumulative counter between consecutive reports."""
    usage = load_daily_usage(spark, data_dir).filter(col("register_kwh").isNotNull())
    reports = latest_per_key(
        usage, ["meter_id", "usage_day"], ["received_at", "register_kwh"]
    )
    reports = reports.filter(col("usage_day").isNotNull()).drop("received_at")
    lagged = with_previous(
        reports,
        ["meter_id"],
        "usage_day",
        "register_kwh",
        "previous_kwh",
        adjacent=False,
    )
    # Subtract as decimals so the delta is exact before the check casts it to double.
    delta = col("register_kwh") - col("previous_kwh")
    return check_range(lagged, [delta], 0, MAX_COUNTER_STEP_KWH, NullPolicy.SKIP)


COUNTER_STEP_CHECK_SQL = f"""
WITH reports AS (
    SELECT meter_id, {sql.USAGE_DAY} AS usage_day, register_kwh FROM daily_usage
    WHERE usage_day IS NOT NULL AND register_kwh IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY meter_id, usage_day ORDER BY received_at DESC, register_kwh DESC) = 1
), steps AS (
    SELECT *, lag(register_kwh) OVER (PARTITION BY meter_id ORDER BY usage_day) AS previous_kwh
    FROM reports
)
SELECT *, {sql.range_verdict("(register_kwh BETWEEN previous_kwh AND previous_kwh + 200)")}
FROM steps
"""


def load_delay_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per load date that ingestion latency is between zero and one hour."""
    delay = (col("loaded_at") - col("read_at")).cast("decimal(18,6)").cast("double")
    load_delays = load_readings(spark, data_dir).select(
        col("loaded_at").cast("date").alias("load_day"), delay.alias("delay")
    )
    measures = {
        "n_early": count_if(col("delay") < 0),
        "n_late": count_if(col("delay") > MAX_DELAY_SECONDS),
        "max_delay_seconds": F.max("delay"),
    }
    checked = check_range(load_delays, ["delay"], 0, MAX_DELAY_SECONDS)
    return assess(checked, ["load_day"], measures=measures).select(
        "load_day",
        "n_total",
        "n_early",
        "n_late",
        "n_unqualified",
        "max_delay_seconds",
        "summary",
    )


LOAD_DELAY_CHECK_SQL = f"""
SELECT CAST(loaded_at AS DATE) AS load_day, count(*) AS n_total,
    count(*) FILTER (delay < 0) AS n_early, count(*) FILTER (delay > 3600) AS n_late,
    n_early + n_late AS n_unqualified, max(delay) AS max_delay_seconds, {sql.summary()} AS summary
FROM (SELECT loaded_at, (epoch_us(loaded_at) - epoch_us(read_at)) / 1e6 AS delay FROM meter_reading)
GROUP BY load_day
"""
