"""Table schemas, loaders and data quality expectations shared by the utility's jobs."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from plumbline.bounds import Bounds
from plumbline.functions.dates import parse_day
from plumbline.operators.ranges import in_range, in_relative_range
from plumbline.sources.results import DETAIL_SCHEMA, OVERVIEW_SCHEMA
from plumbline.sources.warehouse import Warehouse

SCHEMAS = {
    "station": "station_id bigint, station_code string, district string, nominal_volt double",
    "meter": """meter_id bigint, station_id bigint, serial_no string, account_no string,
        tariff string, capacity_kw int, installed_on date,
        address struct<street string, block_no string, unit_no string>, tags array<string>,
        remark string""",
    "meter_reading": """reading_id bigint, meter_id bigint, station_id bigint,
        read_at timestamp_ntz, loaded_at timestamp_ntz, dt string, hour_key string, kwh double,
        forecast_kwh double, volt_a double, volt_b double, volt_c double, signal_dbm int,
        note string""",
    "reading_review": """review_id bigint, reading_id bigint, is_fault boolean,
        reviewed_at timestamp_ntz""",
    "daily_usage": """meter_id bigint, day_text string, kwh decimal(12,3),
        register_kwh decimal(12,3), received_at timestamp_ntz""",
    "payment": """payment_id bigint, meter_id bigint, pay_date date, amount decimal(12,2),
        channel string, paid_at timestamp_ntz""",
    "payment_copy": """payment_id bigint, meter_id bigint, pay_date date, amount decimal(12,2),
        channel string, copied_at timestamp_ntz""",
    "result_detail": DETAIL_SCHEMA,
    "result_overview": OVERVIEW_SCHEMA,
}

# The date range to validate, and the ingestion time cutoff between historical and new readings.
DAYS = Bounds("2024-02-01", "2024-03-31")
HOURS = Bounds("2024020100", "2024033123")
HISTORY_END = "2024-03-01 00:00:00"

# Scheduled time of the rule runs. Run IDs derive from it, so it never uses the system clock.
RUN_TIME = datetime(2024, 4, 10, tzinfo=UTC)

# Tolerances: mains voltage is 230 V +/- 10%; usage may deviate from its forecast by up to 20%.
PHASES = ["volt_a", "volt_b", "volt_c"]
VOLTAGE_LIMITS = (207, 253)
FORECAST_LIMITS = ("y>=0.8*x", "y<=1.2*x")

# Prefix for field and column names in the legacy system.
LEGACY_PREFIX = "dq"

READING_KEY = ["meter_id", "read_at"]
PAYMENT_COLUMNS = ["payment_id", "meter_id", "pay_date", "amount", "channel"]


def warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Return a Warehouse for the tables in ``data_dir``."""
    return Warehouse(spark, data_dir, SCHEMAS)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a full table by name."""
    return warehouse(spark, data_dir).table(name)


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all meter readings."""
    return table(spark, data_dir, "meter_reading")


def load_daily_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all meter readings, adding the date of ``read_at`` as ``read_day``."""
    return load_readings(spark, data_dir).withColumn(
        "read_day", col("read_at").cast("date")
    )


def load_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily usage feed, adding ``usage_day`` (null if the date can't be parsed)."""
    return table(spark, data_dir, "daily_usage").withColumn(
        "usage_day", parse_day("day_text")
    )


def is_historical() -> Column:
    """Check whether a reading was loaded before ``HISTORY_END``."""
    return col("loaded_at") < HISTORY_END


def split_history(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split readings into historical and new DataFrames at ``HISTORY_END``."""
    return df.filter(is_historical()), df.filter(~is_historical())


def is_voltage_in_range() -> Column:
    """Check whether all three phases are within the voltage limits."""
    return in_range(PHASES, *VOLTAGE_LIMITS)


def usage_meets_forecast() -> Column:
    """Check whether usage is within tolerance of its forecast; null if there is no forecast."""
    return in_relative_range(["kwh"], "forecast_kwh", *FORECAST_LIMITS)
