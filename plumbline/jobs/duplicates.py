"""Duplicate checks on the reading and meter tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when

from plumbline.functions.columns import normalize_text
from plumbline.jobs import sql_parts as sql
from plumbline.jobs.metering import READING_KEY, load_readings, table
from plumbline.operators.clusters import check_duplicate_clusters
from plumbline.operators.duplicates import (
    check_duplicates,
    classify_repeats,
    count_equal_rows,
    legacy_row_key,
)
from plumbline.operators.sketches import estimate_uniqueness
from plumbline.sources.scratch import materialize

# Manually entered placeholders for a missing serial or account number.
PLACEHOLDERS = ["", "UNKNOWN"]

CANDIDATE_KEYS = ["reading_id", "meter_id,read_at", "meter_id,dt", "station_id,read_at"]

_VERDICT = sql.result_and_basis(
    "(num = 1)", "duplicate", "unique", "seen more than once"
)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings that are exact duplicates across all columns."""
    checked_df = check_duplicates(load_readings(spark, data_dir))
    return checked_df.select("reading_id", "loaded_at", "num", "result", "basis")


DUPLICATE_ROWS_SQL = f"""
SELECT *, {_VERDICT}
FROM (SELECT reading_id, loaded_at, count(*) OVER (PARTITION BY r) AS num FROM meter_reading r)
"""


def duplicate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings with the same meter ID and timestamp."""
    readings_df = load_readings(spark, data_dir).select("reading_id", *READING_KEY)
    return check_duplicates(readings_df, READING_KEY)


DUPLICATE_KEY_SQL = f"""
SELECT *, {_VERDICT} FROM (
    SELECT reading_id, meter_id, read_at, count(*) OVER (PARTITION BY meter_id, read_at) AS num
    FROM meter_reading
)
"""


def duplicate_key_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag meters with duplicate serial numbers, ignoring case and surrounding spaces."""
    meters_df = table(spark, data_dir, "meter")
    normalized_df = meters_df.select(
        "meter_id", "serial_no", normalize_text("serial_no").alias("serial_key")
    )
    return check_duplicates(normalized_df, ["serial_key"])


DUPLICATE_KEY_EXPRESSION_SQL = f"""
SELECT *, {_VERDICT} FROM (
    SELECT meter_id, serial_no, upper(trim(serial_no, ' ')) AS serial_key,
        count(*) OVER (PARTITION BY serial_key) AS num
    FROM meter
)
"""


def duplicate_rows_joined_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate addresses by the legacy concatenated key, alongside composite key counts."""
    address_cols = ["street", "block_no", "unit_no"]
    addresses_df = table(spark, data_dir, "meter").select("meter_id", "address.*")
    addresses_df = addresses_df.withColumn("row_text", legacy_row_key(address_cols))
    counts_df = materialize(
        count_equal_rows(addresses_df, address_cols, "num_by_columns").drop(
            *address_cols
        )
    )
    checked_df = check_duplicates(counts_df, ["row_text"])
    return checked_df.select(
        "meter_id", "row_text", "num", "num_by_columns", "result", "basis"
    )


DUPLICATE_ROWS_JOINED_TEXT_SQL = f"""
SELECT *, {_VERDICT} FROM (
    SELECT meter_id, street || block_no || unit_no AS row_text,
        count(*) OVER (PARTITION BY row_text) AS num,
        count(*) OVER (PARTITION BY street, block_no, unit_no) AS num_by_columns
    FROM (SELECT meter_id, address.* FROM meter)
)
"""


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate readings as exact copies, redeliveries or conflicting versions."""
    return classify_repeats(load_readings(spark, data_dir), ["reading_id"], "loaded_at")


DUPLICATE_KEY_CONFLICTS_SQL = """
WITH versions AS (
    SELECT reading_id, count(*) AS n_versions
    FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM meter_reading) GROUP BY reading_id
)
SELECT reading_id, count(*) AS num, count(DISTINCT r) AS n_distinct_rows, n_versions,
    CASE WHEN n_distinct_rows = 1 THEN 'copy' WHEN n_versions = 1 THEN 'resent'
        ELSE 'conflict' END AS kind,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM meter_reading r JOIN versions USING (reading_id)
GROUP BY reading_id, n_versions HAVING num > 1
"""


def duplicate_rate_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uniqueness of each candidate key and of the full row (``*``) in the readings."""
    readings_df = load_readings(spark, data_dir)
    candidate_keys = {name: name.split(",") for name in CANDIDATE_KEYS}
    return estimate_uniqueness(
        readings_df, {**candidate_keys, "*": readings_df.columns}
    )


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate meter records linked by a shared serial or account number."""
    link_keys = [_normalized_link_key("serial_no"), _normalized_link_key("account_no")]
    checked_df = check_duplicate_clusters(
        table(spark, data_dir, "meter"), "meter_id", link_keys
    )
    return checked_df.select("meter_id", "cluster_id", "num", "result")


def _normalized_link_key(name: str) -> Column:
    return when(~normalize_text(name).isin(PLACEHOLDERS), normalize_text(name))
