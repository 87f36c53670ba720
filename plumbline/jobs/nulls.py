"""Null checks on single columns, whole tables, foreign keys and JSON fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from plumbline.functions.json import parse_object
from plumbline.functions.verdicts import summary
from plumbline.jobs import sql_parts as sql
from plumbline.jobs.metering import RUN_TIME, load_daily_readings, load_readings, table
from plumbline.operators.envelope import serialize_checked_rows
from plumbline.operators.nulls import assess_foreign_key, check_nulls, profile_nulls
from plumbline.operators.ranges import in_range
from plumbline.plans.items import NULLS
from plumbline.plans.runs import run_id_of, version_of

PAYLOAD_LIMITS = (0, 89)


def null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings where ``kwh`` is null."""
    return check_nulls(
        load_readings(spark, data_dir).select("reading_id", "meter_id", "kwh"), "kwh"
    )


NULL_CHECK_SQL = f"""
SELECT reading_id, meter_id, kwh,
    {sql.result_and_basis("(kwh IS NOT NULL)", "null", "not_null", "no value")}
FROM meter_reading
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, NaNs and blank strings in every column of the readings."""
    return profile_nulls(load_readings(spark, data_dir))


NULL_PROFILE_SQL = f"""
WITH cells AS (
    UNPIVOT (SELECT {{'type': typeof(COLUMNS(*)), 'text': CAST(COLUMNS(*) AS VARCHAR)}} AS "\\0"
        FROM meter_reading)
    ON COLUMNS(*) INTO NAME column_name VALUE cell
)
SELECT column_name, count(cell) AS n_total, n_total - count(cell.text) AS n_null,
    count(*) FILTER (cell.type = 'DOUBLE' AND cell.text LIKE '%nan') AS n_nan,
    count(*) FILTER (cell.type = 'VARCHAR' AND regexp_full_match(cell.text, ' *')) AS n_blank,
    {sql.summary("n_null")} AS summary, {sql.summary("n_null + n_nan + n_blank")} AS strict_summary
FROM (DESCRIBE meter_reading) LEFT JOIN cells USING (column_name) GROUP BY column_name
"""


def orphan_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per day whose ``meter_id`` is null or missing from the meter table."""
    readings = load_daily_readings(spark, data_dir)
    meters = table(spark, data_dir, "meter")
    daily_stats = assess_foreign_key(
        readings, "meter_id", meters, "meter_id", ["read_day"]
    )
    n_unknown_meters = col("n_unknown_keys").alias("n_unknown_meters")
    return daily_stats.select(
        "read_day",
        "n_total",
        "n_no_id",
        "n_orphans",
        n_unknown_meters,
        "n_unqualified",
        "summary",
    )


ORPHAN_REFERENCE_CHECK_SQL = f"""
SELECT CAST(read_at AS DATE) AS read_day, count(*) AS n_total,
    count(*) FILTER (r.meter_id IS NULL) AS n_no_id,
    count(r.meter_id) FILTER (m.meter_id IS NULL) AS n_orphans,
    count(DISTINCT r.meter_id) FILTER (m.meter_id IS NULL) AS n_unknown_meters,
    n_no_id + n_orphans AS n_unqualified, {sql.summary()} AS summary
FROM meter_reading r LEFT JOIN meter m ON r.meter_id = m.meter_id
GROUP BY read_day
"""


def json_field_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per event type that the JSON field ``k`` is an integer within ``PAYLOAD_LIMITS``."""
    k = parse_object("props", "k bigint")["k"].alias("k")
    events = table(spark, data_dir, "events").select("event_type", k)
    counts_by_type = events.groupBy("event_type").agg(
        count("*").alias("n_total"),
        count_if(col("k").isNull()).alias("n_null"),
        count_if(~in_range(["k"], *PAYLOAD_LIMITS)).alias("n_out_of_range"),
    )
    return counts_by_type.withColumns(
        {"null_summary": summary("n_null"), "range_summary": summary("n_out_of_range")}
    )


JSON_FIELD_CHECK_SQL = f"""
WITH payloads AS (SELECT event_type, if(json_valid(props), props, NULL) AS body FROM events),
fields AS (
    SELECT event_type, CASE WHEN json_type(body, '$.k') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(body ->> '$.k' AS BIGINT) END AS k
    FROM payloads
)
SELECT event_type, count(*) AS n_total, count(*) FILTER (k IS NULL) AS n_null,
    count(*) FILTER (k NOT BETWEEN 0 AND 89) AS n_out_of_range,
    {sql.summary("n_null")} AS null_summary, {sql.summary("n_out_of_range")} AS range_summary
FROM fields GROUP BY event_type
"""


def detail_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check meters for a null tariff and serialize each nested row in the detail table format."""
    detail = serialize_checked_rows(
        check_nulls(table(spark, data_dir, "meter"), "tariff"), keep=["meter_id"]
    )
    run_id = lit(run_id_of(NULLS.method, NULLS.scene, version_of(RUN_TIME))).alias(
        "run_id"
    )
    return detail.select("meter_id", run_id, "sample_json", "check_result", "basis")


DETAIL_ENVELOPE_SQL = """
SELECT meter_id, md5('nullCheck-scene1-1712707200000') AS run_id,
    CAST(json_merge_patch('{}', to_json(meter)) AS VARCHAR) AS sample_json,
    if(tariff IS NULL, 'null', 'not_null') AS check_result,
    if(tariff IS NULL, 'no value', '') AS basis
FROM meter
"""
