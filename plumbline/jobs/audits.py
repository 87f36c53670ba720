"""Jobs that combine several checks: scorecards, a quality gate and incremental rechecks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from plumbline import operators
from plumbline.bounds import Bounds
from plumbline.functions.dates import HOURS_PER_DAY
from plumbline.functions.verdicts import RESULT, summary
from plumbline.jobs import sql_parts as sql
from plumbline.jobs.metering import (
    READING_KEY,
    load_daily_readings,
    split_history,
    is_voltage_in_range,
    warehouse,
)
from plumbline.operators.assessment import assess, scorecard
from plumbline.operators.completeness import hour_bitmask
from plumbline.plans.gate import apply_quality_gate, count_outcomes
from plumbline.plans.recheck import DuplicateStatus
from plumbline.sources.scratch import new_scratch_path

ORDER_DAYS = Bounds("1995-01-01", "2001-08-01")
RATE_LIMITS = (0, 0.08)


def daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize range, null, outlier, duplicate and missing-hour checks on the readings by day."""
    readings_df = load_daily_readings(spark, data_dir).filter(
        col("read_at").isNotNull()
    )
    group_cols = ["read_day"]
    # All checks except the outlier check share a single scan, pre-aggregated by key.
    key_counts_df = readings_df.groupBy(*group_cols, *READING_KEY).agg(
        count("*").alias("num"),
        count_if(~is_voltage_in_range()).alias("n_out_of_range"),
        count_if(col("kwh").isNull()).alias("n_null"),
    )
    n_rows = col("num")
    check_counts = {
        "range": (F.sum(n_rows), F.sum("n_out_of_range")),
        "null": (F.sum(n_rows), F.sum("n_null")),
        "duplicate": (F.sum(n_rows), F.sum(when(n_rows > 1, n_rows).otherwise(0))),
        "missing": (
            lit(HOURS_PER_DAY),
            HOURS_PER_DAY - bit_count(hour_bitmask("read_at")),
        ),
    }
    check_structs = [
        struct(
            lit(name).alias("check_name"),
            n_total.alias("n_total"),
            n_failed.alias("n_unqualified"),
        )
        for name, (n_total, n_failed) in check_counts.items()
    ]
    counts_df = (
        key_counts_df.groupBy(*group_cols)
        .agg(array(*check_structs).alias("lines"))
        .select(*group_cols, inline("lines"))
    )
    outlier_summary_df = scorecard(
        {"outlier": operators.assess_outliers(readings_df, "kwh", group_cols)},
        group_cols,
    )
    return outlier_summary_df.unionByName(counts_df.withColumn("summary", summary()))


DAILY_SCORECARD_SQL = f"""
WITH sample AS (
    SELECT *, CAST(read_at AS DATE) AS read_day,
        count(*) OVER (PARTITION BY meter_id, read_at) AS num
    FROM meter_reading WHERE read_at IS NOT NULL
), quartiles AS (SELECT read_day, {sql.quartiles("kwh")} FROM sample GROUP BY read_day)
SELECT *, {sql.summary()} AS summary FROM (
    SELECT read_day, unnest(['range', 'null', 'outlier', 'duplicate', 'missing']) AS check_name,
        unnest([count(*), count(*), count(*), count(*), 24]) AS n_total,
        unnest([count(*) FILTER (NOT {sql.VOLTAGE_IN_RANGE}), count(*) FILTER (kwh IS NULL),
            count(*) FILTER ({sql.is_low_outlier("kwh")} OR {sql.is_high_outlier("kwh")}),
            count(*) FILTER (num > 1), 24 - count(DISTINCT hour(read_at))]) AS n_unqualified
    FROM sample JOIN quartiles USING (read_day) GROUP BY read_day
)
"""


def star_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the order tables' rates, line item keys, customer keys, dates and order keys."""
    tables = warehouse(spark, data_dir)
    line_items_df, orders_df, customers_df = map(
        tables.table, ["lineitem", "orders", "customer"]
    )
    rate_check_df = operators.check_range(
        line_items_df, ["l_discount", "l_tax"], *RATE_LIMITS
    )
    date_check_df = operators.check_missing_dates(orders_df, "o_orderdate", ORDER_DAYS)
    key_comparison_df = operators.compare_counts(
        orders_df.select(col("o_orderkey").alias("key")),
        line_items_df.select(col("l_orderkey").alias("key")),
    )
    duplicate_summary_df = operators.assess_duplicates(
        line_items_df, ["l_orderkey", "l_linenumber"]
    )
    foreign_key_summary_df = operators.assess_foreign_key(
        orders_df, "o_custkey", customers_df, "c_custkey"
    )
    return scorecard(
        {
            "discount_tax_range": assess(rate_check_df),
            "line_key_duplicate": duplicate_summary_df,
            "order_customer_null": foreign_key_summary_df,
            "order_days_missing": assess(date_check_df),
            "order_keys_compare": assess(
                key_comparison_df.withColumnRenamed("set_result", RESULT)
            ),
        }
    )


STAR_SCHEMA_AUDIT_SQL = f"""
SELECT *, {sql.summary()} AS summary FROM (
    SELECT 'discount_tax_range' AS check_name, count(*) AS n_total, count(*) FILTER (
        NOT ({sql.within("l_discount", 0, 0.08)} AND {sql.within("l_tax", 0, 0.08)})
    ) AS n_unqualified FROM lineitem
    UNION ALL SELECT 'line_key_duplicate', count(*), count(*) FILTER (num > 1)
    FROM (SELECT count(*) OVER (PARTITION BY l_orderkey, l_linenumber) AS num FROM lineitem)
    UNION ALL SELECT 'order_customer_null', count(*), count(*) FILTER (c_custkey IS NULL)
    FROM orders LEFT JOIN customer ON o_custkey = c_custkey
    UNION ALL SELECT 'order_days_missing', count(*), count(*) FILTER (seen IS NULL)
    FROM generate_series(DATE '1995-01-01', DATE '2001-08-01', INTERVAL 1 DAY) AS days(day)
    LEFT JOIN (SELECT DISTINCT CAST(o_orderdate AS DATE) AS seen FROM orders) ON day = seen
    UNION ALL SELECT 'order_keys_compare', count(*), count(*) - count(o_orderkey = l_orderkey)
    FROM orders FULL JOIN (SELECT DISTINCT l_orderkey FROM lineitem) ON o_orderkey = l_orderkey
)
"""


def quality_gate_publish(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    load_name: str = "meter_reading",
) -> DataFrame:
    """Publish valid readings from passing days, hold failing days and quarantine invalid rows.

    The gate is applied twice to simulate a scheduler retry; the second call writes nothing.
    Each new load into the same store needs a unique ``load_name``.
    """
    checks = {
        "read_at_null": col("read_at").isNotNull(),
        "kwh_null": col("kwh").isNotNull(),
        "voltage_range": is_voltage_in_range(),
    }
    readings_df = load_daily_readings(spark, data_dir)
    path = store or new_scratch_path(spark, "gate")
    apply_quality_gate(readings_df, load_name, checks, "read_day", path)
    gate_result = apply_quality_gate(readings_df, load_name, checks, "read_day", path)
    return count_outcomes(gate_result, "read_day")


QUALITY_GATE_PUBLISH_SQL = f"""
SELECT read_day, n_total, if(summary = 'passed', n_total - n_unqualified, 0) AS n_published,
    if(summary = 'failed', n_total - n_unqualified, 0) AS n_held, n_unqualified AS n_quarantined,
    summary
FROM (
    SELECT CAST(read_at AS DATE) AS read_day, count(*) AS n_total,
        count(*) FILTER (read_at IS NULL OR kwh IS NULL OR NOT {sql.VOLTAGE_IN_RANGE}) AS n_unqualified,
        {sql.summary()} AS summary
    FROM meter_reading GROUP BY read_day
)
"""


def late_rows_recheck(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Persist duplicate check results per station and day, then update them with late data.

    The second batch is applied twice to simulate a scheduler retry, and is counted only once.
    """
    readings_df = load_daily_readings(spark, data_dir)
    path = store or new_scratch_path(spark, "duplicate-status")
    status = DuplicateStatus(
        spark, path, readings_df.schema, READING_KEY, "read_day", ["station_id"]
    )
    history_df, new_df = split_history(readings_df)
    status.apply(history_df, 1, earlier=None)
    for _ in range(2):
        status.apply(new_df, 2, earlier=history_df)
    return status.read()


LATE_ROWS_RECHECK_SQL = f"""
SELECT station_id, CAST(read_at AS DATE) AS read_day, count(*) AS n_total,
    count(*) FILTER (num > 1) AS n_unqualified, {sql.summary()} AS summary,
    CASE WHEN bool_and({sql.IS_HISTORICAL}) THEN 'kept' WHEN bool_or({sql.IS_HISTORICAL}) THEN 'updated'
        ELSE 'inserted' END AS last_change
FROM (
    SELECT *, count(*) OVER (PARTITION BY station_id, meter_id, read_at) AS num FROM meter_reading
)
GROUP BY station_id, read_day
"""
