"""Jobs that reconcile the billing system's payments with their warehouse replica."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, lit, when

from plumbline.jobs import sql_parts as sql
from plumbline.jobs.metering import PAYMENT_COLUMNS, RUN_TIME, table
from plumbline.operators.compare import (
    compare_counts,
    compare_keyed,
    compare_rows,
    compare_totals,
    list_positions,
)
from plumbline.operators.sketches import estimate_overlap
from plumbline.plans.repair import COPY, SOURCE, ReplicaTable
from plumbline.sources.scratch import new_scratch_path

_COLUMNS = ", ".join(PAYMENT_COLUMNS)
_ORDER = ", ".join(f"{column} NULLS FIRST" for column in PAYMENT_COLUMNS)
_BOTH_SIDES = f"""(SELECT {_COLUMNS}, true AS is_source FROM payment
    UNION ALL SELECT {_COLUMNS}, false FROM payment_copy)"""
_COUNTS = (
    "count(*) FILTER (is_source) AS n_source, count(*) FILTER (NOT is_source) AS n_copy"
)
_WORDING = ("different", "same", "on one side only")


def _load_payment_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ["payment", "payment_copy"]
    return [
        table(spark, data_dir, name).select(*PAYMENT_COLUMNS) for name in table_names
    ]


def compare_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct payment row from either table with its match result and row numbers."""
    position_cols = {
        name: _format_positions(col(name)) for name in ("rn_source", "rn_copy")
    }
    return compare_rows(*_load_payment_tables(spark, data_dir)).withColumns(
        position_cols
    )


def _format_positions(span: Column) -> Column:
    """Format a row number range as a comma-separated string, e.g. ``4,5,6``."""
    return array_join(list_positions(span).cast("array<string>"), ",")


def _positions_sql(table_name: str, name: str) -> str:
    return f"""(SELECT {_COLUMNS}, string_agg(rn, ',' ORDER BY rn) AS {name}
        FROM (SELECT *, row_number() OVER (ORDER BY {_ORDER}) AS rn FROM {table_name})
        GROUP BY ALL)"""


COMPARE_SETS_SQL = f"""
SELECT *, {sql.result_and_basis("(rn_source IS NOT NULL AND rn_copy IS NOT NULL)", *_WORDING)}
FROM {_positions_sql("payment", "rn_source")}
FULL JOIN {_positions_sql("payment_copy", "rn_copy")} USING ({_COLUMNS})
"""


def compare_position_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a null-safe comparison, reporting duplicate rows as compact row number ranges."""
    comparison_df = compare_rows(*_load_payment_tables(spark, data_dir), null_safe=True)
    span_cols = [
        col(f"rn_{side}.{bound}").alias(f"{bound}_in_{side}")
        for side in ("source", "copy")
        for bound in ("first", "last")
    ]
    return comparison_df.select(*PAYMENT_COLUMNS, *span_cols, "result", "basis")


COMPARE_POSITION_SPANS_SQL = f"""
SELECT {_COLUMNS},
    min(rn) FILTER (is_source) AS first_in_source, max(rn) FILTER (is_source) AS last_in_source,
    min(rn) FILTER (NOT is_source) AS first_in_copy, max(rn) FILTER (NOT is_source) AS last_in_copy,
    {sql.result_and_basis("(count(DISTINCT is_source) = 2)", *_WORDING)}
FROM (
    SELECT *, row_number() OVER (PARTITION BY is_source ORDER BY {_ORDER}) AS rn FROM {_BOTH_SIDES}
)
GROUP BY {_COLUMNS}
"""


def compare_null_safe_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and replica as sets and by row counts, using null-safe equality."""
    return compare_counts(*_load_payment_tables(spark, data_dir))


COMPARE_NULL_SAFE_COUNTS_SQL = f"""
SELECT {_COLUMNS}, {_COUNTS},
    if(n_source > 0 AND n_copy > 0, 'same', 'different') AS set_result,
    if(n_source = n_copy, 'same', 'different') AS count_result
FROM {_BOTH_SIDES} GROUP BY {_COLUMNS}
"""


def compare_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily row counts and amount totals to find the days that need reloading."""
    return compare_totals(
        *_load_payment_tables(spark, data_dir), ["pay_date"], "amount"
    )


COMPARE_DAILY_TOTALS_SQL = f"""
SELECT pay_date, {_COUNTS},
    CAST(coalesce(sum(amount) FILTER (is_source), 0) AS DECIMAL(22, 2)) AS source_total,
    CAST(coalesce(sum(amount) FILTER (NOT is_source), 0) AS DECIMAL(22, 2)) AS copy_total,
    CAST(copy_total - source_total AS DECIMAL(23, 2)) AS difference,
    {sql.result_and_basis("(n_source = n_copy AND difference = 0)", *_WORDING)}
FROM {_BOTH_SIDES} GROUP BY pay_date
"""


def compare_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing, extra, duplicate or changed payments in the replica, with changed columns."""
    return compare_keyed(*_load_payment_tables(spark, data_dir), ["payment_id"])


_CHANGES = ", ".join(
    f"CASE WHEN bool_or(p.{name} IS DISTINCT FROM c.{name}) THEN '{name}' END"
    for name in PAYMENT_COLUMNS[1:]
)
COMPARE_BY_KEY_SQL = f"""
SELECT coalesce(p.payment_id, c.payment_id) AS payment_id, count(c.payment_id) AS n_copies,
    CASE WHEN n_copies > 0 AND count(p.payment_id) > 0 THEN concat_ws(',', {_CHANGES}) END
        AS changed_columns,
    CASE WHEN n_copies = 0 THEN 'only_source' WHEN count(p.payment_id) = 0 THEN 'only_copy'
        WHEN changed_columns <> '' THEN 'changed' WHEN n_copies > 1 THEN 'repeated'
        ELSE 'same' END AS status
FROM payment p FULL JOIN payment_copy c ON p.payment_id = c.payment_id GROUP BY 1
"""


def compare_overlap_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily overlap between source and replica as a pre-check for a full comparison."""
    return estimate_overlap(*_load_payment_tables(spark, data_dir), ["pay_date"])


def copy_repair(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Reload the days where the replica differs from the source, and return a daily report.

    The repair runs twice to simulate a scheduler retry; the second run is a no-op.
    """
    replica_df = table(spark, data_dir, "payment_copy")
    path = store or new_scratch_path(spark, "copy")
    replica = ReplicaTable(spark, path, replica_df.schema, "pay_date", PAYMENT_COLUMNS)
    replica.rows.take_over(replica_df, "imported")
    run_timestamp = lit(f"{RUN_TIME:%F %T}").cast("timestamp_ntz")
    for _ in range(2):
        replica.repair(
            table(spark, data_dir, "payment").withColumn("copied_at", run_timestamp)
        )

    report_dfs = [
        replica.rows.read(["imported"]).select("pay_date", lit("before").alias("side")),
        replica.evidence().select("pay_date", "side", "n_rows"),
        replica.rows.read().select(
            "pay_date", lit("after").alias("side"), "amount", "copied_at"
        ),
    ]
    n_before, n_missing, n_extra, n_after = (
        F.sum(when(col("side") == side, coalesce("n_rows", lit(1))).otherwise(0))
        for side in ("before", SOURCE, COPY, "after")
    )
    action = when(n_missing + n_extra == 0, "kept").when(n_after == 0, "removed")
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), report_dfs
    )
    return combined_df.groupBy("pay_date").agg(
        n_before.alias("n_before"),
        n_missing.alias("n_lacking"),
        n_extra.alias("n_surplus"),
        action.otherwise("reloaded").alias("action"),
        n_after.alias("n_after"),
        F.sum("amount").alias("amount_after"),
        F.max("copied_at").alias("last_copied_at"),
    )


COPY_REPAIR_SQL = f"""
WITH lacking AS (SELECT {_COLUMNS} FROM payment EXCEPT ALL SELECT {_COLUMNS} FROM payment_copy),
surplus AS (SELECT {_COLUMNS} FROM payment_copy EXCEPT ALL SELECT {_COLUMNS} FROM payment)
SELECT pay_date, count(copied_at) AS n_before, count(lacks) AS n_lacking,
    count(exceeds) AS n_surplus,
    CASE WHEN n_lacking + n_surplus = 0 THEN 'kept' WHEN count(paid_at) = 0 THEN 'removed'
        ELSE 'reloaded' END AS action,
    count(paid_at) AS n_after,
    CAST(sum(amount) FILTER (paid_at IS NOT NULL) AS DECIMAL(22, 2)) AS amount_after,
    CASE action WHEN 'kept' THEN max(copied_at) WHEN 'reloaded' THEN TIMESTAMP '2024-04-10' END
        AS last_copied_at
FROM (
    FROM payment UNION ALL BY NAME FROM payment_copy
    UNION ALL BY NAME SELECT pay_date, true AS lacks FROM lacking
    UNION ALL BY NAME SELECT pay_date, true AS exceeds FROM surplus
)
GROUP BY pay_date
"""
