"""Reporting and maintenance jobs for the result store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plumbline.history.audit import audit_runs, failures_by_field
from plumbline.history.report import monthly_report
from plumbline.history.retention import RetentionPolicy
from plumbline.history.trends import ITEM_KEY, LatestStatus, diff_runs, failure_streaks
from plumbline.jobs import sql_parts as sql
from plumbline.jobs.metering import LEGACY_PREFIX, table
from plumbline.sources import legacy
from plumbline.sources.results import detail_table
from plumbline.sources.scratch import new_scratch_path

RETENTION_CUTOFF = "20231201"

# Run dates that split the overview into three batches. The oldest batch is loaded last.
LOAD_CUTS = ("20231121", "20231221")

_ITEM = ", ".join(ITEM_KEY)


def _load_stored_results(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        table(spark, data_dir, name) for name in ("result_detail", "result_overview")
    ]


def result_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit stored runs for partial writes, run ID collisions and detail/overview mismatches."""
    return audit_runs(*_load_stored_results(spark, data_dir))


RESULT_STORE_AUDIT_SQL = f"""
SELECT run_id, count(summary) AS n_overview, count(sample_json) AS n_detail,
    count(*) FILTER ({sql.IS_UNQUALIFIED}) AS n_unqualified,
    CASE WHEN n_overview = 0 THEN 'no_overview' WHEN n_overview > 1 THEN 'several_overviews'
        WHEN n_detail = 0 THEN 'no_detail'
        WHEN max(summary) <> {sql.summary(n_total="n_detail")} THEN 'mismatch'
        ELSE 'consistent' END AS status
FROM (SELECT * FROM result_detail UNION ALL BY NAME SELECT * FROM result_overview)
GROUP BY run_id
"""


def result_failure_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down failures by check result and the station code in each row's stored JSON."""
    return failures_by_field(*_load_stored_results(spark, data_dir), "station_code")


RESULT_FAILURE_DRILLDOWN_SQL = f"""
WITH failures AS (
    SELECT row_number() OVER () AS row_no, run_id, run_date, check_result,
        if(json_valid(sample_json), sample_json, NULL) ->> '$.station_code' AS station_code
    FROM result_detail WHERE {sql.IS_UNQUALIFIED}
)
SELECT station_code, check_result, count(DISTINCT row_no) AS n_rows,
    count(DISTINCT run_id) AS n_runs, count(DISTINCT rule_name) AS n_rules,
    max(run_date) AS last_run_date
FROM failures LEFT JOIN (SELECT DISTINCT run_id, rule_name FROM result_overview) USING (run_id)
GROUP BY station_code, check_result
"""


def result_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly failed runs and row failure rates by rule, by method and overall."""
    return monthly_report(*_load_stored_results(spark, data_dir))


RESULT_QUALITY_REPORT_SQL = f"""
WITH runs AS (
    SELECT rule_name, check_method, run_id, run_date, bool_or(summary = 'failed') AS failed,
        row_number() OVER () AS run_no
    FROM result_overview GROUP BY rule_name, check_method, run_id, run_date
), groups AS MATERIALIZED (
    SELECT left(run_date, 6) AS run_month,
        ['rule', 'method', 'all'][grouping(rule_name, check_method)] AS level,
        coalesce(rule_name, check_method, 'all') AS group_name,
        count(DISTINCT run_no) AS n_runs, count(DISTINCT run_no) FILTER (failed) AS n_failed,
        count(sample_json) AS n_total, count(*) FILTER ({sql.IS_UNQUALIFIED}) AS n_unqualified,
        n_unqualified / nullif(n_total, 0) AS share
    FROM runs LEFT JOIN (SELECT run_id, sample_json, check_result FROM result_detail) USING (run_id)
    GROUP BY run_month, GROUPING SETS (rule_name, check_method, ())
)
SELECT *, lag(share) OVER (PARTITION BY level, group_name ORDER BY run_month) AS previous_share,
    CASE WHEN share IS NOT NULL THEN 1 + (
        SELECT count(*) FROM groups other
        WHERE other.level = own.level AND other.run_month = own.run_month
            AND other.share > own.share
    ) END AS worst_rank
FROM groups own
"""


def result_latest_status(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the latest status of each rule item after merging out-of-order batches."""
    overview = table(spark, data_dir, "result_overview")
    is_old = col("run_date") < LOAD_CUTS[0]
    is_new = col("run_date") >= LOAD_CUTS[1]
    status = LatestStatus(spark, store or new_scratch_path(spark, "latest-status"))
    for batch_filter in (~is_old & ~is_new, is_new, is_old):
        status.merge(overview.filter(batch_filter))
    return status.read()


RESULT_LATEST_STATUS_SQL = f"""
SELECT {_ITEM}, run_id, run_version, run_date, summary FROM result_overview
QUALIFY row_number() OVER (
    PARTITION BY {_ITEM} ORDER BY run_version DESC, run_id DESC, summary DESC, run_date DESC) = 1
"""


def result_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each rule item's streaks of consecutive failed runs and when it recovered."""
    return failure_streaks(table(spark, data_dir, "result_overview"))


RESULT_FAILURE_STREAKS_SQL = f"""
WITH runs AS (
    SELECT {_ITEM}, run_version, bool_or(summary = 'failed') AS failed
    FROM result_overview GROUP BY ALL
), ordered AS (
    SELECT *, lead(run_version) OVER history AS next_version, row_number() OVER history
        - row_number() OVER (PARTITION BY {_ITEM}, failed ORDER BY run_version) AS streak
    FROM runs WINDOW history AS (PARTITION BY {_ITEM} ORDER BY run_version)
)
SELECT {_ITEM}, min(run_version) AS first_version, max(run_version) AS last_version,
    count(*) AS n_runs, last(next_version ORDER BY run_version) AS recovered_version
FROM ordered WHERE failed GROUP BY {_ITEM}, streak
"""


def result_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's new, fixed and persisting failures against the rule item's previous run."""
    return diff_runs(*_load_stored_results(spark, data_dir))


RESULT_RUN_DIFF_SQL = f"""
WITH steps AS (
    SELECT {_ITEM}, run_id,
        lag(run_id) OVER (PARTITION BY {_ITEM} ORDER BY min(run_version), run_id) AS previous_run_id
    FROM result_overview GROUP BY {_ITEM}, run_id
), failures AS (
    SELECT run_id AS id, list(DISTINCT sample_json) AS texts
    FROM result_detail WHERE {sql.IS_UNQUALIFIED} GROUP BY run_id
)
SELECT {_ITEM}, run_id, previous_run_id, n_now - n_both AS n_new, n_before - n_both AS n_fixed,
    n_both AS n_persisting
FROM (
    SELECT steps.*, coalesce(len(a.texts), 0) AS n_now, coalesce(len(b.texts), 0) AS n_before,
        coalesce(len(list_intersect(a.texts, b.texts)), 0) AS n_both
    FROM steps LEFT JOIN failures a ON a.id = run_id LEFT JOIN failures b ON b.id = previous_run_id
    WHERE previous_run_id IS NOT NULL
)
"""


def result_retention(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Apply the retention policy to the detail table and report kept and removed rows per run.

    The policy is applied twice to simulate two nightly runs; the second removes nothing.
    Retained rows are exposed to other readers as the catalog view ``result_detail_kept``.
    """
    store_path = store or new_scratch_path(spark, "results")
    detail_table(spark, store_path).take_over(
        table(spark, data_dir, "result_detail"), "imported"
    )
    retention = RetentionPolicy(spark, store_path)
    for _ in range(2):
        retention.apply(RETENTION_CUTOFF)
    retention.publish_view("result_detail_kept")
    return retention.report()


RESULT_RETENTION_SQL = f"""
SELECT run_id, run_date, count(*) AS n_before,
    count(*) FILTER (run_date >= '20231201' OR {sql.IS_UNQUALIFIED}) AS n_kept,
    n_before - n_kept AS n_removed
FROM result_detail GROUP BY run_id, run_date
"""


def result_legacy_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export detail rows with the column names and Chinese labels that legacy reports expect."""
    columns = legacy.Layout(LEGACY_PREFIX).detail_columns
    return legacy.to_layout(table(spark, data_dir, "result_detail"), columns)
