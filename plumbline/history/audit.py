"""Reconcile the stored detail and overview tables.

Detail rows are aggregated per run before being joined to the overview, so the join cost does not
depend on the size of a run.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from plumbline.functions.json import parse_object
from plumbline.functions.verdicts import FAILED, TOLERANCE, is_unqualified, summary
from plumbline.operators.skew import null_safe_join
from plumbline.sources.scratch import materialize


def audit_runs(
    detail: DataFrame, overview: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return one row per ``run_id`` with its row counts and the first matching ``status``.

    ``no_overview``: the run stopped between writes. ``several_overviews``: it was rerun or its id
    collided. ``no_detail``: its sample was empty or its detail was lost. ``mismatch``: the summary
    recomputed from its detail differs from the stored one. Otherwise ``consistent``.
    """
    detail_stats = detail.groupBy("run_id").agg(
        count("*").alias("n_detail"),
        count_if(is_unqualified("check_result")).alias("n_unqualified"),
    )
    overview_stats = overview.groupBy("run_id").agg(
        count("*").alias("n_overview"), F.max("summary").alias("summary")
    )
    count_columns = ["n_overview", "n_detail", "n_unqualified"]
    status = (
        when(col("n_overview") == 0, "no_overview")
        .when(col("n_overview") > 1, "several_overviews")
        .when(col("n_detail") == 0, "no_detail")
        .when(
            col("summary") != summary(n_total="n_detail", tolerance=tolerance),
            "mismatch",
        )
        .otherwise("consistent")
    )
    runs = detail_stats.join(overview_stats, "run_id", "full").fillna(0, count_columns)
    return runs.select("run_id", *count_columns, status.alias("status"))


def count_by_run_date(detail: DataFrame, overview: DataFrame) -> DataFrame:
    """Count overview rows, failed overview rows, detail rows and distinct runs per run date."""
    combined = overview.select("run_date", "run_id", "summary").unionByName(
        detail.select("run_date", "run_id"), allowMissingColumns=True
    )
    return combined.groupBy("run_date").agg(
        count("summary").alias("n_overview"),
        count_if(col("summary") == FAILED).alias("n_failed"),
        count_if(col("summary").isNull()).alias("n_detail"),
        count_distinct("run_id").alias("n_runs"),
    )


def failures_by_field(detail: DataFrame, overview: DataFrame, field: str) -> DataFrame:
    """Aggregate failing rows by a top-level JSON ``field`` and check result.

    Returns row, run and rule counts and the latest run date for each group. The field value is
    null where the field is missing or the JSON is truncated.
    """
    group_keys = [field, "check_result"]
    value = parse_object("sample_json", f"`{field}` string")[field]
    failures = detail.filter(is_unqualified("check_result")).withColumn(field, value)
    per_run = materialize(failures.groupBy(*group_keys, "run_id", "run_date").count())

    totals = per_run.groupBy(*group_keys).agg(
        F.sum("count").alias("n_rows"),
        count_distinct("run_id").alias("n_runs"),
        F.max("run_date").alias("last_run_date"),
    )
    rule_counts = (
        per_run.join(overview.select("run_id", "rule_name").distinct(), "run_id")
        .groupBy(*group_keys)
        .agg(count_distinct("rule_name").alias("n_rules"))
    )
    joined = null_safe_join(totals, rule_counts, group_keys, "left").fillna(
        0, ["n_rules"]
    )
    return joined.select(*group_keys, "n_rows", "n_runs", "n_rules", "last_run_date")
