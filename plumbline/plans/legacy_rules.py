"""Run a legacy installation's rules unmodified and write to its own result tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from plumbline.functions.columns import quoted
from plumbline.plans.items import Conventions
from plumbline.plans.runner import RuleRunner
from plumbline.plans.runs import date_of
from plumbline.sources.legacy import Layout, read_control_tables


def legacy_conventions(layout: Layout) -> Conventions:
    """Return a legacy installation's conventions for interpreting items and generating run IDs.

    Legacy run IDs don't include the rule name, so two rules must not start with the same run time.
    """
    return Conventions(
        layout.field_names,
        compares_joined_text=True,
        moves_written_bounds=True,
        numbers_runs=True,
    )


def run_legacy_rule(
    spark: SparkSession,
    database: str,
    rule_name: str,
    run_time: datetime,
    prefix: str,
    path: str,
) -> DataFrame:
    """Run a rule from the control tables in a catalog ``database``, storing results under ``path``.

    Queries resolve against the session's catalog. Returns the stored overview rows, each repeated
    once per distinct detail result, with that result's reason, bounds and ``n_rows``.
    """
    layout = Layout(prefix)
    control_tables = read_control_tables(
        lambda name: spark.table(f"{quoted(database)}.{name}")
    )
    store = layout.store_in_folder(spark, path).on(date_of(run_time))
    runner = RuleRunner(spark, store, conventions=legacy_conventions(layout))
    run_ids = [
        row.run_id
        for row in runner.run_rule(control_tables, rule_name, run_time).collect()
    ]

    group_cols = ["run_id", "check_result", "basis", "start_date", "end_date"]
    run_id_col, *result_cols = (layout.detail_columns[name] for name in group_cols)
    detail_df, overview_df = (
        table.stored.read(run_ids) for table in (store.detail, store.overview)
    )
    counts_df = detail_df.groupBy(run_id_col, *result_cols).agg(
        count("*").alias("n_rows")
    )
    return overview_df.join(counts_df, run_id_col, "left").fillna(0, ["n_rows"])
