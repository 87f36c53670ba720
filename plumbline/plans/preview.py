"""Dry-run rules without writing any results.

Only counts are needed, so Spark skips JSON serialization and reads just the inspected columns. A
sample with computed columns is also evaluated once in full, since any of them could fail a run.
"""

from collections.abc import Sequence
from dataclasses import asdict
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from plumbline.bounds import Bounds
from plumbline.functions.verdicts import ERROR, RESULT, TOLERANCE
from plumbline.operators.assessment import assess
from plumbline.operators.envelope import serialize_checked_rows
from plumbline.plans.failures import ItemError, blaming_the_query
from plumbline.plans.items import Conventions, Item
from plumbline.plans.routes import check_item
from plumbline.plans.samples import SqlRunner, force_evaluation, query_sample
from plumbline.plans.validation import load_items
from plumbline.session import PARALLEL_ITEMS, run_in_parallel
from plumbline.sources.control import ControlTables
from plumbline.sources.local import create_local_table

_SCHEMA = """rule_item_id bigint, rule_name string, check_category string, check_method string,
    check_scene string, n_total bigint, n_undecided bigint, n_unqualified bigint, summary string,
    reason string"""


def preview_rules(
    control_tables: ControlTables,
    sql: SqlRunner | None = None,
    *,
    parallel_items: int = PARALLEL_ITEMS,
    tolerance: float = TOLERANCE,
    conventions: Conventions = Conventions(),
    inspected_only: bool = False,
) -> DataFrame:
    """Return the counts and ``summary`` a run would produce for each item, or its error ``reason``.

    ``inspected_only`` skips the other columns of computed samples, so their errors go undetected.
    """
    spark = control_tables.items.sparkSession
    sql = sql or spark.sql

    @cache
    def find_query_error(query: str, bounds: Bounds) -> ItemError | None:
        try:
            with blaming_the_query():
                force_evaluation(query_sample(query, bounds, sql))
        except ItemError as error:
            return error
        return None

    def plan_assessment(item: Item, bounds: Bounds) -> DataFrame | ItemError:
        try:
            detail_df = serialize_checked_rows(check_item(item, bounds, sql))
        except ItemError as error:
            return error
        if not inspected_only and (
            query_error := find_query_error(item.check_content, bounds)
        ):
            return query_error
        return assess(
            detail_df.withColumnRenamed("check_result", RESULT), tolerance=tolerance
        )

    def preview_sample(sample_items: list[tuple[Item, Bounds]]) -> list[dict]:
        plans = [plan_assessment(item, bounds) for item, bounds in sample_items]
        results = iter(
            _evaluate_assessments(spark, [p for p in plans if isinstance(p, DataFrame)])
        )
        return [
            asdict(item)
            | (_error_result(plan) if isinstance(plan, ItemError) else next(results))
            for (item, _), plan in zip(sample_items, plans)
        ]

    items_by_sample: dict[tuple, list[tuple[Item, Bounds]]] = {}
    for item, bounds in load_items(control_tables, conventions):
        items_by_sample.setdefault((item.check_content, bounds), []).append(
            (item, bounds)
        )
    result_groups = run_in_parallel(
        spark, preview_sample, items_by_sample.values(), parallel_items
    )
    rows = [
        row
        for group in result_groups
        for sample_results in group
        for row in sample_results
    ]
    return create_local_table(
        spark, _SCHEMA, sorted(rows, key=lambda row: row["rule_item_id"])
    )


def _evaluate_assessments(
    spark: SparkSession, assessments: Sequence[DataFrame]
) -> list[dict]:
    """Evaluate assessments as scalar subqueries of a single query so Spark can share their scan."""
    if not assessments:
        return []
    subqueries = [assessment.select(struct("*")).scalar() for assessment in assessments]
    try:
        with blaming_the_query():
            (results,) = spark.range(1, numPartitions=1).select(*subqueries).collect()
    except ItemError as error:
        if len(assessments) == 1:
            return [_error_result(error)]
        return [
            _evaluate_assessments(spark, [assessment])[0] for assessment in assessments
        ]
    return [result.asDict() for result in results]


def _error_result(error: ItemError) -> dict:
    return {"summary": ERROR, "reason": error.reason}
