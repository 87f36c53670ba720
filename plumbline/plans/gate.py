"""A data quality gate between a load and its downstream consumers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, when

from plumbline.functions.verdicts import PASSED, TOLERANCE, summary
from plumbline.operators.skew import join_lookup_table
from plumbline.sources.digests import require_same_rows
from plumbline.sources.scratch import materialize
from plumbline.sources.tables import BatchTable

PUBLISHED = "published"
HELD = "held"
QUARANTINED = "quarantined"


def apply_quality_gate(
    load_df: DataFrame,
    load_name: str,
    checks: Mapping[str, Column],
    day: str,
    path: str,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Write each row of a load under exactly one ``outcome`` and return the stored rows.

    A row is ``quarantined`` if any of ``checks`` is false or null; ``failed_checks`` lists their
    names, comma-separated. Other rows are ``published`` if their ``day`` passes, else ``held``.

    The three outputs, ``batch=<load_name>/outcome=<outcome>/<day>=<value>/``, are written in one
    pass and committed atomically. Retries are idempotent. Reusing a stored ``load_name`` with
    different rows raises ``NameConflictError``.
    """
    failures = [
        when(~is_valid.eqNullSafe(True), name) for name, is_valid in checks.items()
    ]
    checked_df = load_df.withColumn("failed_checks", concat_ws(",", *failures))
    schema = checked_df.withColumn("outcome", lit(PUBLISHED)).schema
    output_table = BatchTable(load_df.sparkSession, path, schema, ["outcome", day])
    if output_table.has(load_name):
        require_same_rows(
            output_table.read([load_name]), load_df, f"load {load_name!r}"
        )
    else:
        is_invalid = col("failed_checks") != ""
        day_passes = summary(count_if(is_invalid), count("*"), tolerance) == PASSED
        daily_status_df = materialize(
            checked_df.groupBy(day).agg(day_passes.alias("_passes"))
        )
        outcome = (
            when(is_invalid, QUARANTINED)
            .when(col("_passes"), PUBLISHED)
            .otherwise(HELD)
        )
        outcomes_df = join_lookup_table(checked_df, daily_status_df, [day]).withColumn(
            "outcome", outcome
        )
        output_table.append(outcomes_df.hint("rebalance", "outcome", day), load_name)
    return output_table.read([load_name])


def count_outcomes(
    outcomes_df: DataFrame, day: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each day's row counts by outcome and whether the day passed."""
    count_exprs = [
        count_if(col("outcome") == outcome).alias(f"n_{outcome}")
        for outcome in (PUBLISHED, HELD, QUARANTINED)
    ]
    daily_counts_df = outcomes_df.groupBy(day).agg(
        count("*").alias("n_total"), *count_exprs
    )
    return daily_counts_df.withColumn(
        "summary", summary(f"n_{QUARANTINED}", tolerance=tolerance)
    )
