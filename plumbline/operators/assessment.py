"""Aggregate row-level check results into a pass/fail summary per dataset or group."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from plumbline.functions.columns import named
from plumbline.functions.verdicts import RESULT, TOLERANCE, is_unqualified, summary
from plumbline.operators.skew import null_safe_join

COUNTS = ("n_total", "n_undecided", "n_unqualified")

_SAMPLING_RESOLUTION = 1_000_000


def assess(
    checked_df: DataFrame,
    by: Sequence[str] = (),
    *,
    groups: DataFrame | None = None,
    weight: Column | None = None,
    measures: Mapping[str, Column] | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Summarize check results, either overall or grouped by the ``by`` columns.

    Returns ``n_total``, ``n_undecided``, ``n_unqualified``, any additional aggregates in
    ``measures``, the ``ratio`` of failed rows and the ``summary``. Rows with a null result count
    toward the total but not as failures. Each row is counted ``weight`` times. If ``groups``
    lists the expected groups, exactly those are reported, and an empty group fails.
    """
    weight = lit(1) if weight is None else weight
    aggregates = {
        "n_total": F.sum(weight),
        "n_undecided": F.sum(when(col(RESULT).isNull(), weight)),
        "n_unqualified": F.sum(when(is_unqualified(RESULT), weight)),
        **(measures or {}),
    }
    counts_df = checked_df.groupBy(*map(named, by)).agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    if groups is not None:
        counts_df = null_safe_join(groups, counts_df, by, "left")
    counts_df = counts_df.withColumns({name: coalesce(name, lit(0)) for name in COUNTS})
    return counts_df.withColumns(
        {
            "ratio": try_divide("n_unqualified", "n_total"),
            "summary": summary(tolerance=tolerance),
        }
    )


def assess_drawn(
    checked_df: DataFrame,
    id_columns: Sequence[str],
    fraction: float,
    by: Sequence[str] = (),
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Estimate each group's ``ratio`` and ``summary`` by sampling a fraction of its rows.

    Sampling uses a hash of ``id_columns``, so it is deterministic across reruns, task retries and
    repartitioning. The columns should uniquely identify each row, even among exact duplicates.
    The check expression is evaluated only for sampled rows.
    """
    bucket = pmod(xxhash64(*map(named, id_columns)), _SAMPLING_RESOLUTION)
    is_sampled = bucket < round(fraction * _SAMPLING_RESOLUTION)
    sampling_columns = {"_is_drawn": is_sampled, RESULT: when(is_sampled, col(RESULT))}
    grouped = checked_df.withColumns(sampling_columns).groupBy(*map(named, by))
    counts_df = grouped.agg(
        count("*").alias("n_total"),
        count_if("_is_drawn").alias("n_drawn"),
        count_if(is_unqualified(RESULT)).alias("n_unqualified"),
    )
    estimates = {
        "ratio": try_divide("n_unqualified", "n_drawn"),
        "summary": summary(n_total="n_drawn", tolerance=tolerance),
    }
    return counts_df.withColumns(estimates).drop("n_unqualified")


def scorecard(
    assessments: Mapping[str, DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Union the assessments of multiple checks, labeling each with its ``check_name``."""
    summary_dfs = [
        assessment_df.select(
            *map(named, by),
            lit(name).alias("check_name"),
            "n_total",
            "n_unqualified",
            "summary",
        )
        for name, assessment_df in assessments.items()
    ]
    return reduce(DataFrame.unionByName, summary_dfs)
