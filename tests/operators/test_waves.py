import random
from datetime import date
from itertools import zip_longest
from math import inf, nan

import pytest
from pyspark.sql.functions import col, lit

from plumbline.operators import assess_waves, check_wave, check_wave_values, waves
from tests.support.brute_force import sort_key
from tests.support.results import (
    as_multiset,
    column,
    max_partition_fraction,
    get_physical_plan,
)

pytestmark = pytest.mark.usefixtures("many_partitions")

LIMITS = ("y>=0.9*x", "y<=1.1*x")


def random_values(count, seed):
    return random.Random(seed).choices(
        [None, nan, inf, 0.0, 1.0, 1.0, 1.0, 1.05, 2.0], k=count
    )


def result(y, x):
    if x is not None:
        return "in_range" if 0.9 * x <= (y or 0) <= 1.1 * x else "out_of_range"


@pytest.mark.parametrize("n_current, n_earlier", [(70, 45), (45, 70), (0, 9), (9, 0)])
def test_values_are_paired_by_rank_for_unequal_sample_sizes(
    frame, monkeypatch, n_current, n_earlier
):
    monkeypatch.setattr(waves, "RANKS_PER_BLOCK", 7)
    current = random_values(n_current, 1)
    earlier = random_values(n_earlier, 2)
    pairs = zip_longest(sorted(current, key=sort_key), sorted(earlier, key=sort_key))
    expected = [
        (rank, rank if rank <= n_current else None, y, x, result(y, x))
        for rank, (y, x) in enumerate(pairs, start=1)
    ]
    samples = frame("v double", current), frame("v double", earlier)
    assert as_multiset(
        check_wave_values(*samples, "v", *LIMITS).drop("basis")
    ) == as_multiset(expected)
    checked = check_wave(*samples, "v", *LIMITS).drop("basis")
    assert as_multiset(checked) == as_multiset(
        (y, rn, label) for _, rn, y, _, label in expected
    )


def test_other_orderable_columns_break_ties(frame):
    current = frame(
        "m map<int, int>, t string, v int", [({1: 1}, "b", 10), ({2: 2}, "a", 10)]
    )
    checked = check_wave(current, frame("v int", [10, 50]), "v", *LIMITS)
    assert "SinglePartition" not in get_physical_plan(checked)
    expected = [("a", 1, "in_range"), ("b", 2, "out_of_range")]
    assert as_multiset(checked.select("t", "rn", "result")) == as_multiset(expected)


def test_rows_are_paired_in_rank_blocks_without_sort_merge_join(spark, monkeypatch):
    monkeypatch.setattr(waves, "RANKS_PER_BLOCK", 50)
    zeros = spark.range(10_000).withColumn("v", lit(0))
    checked = check_wave(zeros, zeros, "v", *LIMITS)
    ranks = column(checked, "rn")
    blocks = [ranks[start : start + 50] for start in range(0, len(ranks), 50)]
    assert sorted(blocks) == [
        [*range(first, first + 50)] for first in range(1, 10_001, 50)
    ]
    assert "SortMergeJoin" not in get_physical_plan(checked)
    assert max_partition_fraction(checked) < 0.25


def test_input_columns_can_share_names_with_internal_columns(frame):
    names = [
        "value",
        "block",
        "last_rank",
        "_x",
        "_block",
        "_latest",
        "_last_row",
        "a.b",
    ]
    current = frame("v int", [10]).select(*[col("v").alias(name) for name in names])
    checked = check_wave(current, frame("value int", [10, 10]), "value", *LIMITS).drop(
        "basis"
    )
    assert checked.columns == [*names, "rn", "result"]
    assert as_multiset(checked) == as_multiset(
        [(*[10] * 8, 1, "in_range"), (*[None] * 9, "out_of_range")]
    )


def test_ranks_of_hot_value_are_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(waves, "RANKS_PER_BLOCK", 50)
    zeros = spark.range(10_000).select(lit(0).alias("v"))
    assert max_partition_fraction(check_wave_values(zeros, zeros, "v", *LIMITS)) < 0.25


def test_each_period_is_compared_to_previous_period(frame):
    df = frame("p bigint, v int", [(0, 10), (1, 10), (1, 99), (4, 1), (None, 1)])
    assessed = assess_waves(df, "v", col("p"), range(1, 5), *LIMITS).sort("period")
    counts = assessed.select(
        "n_current", "n_previous", "n_undecided", "n_unqualified", "summary"
    )
    assert counts.collect() == [
        (2, 1, 1, 0, "passed"),
        (0, 2, 0, 2, "failed"),
        (0, 0, 0, 0, "failed"),
        (1, 0, 1, 0, "passed"),
    ]


@pytest.mark.parametrize(
    "adjacent, expected", [(True, [None, 1, None]), (False, [None, 1, 2])]
)
def test_previous_value_comes_from_prior_day_or_latest_earlier_row(
    frame, adjacent, expected
):
    df = frame(
        "k int, day date, v int", [(1, date(2024, 3, day), day) for day in (1, 2, 9)]
    )
    lagged = waves.with_previous(df, ["k"], "day", "v", "before", adjacent)
    assert column(lagged.sort("day"), "before") == expected
