from math import inf, nan

import pytest

from plumbline.jobs.metering import load_readings
from plumbline.operators import (
    NullPolicy,
    assess,
    check_nulls,
    check_range,
    check_relative_range,
)
from tests.support.results import column, get_physical_plan

IN, OUT = "in_range", "out_of_range"


def test_all_columns_must_be_within_inclusive_limits(frame):
    df = frame("a double, b int", [(1.0, 9), (0.999, 5), (5.0, 10), (nan, 5), (inf, 5)])
    checked = check_range(df, ["a", "b"], 1, 9)
    assert column(checked, "result") == [IN, OUT, OUT, OUT, OUT]
    assert column(checked, "basis") == [""] + ["outside its limits"] * 4


@pytest.mark.parametrize(
    "policy, expected",
    [
        (NullPolicy.ZERO, [IN, OUT]),
        (NullPolicy.FAIL, [OUT, OUT]),
        (NullPolicy.SKIP, [None, OUT]),
    ],
)
def test_null_policies(frame, policy, expected):
    df = frame("a double, b double", [(None, 1.0), (None, 99.0)])
    assert column(check_range(df, ["a", "b"], 0, 10, policy), "result") == expected


def test_nan_is_out_of_range_even_with_infinite_limits(frame):
    df = frame("a double", [nan, inf, -inf])
    assert column(check_range(df, ["a"], -inf, inf), "result") == [OUT, IN, IN]
    assert column(check_range(df, ["a"], -inf, nan), "result") == [OUT, OUT, OUT]


def test_relative_range_returns_null_for_null_x_and_never_swaps_limits(frame):
    pairs = [
        (8.0, 10.0),
        (12.1, 10.0),
        (1.0, None),
        (None, 0.0),
        (-10.0, -10.0),
        (nan, nan),
    ]
    df = frame("y double, x double", pairs)
    checked = check_relative_range(df, ["y"], "x", "y>=0.8*x", "y<=1.2*x")
    assert column(checked, "result") == [IN, OUT, None, IN, OUT, OUT]


def test_supports_special_characters_in_column_names(frame):
    df = frame("a int, b int", [(1, 20)]).toDF("sum(a.b)", "x `y`")
    assert column(check_range(df, df.columns, 0, 10), "result") == [OUT]


def test_chained_check_overwrites_previous_result(frame):
    checked = check_nulls(
        check_range(frame("a int", [None]), ["a"], 1, 2, "skip"), "result"
    )
    assert checked.first().asDict() == {
        "a": None,
        "result": "null",
        "basis": "no value",
    }


def test_assessment_preserves_column_pruning_and_predicate_pushdown(spark, small_dir):
    checked = check_range(load_readings(spark, small_dir), ["kwh"], 0, 10).filter(
        "station_id = 3"
    )
    assert "Exchange" not in get_physical_plan(checked)
    plan = get_physical_plan(assess(checked))
    assert "ReadSchema: struct<station_id:bigint,kwh:double>" in plan
    assert "EqualTo(station_id,3)" in plan
