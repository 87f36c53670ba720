from math import inf, nan

import pytest

from plumbline.operators import assess_outliers, check_outliers, trim_outliers
from tests.support.brute_force import trimming_passes
from tests.support.results import as_multiset, column

GOOD, BAD = "not_outlier", "outlier"


@pytest.mark.parametrize("relative_error", [None, 0.001])
def test_nan_and_values_on_iqr_fences_are_not_outliers(frame, relative_error):
    values = [-inf, -1.0, 7.0, 7.01, nan, None, *[2.0, 4.0] * 6]
    checked = check_outliers(
        frame("v double", values), "v", relative_error=relative_error
    )
    assert column(checked, "result") == [BAD, GOOD, GOOD, BAD, GOOD, None, *[GOOD] * 12]
    assert checked.select("q1", "q3").first() == (2, 4)


@pytest.mark.parametrize("relative_error", [None, 0.05])
def test_result_is_null_when_all_values_are_null_or_nan(frame, relative_error):
    checked = check_outliers(
        frame("v double", [None, nan]), "v", relative_error=relative_error
    )
    assert column(checked, "result") == [None, None]


def test_infinite_quartiles_flag_no_outliers(frame):
    checked = check_outliers(frame("v double", [1.0, *[inf] * 7]), "v")
    assert set(column(checked, "result")) == {GOOD}


@pytest.mark.parametrize("relative_error", [None, 0.001])
def test_iqr_fences_are_computed_per_group(frame, relative_error):
    inliers = [(None, 1)] * 5 + [("a", 100)] * 5
    df = frame("g string, v int", [*inliers, (None, 100), ("a", 1), ("b", None)])
    checked = check_outliers(df, "v", ["g"], relative_error).select("g", "v", "result")
    outliers_and_nulls = [(None, 100, BAD), ("a", 1, BAD), ("b", None, None)]
    assert as_multiset(checked) == as_multiset(
        [(*row, GOOD) for row in inliers] + outliers_and_nulls
    )


def test_assesses_outliers_without_grouping(frame):
    df = frame("v int", [None, -50, 90, 91, *[5] * 12])
    assessed = assess_outliers(df, "v").select(
        "n_total", "q1", "n_low", "n_high", "summary"
    )
    assert assessed.collect() == [(16, 5, 1, 2, "failed")]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "values",
    [
        [None, nan, inf],
        [2.0**n for n in range(12)] * 2,
        [-1.7e308, 1.7e308],
        [-9.0, -9.0, 1.0, *[0.0, -0.0] * 6],
    ],
)
def test_trimming_iterates_until_convergence(frame, values):
    assert as_multiset(trim_outliers(frame("v double", values), "v")) == as_multiset(
        trimming_passes(values)
    )
