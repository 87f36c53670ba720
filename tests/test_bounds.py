from datetime import date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from plumbline.bounds import Bounds
from plumbline.functions.dates import Grain
from tests.support.results import column


@pytest.mark.parametrize(
    "start, end, grain, length",
    [
        ("20240201", "20240331", Grain.DAY, 60),
        ("2023-02-01", "2023/03/31", Grain.DAY, 59),
        ("2024033100", "2024-03-31-23", Grain.HOUR, 24),
        ("20240331", "20240201", Grain.DAY, 0),
        ("20200101", "99991231", Grain.DAY, 2_914_635),
    ],
)
def test_grain_and_length(start, end, grain, length):
    assert (Bounds(start, end).grain, len(Bounds(start, end).periods)) == (
        grain,
        length,
    )


@pytest.mark.parametrize(
    "start",
    [
        "202402",
        "20230229",
        "2024020124",
        "2024020100",
        " 20240201",
        "２０２４０２０１",
        "",
    ],
)
def test_invalid_bounds_allow_substitution_but_not_date_arithmetic(start):
    bounds = Bounds(start, "20240331")
    assert (
        bounds.fill("${startDate}|${endDate}|${startDate}")
        == f"{start}|20240331|{start}"
    )
    with pytest.raises(ValueError):
        bounds.previous()


@pytest.mark.parametrize(
    "bounds, earlier",
    [
        (("20240301", "2024-01-01"), ("20240229", "2023-12-31")),
        (("2024/03/01/00", "2024030105"), ("2024/02/29/23", "2024030104")),
    ],
)
def test_previous_shifts_one_calendar_period_and_preserves_format(bounds, earlier):
    assert Bounds(*bounds).previous() == Bounds(*earlier)


def test_substitutes_prefixed_variables_and_rejects_unknown_variables():
    bounds = Bounds("20240201", "20240331")
    assert (
        bounds.fill("${hiveconf:startDate} ${hivevar:endDate} $1")
        == "20240201 20240331 $1"
    )
    for variable in ("${loadDate}", "${hiveconf:startdate}", "${env:startDate}"):
        with pytest.raises(ValueError, match="has no value"):
            bounds.fill(variable)


def test_adjacent_date_literals_are_shifted_only_once():
    bounds = Bounds("20240301", "20240302")
    assert (
        bounds.previous().fill(bounds.as_variables("20240302 20240301"))
        == "20240301 20240229"
    )


def test_previous_raises_at_minimum_date():
    with pytest.raises(ValueError):
        Bounds("00010101", "00010102").previous()


@given(
    st.dates(date(1900, 1, 1), date(9000, 1, 1)), st.integers(0, 90), st.integers(1, 40)
)
def test_windows_cover_bounds_without_gaps_or_overlap(start, days, window_size):
    bounds = Bounds(start.isoformat(), (start + timedelta(days)).isoformat())
    windows = [window.periods for window in bounds.windows(window_size)]
    assert [period for window in windows for period in window] == list(bounds.periods)
    assert all(len(window) == window_size for window in windows[:-1])


def test_bounds_include_first_and_last_microsecond(frame):
    microsecond = timedelta(microseconds=1)
    start = datetime(2024, 2, 1)
    end_exclusive = datetime(2024, 3, 1)
    df = frame(
        "at timestamp_ntz",
        [start - microsecond, start, end_exclusive - microsecond, end_exclusive, None],
    )
    in_bounds = Bounds("20240201", "20240229").contain("at")
    assert column(df, in_bounds) == [False, True, True, False, None]
