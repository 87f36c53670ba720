from datetime import date

import pytest

from plumbline.bounds import Bounds
from plumbline.operators import assess_completeness, check_missing_dates, missing_spans
from tests.support.results import as_multiset

# Periods are days since the Unix epoch here: 1970-01-02 is period 1.
FIVE_DAYS = Bounds("19700102", "19700106")


@pytest.fixture
def feed(frame):
    days_by_key = {
        "full": [1, 2, 3, 4, 5, 5],
        "middle": [0, 3, 6],
        None: [1, 5],
        "outside": [9],
    }
    rows = [
        (key, date(1970, 1, 1 + day))
        for key, days in days_by_key.items()
        for day in days
    ]
    return frame("k string, day date", [*rows, ("outside", None)])


def test_each_day_is_listed_once_regardless_of_date_format(frame):
    df = frame(
        "day string", ["20240228", "2024-02-28", "2024/03/01", " 20240229", None, "x"]
    )
    checked = check_missing_dates(df, "day", Bounds("2024-02-28", "2024-03-01")).drop(
        "basis"
    )
    expected = [
        (20240228, 1, "present"),
        (20240229, 0, "missing"),
        (20240301, 1, "present"),
    ]
    assert as_multiset(checked) == as_multiset(expected)


def test_hourly_periods_cross_year_boundary(frame):
    checked = check_missing_dates(
        frame("h bigint"), "h", Bounds("2023123123", "2024010100")
    )
    assert as_multiset(checked.select("date_tag", "tag")) == as_multiset(
        [(2023123123, 0), (2024010100, 0)]
    )


def test_reversed_bounds_are_empty_and_default_bounds_span_millions_of_days(feed):
    assert check_missing_dates(feed, "day", Bounds("19700106", "19700102")).isEmpty()
    assert (
        check_missing_dates(feed, "day", Bounds()).filter("tag = 0").count()
        == 2_914_635
    )


def test_missing_spans_include_boundary_gaps_and_ignore_unexpected_entities(
    frame, feed
):
    entities = frame("k string", ["full", "middle", None, "new"])
    spans = missing_spans(feed, "day", FIVE_DAYS, entities)
    expected = [
        ("middle", 1, 2, 2),
        ("middle", 4, 5, 2),
        (None, 2, 4, 3),
        ("new", 1, 5, 5),
    ]
    assert as_multiset(spans) == as_multiset(expected)


def test_assesses_missing_days_per_entity(feed):
    assert as_multiset(
        assess_completeness(feed, "day", FIVE_DAYS, ["k"])
    ) == as_multiset(
        [
            ("full", 5, 0, None, 0, "passed"),
            ("middle", 1, 4, 1, 2, "failed"),
            (None, 2, 3, 2, 3, "failed"),
            ("outside", 0, 5, 1, 5, "failed"),
        ]
    )
