from datetime import date, datetime

import pytest
from pyspark.sql.types import DoubleType

from plumbline.functions.dates import (
    Grain,
    hour_start,
    parse_day,
    to_period,
    period_to_key,
    shift_day,
    time_to_period,
)
from tests.support.results import column


def test_parse_day_ignores_separators(frame):
    df = frame("text string", ["20240229", "2024-02-29", "2024/02/29", "-2024/0229"])
    assert set(column(df, parse_day("text"))) == {date(2024, 2, 29)}


def test_parse_day_returns_null_for_invalid_dates(frame):
    invalid_dates = [
        None,
        "",
        "20230229",
        "2024-2-5",
        " 20240229",
        "20240229\n",
        "2024022900",
        "00000101",
    ]
    assert set(column(frame("text string", invalid_dates), parse_day("text"))) == {None}


def test_shift_day_crosses_months_years_and_leap_days(frame):
    df = frame("text string", ["20240301", "20230301", "2024-01-01", "20241228"])
    assert column(df, shift_day("text", -1)) == [20240229, 20230228, 20231231, 20241227]
    assert column(df, shift_day("text", 7)) == [20240308, 20230308, 20240108, 20250104]


@pytest.mark.parametrize(
    "data_type, value, day, hour",
    [
        ("date", date(2024, 2, 29), 20240229, 2024022900),
        ("timestamp_ntz", datetime(1969, 12, 31, 23, 59), 19691231, 1969123123),
        ("string", "2024-02-29", 20240229, None),
        ("string", "9999/12/31/23", None, 9999123123),
        ("string", "2024022924", None, None),
        ("bigint", 2024022905, None, 2024022905),
    ],
)
def test_to_period_converts_supported_types(frame, data_type, value, day, hour):
    df = frame(f"at {data_type}", [value])
    period_keys = [
        period_to_key(to_period("at", df.schema[0].dataType, grain), grain)
        for grain in Grain
    ]
    assert df.select(*period_keys).first() == (day, hour)


def test_to_period_rejects_double_type(spark):
    with pytest.raises(ValueError):
        to_period("at", DoubleType(), Grain.DAY)


def test_periods_ignore_session_time_zone_dst(frame, configure):
    configure("spark.sql.session.timeZone", "Europe/Berlin")
    dst_gap_df = frame("at timestamp_ntz", [datetime(2024, 3, 31, 2, 30)])
    assert column(dst_gap_df, hour_start(time_to_period("at", Grain.HOUR))) == [
        datetime(2024, 3, 31, 2)
    ]
