from datetime import date, datetime
from decimal import Decimal
from math import inf, nan

from plumbline.operators import check_nulls
from plumbline.operators.envelope import (
    deserialize_checked_rows,
    serialize_checked_rows,
)
from tests.support.results import as_multiset


def test_json_is_compact_preserves_field_order_and_omits_null_fields(frame):
    schema = "z decimal(9,3), gone int, day date, t string, s struct<a int, b int>, l array<int>"
    row = (
        Decimal("1.5"),
        None,
        date(2024, 2, 29),
        '电"\n',
        {"a": None, "b": 1},
        [None, 2],
    )
    assert serialize_checked_rows(
        check_nulls(frame(schema, [row]), "gone"), keep=["day"]
    ).first() == (
        date(2024, 2, 29),
        r'{"z":1.500,"day":"2024-02-29","t":"电\"\n","s":{"b":1},"l":[null,2]}',
        "null",
        "no value",
    )


def test_serialization_round_trip_preserves_checked_rows(frame):
    schema = "v double, at timestamp_ntz, t string"
    timestamp = datetime(2024, 3, 1, 2, 3, 4, 567_891)
    rows = [(nan, timestamp, "long " * 50_000), (-inf, None, ""), (None, None, None)]
    checked = check_nulls(frame(schema, rows), "v")
    assert as_multiset(
        deserialize_checked_rows(serialize_checked_rows(checked), schema)
    ) == as_multiset(checked)
