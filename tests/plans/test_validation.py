import pytest

from plumbline.bounds import Bounds
from plumbline.plans.items import (
    COMPARISON,
    CONSTANT_RANGE,
    NULLS,
    RELATIVE_RANGE,
    WAVE,
)
from plumbline.plans.validation import (
    load_items,
    parse_item,
    resolve_bounds,
    validate_items,
)
from plumbline.sources.control import (
    DATE_SCHEMA,
    ITEM_SCHEMA,
    RULE_SCHEMA,
    ControlTables,
)
from tests.support.items import item, limits
from tests.support.results import column

# The malformed item definitions are synthetic test data.
STATUSES = {
    item(owner={"desk": [1]}, lowerLimit="not needed"): "ok",
    item(CONSTANT_RANGE, **limits(1, " 2.5 ")): "ok",
    item(WAVE, **limits("y>=0", "y<=Math.exp(x)")): "ok",
    item(COMPARISON, content2="no sql at all"): "ok",
    None: "bad_json",
    item()[:-1]: "bad_json",
    item() + "x": "bad_json",
    f"[{item()}]": "bad_json",
    item() + ',{"_end":true}': "bad_json",
    item()[:-1] + ", 1: 2}": "bad_json",
    "{}": "missing_field",
    item(target=None): "missing_field",
    item(CONSTANT_RANGE, lowerLimit="x"): "missing_field",
    item(COMPARISON._replace(scene="other")): "missing_field",
    item(NULLS._replace(method="NullCheck")): "unknown_route",
    item(NULLS._replace(category="DataKind")): "unknown_route",
    item(WAVE._replace(scene="other"), **limits("?", "?")): "unknown_route",
    item(CONSTANT_RANGE, **limits("1", "y<=2")): "bad_limit",
    item(RELATIVE_RANGE, **limits("1", "y<=2")): "bad_limit",
}


@pytest.fixture
def control(frame):
    dates = [
        (9, 1, "20230101", "20230102"),
        (8, 1, "2024-03-01", None),
        (7, 3, "2024030100", "x"),
    ]
    return ControlTables(
        rules=frame(RULE_SCHEMA, [(1, "it's"), (2, "It's"), (3, "broken dates")]),
        items=frame(
            ITEM_SCHEMA,
            [(i, rule_id, item()) for i, rule_id in enumerate([1, 2, None, 99])],
        ),
        dates=frame(DATE_SCHEMA, dates),
    )


def test_validate_load_and_parse_return_first_applicable_status(spark):
    control = ControlTables.for_texts(spark, "rule", list(STATUSES))
    expected = [*STATUSES.values()]
    assert column(validate_items(control).sort("rule_item_id"), "status") == expected
    assert [rule_item.status for rule_item, _ in load_items(control)] == expected
    assert [parse_item(spark, text).status for text in STATUSES] == expected


def test_preserves_numeric_literal_formatting(spark):
    numbers = ["0.0001", "0.10", "1e3", "12345678.5", "-0", "1E+2"]
    template = item(CONSTANT_RANGE, target='v\\" 0.10', **limits("?", "2.50"))
    texts = [template.replace('"?"', number) for number in numbers]
    validated_df = validate_items(ControlTables.for_texts(spark, "rule", texts)).sort(
        "rule_item_id"
    )
    actual_df = validated_df.select(
        "lower_limit", "upper_limit", "check_object", "status"
    )
    assert actual_df.collect() == [
        (number, "2.50", 'v\\" 0.10', "ok") for number in numbers
    ]


def test_orphaned_items_are_reported_and_not_loaded(control):
    statuses = column(validate_items(control).sort("rule_item_id"), "status")
    assert statuses == ["ok", "ok", "no_rule", "no_rule"]
    assert [bounds for _, bounds in load_items(control)] == [
        Bounds("2024-03-01"),
        Bounds(),
    ]


def test_filters_rules_by_exact_name(control):
    assert [
        rule_item.rule_item_id for rule_item, _ in load_items(control.only("It's"))
    ] == [1]
    assert load_items(control.only("x' or '1'='1")) == []


def test_bounds_use_first_parameter_row_or_defaults(control):
    assert resolve_bounds(control).drop("rule_name").sort("rule_id").collect() == [
        (1, "20240301", "99991231", "day", 2_913_114, "20240229", "99991230"),
        (2, "20200101", "99991231", "day", 2_914_635, "20191231", "99991230"),
        (3, "2024030100", "x", "invalid", None, None, None),
    ]
