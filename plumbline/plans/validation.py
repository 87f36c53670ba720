"""Validate the items in the control tables and resolve each rule's date bounds."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    format_string,
    greatest,
    lit,
    struct,
    when,
)

from plumbline.bounds import DEFAULT_END, DEFAULT_START, Bounds
from plumbline.functions.columns import all_not_null
from plumbline.functions.dates import (
    Grain,
    period_to_key,
    text_to_period,
    strip_separators,
)
from plumbline.functions.formulas import LimitError, parse_formula, parse_number
from plumbline.functions.json import parse_string_fields
from plumbline.plans.items import (
    COMPARISON,
    CONSTANT_RANGE,
    FIELD_NAMES,
    OK,
    Conventions,
    Item,
)
from plumbline.plans.routes import ROUTES
from plumbline.sources.control import ControlTables
from plumbline.sources.local import create_local_table

_ROUTE_FIELDS = ["check_category", "check_method", "check_scene"]
_LIMIT_FIELDS = ["lower_limit", "upper_limit"]


def validate_items(
    control: ControlTables, conventions: Conventions = Conventions()
) -> DataFrame:
    """Return each item with its rule, fields and ``status`` (``ok`` or a ``VALIDATION_ERRORS`` key).

    Validation is static: errors in the SQL or the bounds only surface when the item is run.
    """
    items_df = _parse_item_texts(control.items, conventions)
    # Validate each distinct pair of limits with the runtime parser to avoid duplicating the grammar.
    distinct_limits = (
        items_df.filter(col("_limits").isNotNull())
        .select("_limits")
        .distinct()
        .collect()
    )
    invalid_limits = [
        lit(limits) for (limits,) in distinct_limits if not _can_parse_limits(*limits)
    ]
    status = (
        when(col("rule_name").isNull(), "no_rule")
        .when(col("_limits").isin(invalid_limits), "bad_limit")
        .otherwise(col("status"))
    )
    return items_df.join(control.rules, "rule_id", "left").select(
        "rule_item_id", "rule_id", "rule_name", *FIELD_NAMES, status.alias("status")
    )


def load_items(
    control: ControlTables, conventions: Conventions = Conventions()
) -> list[tuple[Item, Bounds]]:
    """Return each validated item that has a rule, with that rule's bounds, ordered by item ID."""
    rows = (
        _parse_item_texts(control.items, conventions)
        .join(stored_bounds(control), "rule_id")
        .collect()
    )
    rows.sort(key=lambda row: row.rule_item_id)
    return [
        (_row_to_item(row, conventions), Bounds(row.start_date, row.end_date))
        for row in rows
    ]


def parse_item(
    spark: SparkSession,
    method_text: str,
    rule_name: str = "ad hoc",
    conventions: Conventions = Conventions(),
) -> Item:
    """Parse and validate an ad hoc item from a JSON string."""
    row = {"rule_item_id": 1, "rule_name": rule_name, "method_text": method_text}
    item_df = create_local_table(
        spark, "rule_item_id bigint, rule_name string, method_text string", [row]
    )
    return _row_to_item(_parse_item_texts(item_df, conventions).first(), conventions)


def stored_bounds(control: ControlTables) -> DataFrame:
    """Return each rule with the raw ``start_date`` and ``end_date`` of its first parameter row."""
    first_parameter = F.min(struct("parameter_id", "start_date", "end_date")).alias(
        "first"
    )
    rules_df = control.rules.join(
        control.dates.groupBy("rule_id").agg(first_parameter), "rule_id", "left"
    )
    return rules_df.select(
        "rule_id",
        "rule_name",
        coalesce("first.start_date", lit(DEFAULT_START)).alias("start_date"),
        coalesce("first.end_date", lit(DEFAULT_END)).alias("end_date"),
    )


def resolve_bounds(control: ControlTables) -> DataFrame:
    """Return each rule's normalized bounds, ``grain``, period count and bounds one period earlier.

    Unless both bounds are valid days or both are valid hours, the grain is ``invalid`` and the
    other derived columns are null.
    """
    normalized_bounds = {
        name: strip_separators(name) for name in ("start_date", "end_date")
    }
    periods = {
        f"_{grain}_{name}": text_to_period(name, grain)
        for grain in Grain
        for name in normalized_bounds
    }
    rules_df = stored_bounds(control).withColumns(normalized_bounds | periods)
    rules_df = rules_df.withColumn(
        "_calendar", coalesce(*[_calendar(grain) for grain in Grain])
    )
    return rules_df.select(
        "rule_id", "rule_name", *normalized_bounds, "_calendar.*"
    ).fillna("invalid", ["grain"])


def _calendar(grain: Grain) -> Column:
    start = col(f"_{grain}_start_date")
    end = col(f"_{grain}_end_date")
    calendar = struct(
        lit(grain.value).alias("grain"),
        greatest(end - start + 1, lit(0)).alias("n_periods"),
        _format_period(start - 1, grain).alias("previous_start"),
        _format_period(end - 1, grain).alias("previous_end"),
    )
    return when(start.isNotNull() & end.isNotNull(), calendar)


def _format_period(period: Column, grain: Grain) -> Column:
    return format_string(
        "%08d" if grain is Grain.DAY else "%010d", period_to_key(period, grain)
    )


def _parse_item_texts(items_df: DataFrame, conventions: Conventions) -> DataFrame:
    """Add the parsed JSON fields, a preliminary ``status`` and the ``_limits`` left to validate."""
    parsed_json = parse_string_fields("method_text", conventions.field_names.values())
    fields = {
        field: col("_parsed")[json_key]
        for field, json_key in conventions.field_names.items()
    }
    parsed_df = items_df.withColumn("_parsed", parsed_json).withColumns(fields)

    has_limits = col("check_method") == CONSTANT_RANGE.method
    has_missing_field = (
        ~all_not_null([*_ROUTE_FIELDS, "check_content", "check_object"])
        | (has_limits & ~all_not_null(_LIMIT_FIELDS))
        | ((col("check_method") == COMPARISON.method) & col("second_content").isNull())
    )
    is_known_route = concat_ws("/", *_ROUTE_FIELDS).isin(
        ["/".join(route) for route in ROUTES]
    )
    status = (
        when(col("_parsed").isNull(), "bad_json")
        .when(has_missing_field, "missing_field")
        .when(~is_known_route, "unknown_route")
        .otherwise(OK)
    )
    limits = when(
        has_limits & (col("status") == OK), array("check_scene", *_LIMIT_FIELDS)
    )
    return (
        parsed_df.withColumn("status", status)
        .withColumn("_limits", limits)
        .drop("_parsed")
    )


def _row_to_item(row: Row, conventions: Conventions) -> Item:
    fields = {field: row[field] for field in FIELD_NAMES}
    item = Item(
        row.rule_item_id, row.rule_name, row.status, **fields, conventions=conventions
    )
    if row["_limits"] and not _can_parse_limits(*row["_limits"]):
        return replace(item, status="bad_limit")
    return item


def _can_parse_limits(scene: str, *limits: str) -> bool:
    parse = parse_number if scene == CONSTANT_RANGE.scene else parse_formula
    try:
        for limit in limits:
            parse(limit)
    except LimitError:
        return False
    return True
