"""Rule items. Each defines one check and is stored as a JSON object with string values."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import lit, struct, to_json

# Maps item attributes to their JSON field names.
FIELD_NAMES = {
    "check_category": "category",
    "check_method": "method",
    "check_scene": "scene",
    "check_content": "content",
    "check_object": "object",
    "second_content": "content2",
    "lower_limit": "lowerLimit",
    "upper_limit": "upperLimit",
}

OK = "ok"

# Error statuses and their descriptions, in validation order.
VALIDATION_ERRORS = {
    "no_rule": "the item belongs to no rule",
    "bad_json": "the text is no complete JSON object",
    "missing_field": "a needed field is absent or null",
    "unknown_route": "category, method and scene name no check",
    "bad_limit": "a limit is no decimal number or no formula in x",
}


class Route(NamedTuple):
    """The three case-sensitive fields that identify a check type."""

    category: str
    method: str
    scene: str


CONSTANT_RANGE = Route("BasicKind", "rangeCheck", "scene1")
RELATIVE_RANGE = Route("BasicKind", "rangeCheck", "scene2")
WAVE = Route("BasicKind", "rangeCheck", "wave")
NULLS = Route("BasicKind", "nullCheck", "scene1")
OUTLIERS = Route("BasicKind", "outliersCheck", "scene1")
DUPLICATE_ROWS = Route("BasicKind", "duplicateDataCheck", "scene1")
DUPLICATE_KEYS = Route("BasicKind", "duplicateDataCheck", "scene2")
MISSING_DATES = Route("BasicKind", "deletionDateCheck", "scene1")
COMPARISON = Route("DataKind", "compareCheck", "scene1")


@dataclass(frozen=True)
class Conventions:
    """Installation-specific settings for interpreting items and generating run IDs."""

    field_names: Mapping[str, str] = field(default_factory=FIELD_NAMES.copy)
    # Detect duplicate rows by comparing their values concatenated into one string.
    compares_joined_text: bool = False
    # Also shift bounds hardcoded in the query when reading a wave check's previous period.
    moves_written_bounds: bool = False
    # Set each item's version one millisecond after the previous item's, and derive its ID from it.
    numbers_runs: bool = False


@dataclass(frozen=True)
class Item:
    """A parsed rule item and its validation ``status``."""

    rule_item_id: int
    rule_name: str
    status: str
    check_category: str | None
    check_method: str | None
    check_scene: str | None
    check_content: str | None
    check_object: str | None
    second_content: str | None
    lower_limit: str | None
    upper_limit: str | None
    conventions: Conventions

    @property
    def route(self) -> Route:
        """The route that identifies this item's check type."""
        return Route(self.check_category, self.check_method, self.check_scene)


def serialize_item(route: Route, **attributes: Column | str) -> Column:
    """Serialize an item to JSON for jobs that write rules. ``attributes`` are ``Item`` fields."""
    values = {
        "check_category": route.category,
        "check_method": route.method,
        "check_scene": route.scene,
        **attributes,
    }
    fields = [
        lit(values[name]).cast("string").alias(FIELD_NAMES[name]) for name in values
    ]
    return to_json(struct(*fields))
