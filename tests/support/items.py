"""Helpers for building rule items in tests."""

import json
from datetime import UTC, datetime

from plumbline.plans import items

RUN_TIME = datetime(2024, 4, 10, tzinfo=UTC)


def item(route=items.NULLS, content="select 1 as v", target="v", **extra_fields):
    """Build a rule item in its stored JSON format."""
    return json.dumps(
        {**route._asdict(), "content": content, "object": target, **extra_fields}
    )


def limits(lower, upper):
    """Return the lower and upper limit fields for a rule item."""
    return {"lowerLimit": lower, "upperLimit": upper}
