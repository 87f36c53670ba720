"""Test a legacy rule covering every route on catalog tables against a brute-force reference."""

import hashlib
import json
import re
from collections import Counter

import pytest

from plumbline.plans.legacy_rules import run_legacy_rule
from plumbline.sources.legacy import Layout
from tests.support.brute_force import StoredRules
from tests.support.items import RUN_TIME
from tests.support.results import as_multiset, connect_duckdb

# The (fail, pass) result labels for each check method.
RESULT_LABELS = {
    "rangeCheck": ("值域检测不通过", "值域检测通过"),
    "nullCheck": ("空值", "非空值"),
    "outliersCheck": ("异常值", "非异常值"),
    "duplicateDataCheck": ("重复", "不重复"),
    "deletionDateCheck": ("缺失", "不缺失"),
    "compareCheck": ("不同", "相同"),
}


@pytest.fixture
def catalog(spark, odd_dir):
    files = {
        name: name for name in ("meter_reading", "meter", "payment", "payment_copy")
    }
    files |= {
        name: f"legacy_{name}" for name in ("rule", "rule_item", "date_parameter")
    }
    spark.sql("CREATE DATABASE warehouse")
    for name, file in files.items():
        spark.catalog.createTable(f"warehouse.{name}", f"{odd_dir}/{file}.parquet")
    yield "warehouse"
    spark.sql("DROP DATABASE warehouse CASCADE")


def normalize_legacy_item(item_json, bounds):
    """Parse a legacy rule item, normalizing its field names, table names and variables."""
    item_json = re.sub(r'"dq(\w)', lambda match: '"' + match[1].lower(), item_json)
    item_json = re.sub(r"warehouse\.|hive(conf|var):", "", item_json)
    return json.loads(
        item_json.replace(bounds[0], "${startDate}").replace(bounds[1], "${endDate}")
    )


def brute_force_results(connection, item, bounds):
    if re.search(r"\$\{(?!startDate|endDate)", item["content"]):
        return None
    if (item["method"], item["scene"]) == ("duplicateDataCheck", "scene1"):
        columns = connection.sql(item["content"]).columns
        concat_expr = " || ".join(f"CAST({name} AS TEXT)" for name in columns)
        item = item | {"scene": "scene2", "object": concat_expr}
    rows = StoredRules(connection).checked_rows(json.dumps(item), bounds)
    return None if rows is None else Counter(is_valid for _, is_valid in rows)


def test_all_nine_routes_match_legacy_counts_ids_and_labels(
    spark, odd_dir, catalog, tmp_path
):
    connection = connect_duckdb(odd_dir)
    stored_items = connection.sql("""
        SELECT DISTINCT ON (rule_item_id) method_text, [start_date, end_date]
        FROM legacy_rule JOIN legacy_rule_item USING (rule_id)
        JOIN legacy_date_parameter USING (rule_id)
        WHERE rule_name = 'grid_nightly' ORDER BY rule_item_id, parameter_id
    """).fetchall()
    expected = []
    for position, (item_json, bounds) in enumerate(stored_items):
        item = normalize_legacy_item(item_json, bounds)
        version = str(1712707200000 + position)
        if (counts := brute_force_results(connection, item, bounds)) is None:
            continue
        run_id = hashlib.md5(
            f"{item['method']}-{item['scene']}-{version}".encode()
        ).hexdigest()
        passed = counts and 10 * counts[False] <= counts.total()
        summary = "本次质检通过" if passed else "本次质检不通过"
        run_fields = run_id, version, json.loads(item_json)["dqContent"], summary
        for is_valid, n_rows in (counts or {None: 0}).items():
            result = (
                None if is_valid is None else RESULT_LABELS[item["method"]][is_valid]
            )
            expected.append(
                (*run_fields, result, bounds[0] if n_rows else None, n_rows)
            )

    actual = run_legacy_rule(
        spark, catalog, "grid_nightly", RUN_TIME, "dq", str(tmp_path)
    )
    assert actual.select("dq_method", "dq_scene").distinct().count() == 9
    run_fields = "dq_hc", "dq_version", "dq_content", "dq_summary"
    assert as_multiset(
        actual.select(*run_fields, "dq_result", "start_date", "n_rows")
    ) == as_multiset(expected)
