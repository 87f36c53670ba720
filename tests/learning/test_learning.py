from datetime import date, datetime
from math import inf, nan

import pytest
from pyspark.sql.functions import col, concat, lit

from plumbline.bounds import Bounds
from plumbline.learning import limits
from plumbline.learning.faults import fault_score, train_fault_model
from plumbline.learning.suggestions import suggest_items
from plumbline.learning.volume import check_hourly_volume, learn_hourly_volume
from plumbline.operators import assess
from plumbline.plans.routes import check_item
from plumbline.plans.validation import parse_item
from tests.support.results import as_multiset, column


def run_item(spark, item_text, bounds=Bounds()):
    return assess(check_item(parse_item(spark, item_text), bounds, spark.sql)).first()


def test_generated_check_item_agrees_with_learned_constant_limits(spark, frame):
    group_key = "o'clock \\ ${startDate}"
    values = [*map(float, range(1, 101)), None, nan, inf]
    df = frame(
        "g string, v double",
        [(group_key, v) for v in values] + [(None, 1.0), ("void", nan)],
    )
    df.createTempView("constant_training")
    limits_df = limits.learn_constant_limits(df, "v", ["g"])
    assert limits_df.collect() == [(group_key, 100, 2, 98)]

    query = concat(
        lit("select v from constant_training where g = "), limits.sql_literal("g")
    )
    (item_text,) = column(limits_df, limits.constant_limit_item(query, "v"))
    direct_result = limits.apply_constant_limits(df, "v", ["g"], limits_df).first()
    assert run_item(spark, item_text).n_unqualified == direct_result.n_unqualified == 6


def test_generated_check_item_agrees_with_learned_linear_limits(spark, frame):
    schema = "g int, y double, x double"
    linear_rows = [
        (1, -2.0 * x - 1 + noise, float(x)) for x in range(5) for noise in (-0.1, 0.1)
    ]
    too_few_rows = [(2, y, x) for _, y, x in linear_rows[1:]]
    constant_x_rows = [(3, y, 1.0) for _, y, _ in linear_rows]
    train_df = frame(
        schema, [*linear_rows, (1, nan, 1.0), *too_few_rows, *constant_x_rows]
    )
    limits_df = limits.learn_linear_limits(train_df, "y", "x", ["g"])
    assert as_multiset(limits_df) == as_multiset([(1, 10, -2.0, -1.0, 0.3)])

    test_df = frame(
        schema, [(1, -21.2, 10.0), (1, -21.4, 10.0), (1, None, 1.0), (1, 5.0, None)]
    )
    test_df.createTempView("after_training")
    (item_text,) = column(
        limits_df, limits.linear_limit_item(lit("table after_training"), "y", "x")
    )
    direct_result = limits.apply_linear_limits(
        test_df, "y", "x", ["g"], limits_df
    ).first()
    assert run_item(spark, item_text).n_unqualified == direct_result.n_unqualified == 2


def test_volume_baseline_ignores_outages_spikes_and_rows_after_training_period(frame):
    normal = [datetime(2024, 2, day, 9) for day in range(1, 8) for _ in range(4)]
    spikes = [datetime(2024, 2, 1, 9), datetime(2024, 3, 1, 9)] * 50
    df = frame("at timestamp_ntz", [*normal, *spikes, None])
    baseline = learn_hourly_volume(df, "at", Bounds("2024020100", "2024022923"))
    check_bounds = Bounds("2024030108", "2024030109")
    result_df = check_hourly_volume(
        df, "at", check_bounds, baseline, "y>=0.5*x", "y<=1.5*x"
    )
    expected = [(2024030108, 0, 0, "in_range"), (2024030109, 50, 4, "out_of_range")]
    assert as_multiset(result_df.drop("basis")) == as_multiset(expected)


def test_saved_model_scores_extreme_null_and_non_finite_values(frame, tmp_path):
    train_df = frame("v double, bad boolean", [(float(v), v > 5) for v in range(12)])
    assert not train_fault_model(
        train_df.filter("bad"), [col("v")], "bad", str(tmp_path)
    )
    assert train_fault_model(train_df, [col("v")], "bad", str(tmp_path))

    test_df = frame("v double", [-1e308, 1e308, None, nan, inf])
    low_score, high_score, *edge_case_scores = column(
        test_df, fault_score([col("v")], str(tmp_path))
    )
    assert (low_score, high_score) == (0, 1)
    assert all(0 <= score <= 1 for score in edge_case_scores)


def test_suggested_items_pass_with_expected_ratio(spark, frame):
    rows = [
        (
            n,
            n % 3,
            None if n % 2 else "x",
            n % 7 if n else nan,
            date(2024, 3, 1 + n % 30),
        )
        for n in range(120)
        if n % 30 != 11
    ]
    sales_df = frame(
        "sale_id int, shop_no int, note string, `net price` double, day date", rows
    )
    sales_df.createTempView("sales")
    tables = {
        "sales": sales_df,
        "words": frame("word string"),
        "nothing": frame("id int, v int"),
    }
    suggestions = suggest_items(tables).collect()
    checks = {
        (row.kind, row.check_object) for row in suggestions if row.kind != "required"
    }
    assert checks == {("key", "sale_id"), ("range", "`net price`"), ("calendar", "day")}
    for row in suggestions:
        bounds = Bounds(row.start_date, row.end_date) if row.start_date else Bounds()
        result = run_item(spark, row.method_text, bounds)
        assert (result.summary, result.ratio) == (
            "passed",
            pytest.approx(row.expected_ratio),
        )
