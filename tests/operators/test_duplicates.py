from math import nan

from pyspark.sql.functions import array, col, least, lit, struct, when

from plumbline.functions.columns import normalize_text
from plumbline.operators import (
    assess_duplicates,
    check_duplicates,
    classify_repeats,
    duplicates,
)
from plumbline.operators.duplicates import legacy_row_key, latest_per_key
from tests.support.results import as_multiset, column


def test_flags_all_duplicates_with_null_safe_equality(frame):
    duplicated = [(None, None), (nan, "a"), (1.0, "")]
    unique = [(1.0, None), (nan, "A")]
    checked = check_duplicates(
        frame("v double, t string", duplicated * 2 + unique)
    ).drop("basis")
    expected = [(*row, 2, "duplicate") for row in duplicated * 2] + [
        (*row, 1, "unique") for row in unique
    ]
    assert as_multiset(checked) == as_multiset(expected)


def test_full_rows_are_compared_only_for_duplicate_hashes(spark, monkeypatch):
    compared = []
    count_equal_rows = duplicates.count_equal_rows

    def spy_count_equal_rows(df, *args):
        compared.extend(column(df, "k"))
        return count_equal_rows(df, *args)

    monkeypatch.setattr(duplicates, "count_equal_rows", spy_count_equal_rows)
    checked = check_duplicates(spark.range(5_000).selectExpr("greatest(id, 2) AS k"))
    assert as_multiset(checked.groupBy("num").count()) == as_multiset(
        [(1, 4_997), (3, 3)]
    )
    assert compared == [2, 2, 2]


def test_hash_collision_does_not_merge_distinct_rows(frame, monkeypatch):
    monkeypatch.setattr(duplicates, "key_hash", lambda *_: lit(-7).cast("long"))
    checked = check_duplicates(frame("k int", [1, 1, 2, None])).select("k", "num")
    assert as_multiset(checked) == as_multiset([(1, 2), (1, 2), (2, 1), (None, 1)])


def test_input_columns_can_share_names_with_internal_columns(spark):
    names = ["_hash", "__HASH", "_word", "_bits", "_right_key0"]
    df = spark.range(30_000).select(
        *[least("id", lit(10_000)).alias(name) for name in names]
    )
    checked = check_duplicates(df)
    assert checked.columns == [*names, "num", "result", "basis"]
    duplicate_counts = checked.filter("num > 1").groupBy(*names, "num").count()
    assert duplicate_counts.collect() == [(*[10_000] * len(names), 20_000, 20_000)]


def test_string_comparison_respects_collation(frame):
    df = frame("t string", ["a", "A", "b"]).selectExpr("t COLLATE UTF8_LCASE AS t")
    assert sorted(column(check_duplicates(df), "num")) == [1, 2, 2]


def test_keys_can_be_expressions(frame):
    df = frame("id int, t string", enumerate([" ab", "AB ", "a b", "\tab"]))
    checked = check_duplicates(df, [normalize_text("t")])
    assert checked.columns == ["id", "t", "num", "result", "basis"]
    assert column(checked.sort("id"), "num") == [2, 2, 1, 1]


def test_only_legacy_concatenated_key_reports_false_duplicates(frame):
    df = frame("a int, b int", [(1, 23), (12, 3), (None, 1), (2, None)])
    assert set(column(check_duplicates(df), "num")) == {1}
    assert set(column(check_duplicates(df, [legacy_row_key(["a", "b"])]), "num")) == {2}


def test_hot_key_with_null_nan_and_signed_zero_is_counted_exactly(spark):
    is_duplicate = col("id") % 3 == 0
    signed_zero = when(col("id") % 2 == 0, 0.0).otherwise(-0.0)
    df = spark.range(60_000).select(
        when(~is_duplicate, col("id")).alias("k"),
        struct(lit(nan).alias("nan"), signed_zero.alias("zero")).alias("nested"),
        array(lit(None).cast("string")).alias("list"),
    )
    counts = check_duplicates(df).groupBy("num").count()
    assert as_multiset(counts) == as_multiset([(1, 40_000), (20_000, 20_000)])


def test_map_columns_are_compared_by_entries(spark):
    map_expr = "CASE id % 3 WHEN 0 THEN map(1, 1, 2, 2) WHEN 1 THEN map(2, 2, 1, 1) END"
    df = spark.range(30_000).selectExpr(f"coalesce({map_expr}, map(3, id)) AS m")
    counts = check_duplicates(df).groupBy("num").count()
    assert as_multiset(counts) == as_multiset([(1, 10_000), (20_000, 20_000)])


def test_supports_nested_maps_and_variants(spark):
    nested_expr = (
        "array(named_struct('m', map('k', parse_json(string(id div 2))))) AS nested"
    )
    assert sorted(
        column(check_duplicates(spark.range(3).selectExpr(nested_expr)), "num")
    ) == [1, 2, 2]


def test_duplicate_keys_are_scoped_to_each_group(frame):
    df = frame("g int, k int", [(1, 7), (1, 7), (1, 8), (2, 7)])
    assessed = assess_duplicates(df, ["k"], ["g"]).select(
        "g", "n_total", "n_unqualified"
    )
    assert as_multiset(assessed) == as_multiset([(1, 3, 2), (2, 1, 0)])


def test_classifies_duplicates_as_copy_resent_or_conflict(frame):
    copies = [(None, nan, 1)] * 2
    resent = [(2, None, 1), (2, None, 1), (2, None, 5)]
    conflicting = [(3, None, 1), (3, 0.0, 1)]
    unique = [(4, 1.0, 1)]
    df = frame("k int, v double, at int", copies + resent + conflicting + unique)
    assert classify_repeats(df, ["k"], "at").sort("k").collect() == [
        (None, 2, 1, 1, "copy", 1, 1),
        (2, 3, 2, 1, "resent", 1, 5),
        (3, 2, 2, 2, "conflict", 1, 1),
    ]


def test_latest_per_key_orders_nulls_lowest(frame):
    df = frame(
        "k int, at int, v int", [(1, 1, 9), (1, 2, None), (1, 2, -3), (2, 1, None)]
    )
    assert as_multiset(latest_per_key(df, ["k"], ["at", "v"])) == as_multiset(
        [(1, 2, -3), (2, 1, None)]
    )
