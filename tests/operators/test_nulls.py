from math import nan

from plumbline.operators import assess_foreign_key, check_nulls, profile_nulls
from tests.support.results import as_multiset, column


def test_nan_is_treated_as_null_only_when_enabled(frame):
    df = frame("a double, text string", [(None, None), (nan, "NaN"), (0.0, "")])
    assert column(check_nulls(df, "a"), "result") == ["null", "not_null", "not_null"]
    assert column(check_nulls(df, "a", True), "result") == ["null", "null", "not_null"]
    assert column(check_nulls(df, "text", True), "result") == [
        "null",
        "not_null",
        "not_null",
    ]


def test_profile_counts_null_nan_and_blank_values(frame):
    df = frame("a float, b string", [(nan, "  "), (1.0, ""), (2.0, "\t"), (3.0, None)])
    assert profile_nulls(df).collect() == [
        ("a", 4, 0, 1, 0, "passed", "failed"),
        ("b", 4, 1, 0, 2, "failed", "failed"),
    ]


def test_profile_lists_columns_of_empty_table(frame):
    assert profile_nulls(frame("a int")).collect() == [
        ("a", 0, 0, 0, 0, "failed", "failed")
    ]


def test_duplicate_and_null_parent_keys_do_not_add_matches(frame):
    child = frame("k int", [1, 1, 2, 2, 3, None])
    parent = frame("id int", [1, 1, None, 7])
    count_columns = [
        "n_total",
        "n_no_id",
        "n_orphans",
        "n_unknown_keys",
        "n_unqualified",
    ]
    assessed = assess_foreign_key(child, "k", parent, "id")
    assert as_multiset(assessed.select(*count_columns)) == as_multiset(
        [(6, 1, 3, 2, 4)]
    )
