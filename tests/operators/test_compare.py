import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col

from plumbline.operators import (
    compare_counts,
    compare_keyed,
    compare_rows,
    compare_totals,
)
from plumbline.operators.compare import list_positions
from tests.support.results import as_multiset, get_physical_plan


@pytest.fixture
def sides(frame):
    source = frame("k int, t string", [(2, "b"), (1, "a"), (1, "a"), (None, "n")])
    replica = frame("t string, k int", [("a", 1), ("B", 2), ("n", None)])
    return source, replica


@pytest.mark.usefixtures("many_partitions")
def test_nulls_do_not_match_and_duplicates_get_consecutive_positions(sides):
    checked = compare_rows(*sides).drop("basis")
    assert "SinglePartition" not in get_physical_plan(checked)
    assert as_multiset(checked) == as_multiset(
        [
            (None, "n", (1, 1), None, "different"),
            (None, "n", None, (1, 1), "different"),
            (1, "a", (2, 3), (2, 2), "same"),
            (2, "b", (4, 4), None, "different"),
            (2, "B", None, (3, 3), "different"),
        ]
    )


def test_null_safe_comparison_matches_nulls(sides):
    null_key_rows = compare_rows(*sides, null_safe=True).filter("k IS NULL")
    assert null_key_rows.collect() == [(None, "n", (1, 1), (1, 1), "same", "")]


def test_all_rows_differ_when_one_side_is_empty(frame):
    checked = compare_rows(frame("k int"), frame("k int", [5])).drop("basis")
    assert checked.collect() == [(5, None, (1, 1), "different")]


def test_rejects_mismatched_column_names(frame):
    with pytest.raises(ValueError, match="differ in their columns"):
        compare_rows(frame("a int"), frame("b int"))


def test_list_positions_expands_large_spans_without_truncation(frame):
    large_span = {"first": 1, "last": 10_000_001}
    spans = frame(
        "s struct<first bigint, last bigint>",
        [{"first": 4, "last": 6}, large_span, None],
    )
    positions = list_positions(col("s"))
    assert spans.select(F.slice(positions, 1, 4), array_size(positions)).collect() == [
        ([4, 5, 6], 3),
        ([1, 2, 3, 4], 10_000_001),
        (None, None),
    ]


def test_compare_counts_distinguishes_set_and_multiset_equality(sides):
    common_rows = (
        compare_counts(*sides).filter("set_result = 'same'").drop("set_result")
    )
    assert as_multiset(common_rows) == as_multiset(
        [(None, "n", 1, 1, "same"), (1, "a", 2, 1, "different")]
    )


def test_compare_totals_detects_count_or_sum_mismatch(frame):
    source = frame("g int, v int", [(1, 5), (2, 5), (3, 5), (3, -5), (None, None)])
    replica = frame("g int, v int", [(1, 5), (2, 6), (None, None)])
    totals = compare_totals(source, replica, ["g"], "v").select(
        "g", "difference", "result"
    )
    expected = [
        (1, 0, "same"),
        (2, 1, "different"),
        (3, 0, "different"),
        (None, 0, "same"),
    ]
    assert as_multiset(totals) == as_multiset(expected)


def test_compare_keyed_classifies_each_key(frame):
    schema = "k int, a int, b string"
    source = frame(schema, [(k, 1, None) for k in range(1, 5)])
    replica = frame(schema, [(k, 1, None) for k in (1, 2, 2, 3, 5)] + [(3, 2, "")])
    assert compare_keyed(source, replica, ["k"]).sort("k").collect() == [
        (1, 1, "", "same"),
        (2, 2, "", "repeated"),
        (3, 2, "a,b", "changed"),
        (4, 0, None, "only_source"),
        (5, 1, None, "only_copy"),
    ]
