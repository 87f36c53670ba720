import pytest

from plumbline.operators import estimate_overlap, estimate_uniqueness


def test_uniqueness_respects_null_position_and_column_boundaries(frame):
    df = frame(
        "a string, b string", [(None, "x"), ("x", None), ("1", "23"), ("12", "3")] * 2
    )
    assert estimate_uniqueness(df, {"both": ["a", "b"]}).collect() == [
        ("both", 8, 4, 0.5)
    ]


def test_duplicate_ratio_is_null_for_empty_table(frame):
    assert estimate_uniqueness(frame("a int"), {"a": ["a"]}).collect() == [
        ("a", 0, 0, None)
    ]


def test_large_overlaps_are_estimated_within_two_percent(spark):
    estimate = estimate_overlap(
        spark.range(600_000), spark.range(400_000, 1_000_000)
    ).first()
    assert estimate[:3] == pytest.approx((600_000, 600_000, 1_000_000), rel=0.02)
