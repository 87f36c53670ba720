import pytest
from pyspark.sql.functions import col, lit

from plumbline.plans.gate import apply_quality_gate
from plumbline.sources.digests import NameConflictError
from tests.support.results import as_multiset


def test_gate_is_idempotent_and_routes_each_row_to_exactly_one_output(frame, tmp_path):
    expected = [
        *[(1, 2, "", "published")] * 9,
        (1, -2, "positive", "quarantined"),
        (None, 4, "", "held"),
        (None, None, "positive,even", "quarantined"),
    ]
    batch = frame("day int, v int", [row[:2] for row in expected])
    checks = {"positive": col("v") > 0, "even": col("v") % 2 == 0}
    for _ in range(2):
        assert as_multiset(
            apply_quality_gate(batch, "monday", checks, "day", str(tmp_path))
        ) == as_multiset(expected)
    assert (tmp_path / "batch=monday/outcome=published/day=1").is_dir()


def test_rejects_reused_batch_name_with_different_rows(frame, tmp_path):
    def run_gate(rows, batch_name):
        batch = frame("day int, a int, b int", rows)
        return apply_quality_gate(
            batch, batch_name, {"any": lit(True)}, "day", str(tmp_path)
        )

    run_gate([(1, 2, None)], "monday")
    for conflicting_rows in ([(1, 2, None)] * 3, [(1, None, 2)]):
        with pytest.raises(NameConflictError, match="monday"):
            run_gate(conflicting_rows, "monday")
    assert run_gate([(1, 2, None)] * 3, "tuesday").count() == 3
