import pytest

from plumbline.plans.recheck import DuplicateStatus
from plumbline.sources.digests import NameConflictError
from tests.support.results import as_multiset, column


def test_late_arriving_rows_update_only_affected_groups(spark, frame, tmp_path):
    schema = "site string, day int, k int"
    initial_batch = frame(
        schema, [("a", None, 1), ("a", None, 2), ("a", 1, 1), ("b", 2, 1)]
    )
    late_batch = frame(schema, [("a", None, 2), ("a", 2, 1)])
    status = DuplicateStatus(
        spark, str(tmp_path), initial_batch.schema, ["k"], "day", ["site"]
    )
    status.apply(initial_batch, 1, earlier=None)
    assert set(column(status.read(), "summary")) == {"passed"}

    for _ in range(2):
        status.apply(late_batch, 2, earlier=initial_batch)
    with pytest.raises(NameConflictError):
        status.apply(late_batch.union(late_batch), 2, earlier=initial_batch)
    assert as_multiset(status.read()) == as_multiset(
        [
            ("a", None, 3, 2, "failed", "updated"),
            ("a", 1, 1, 0, "passed", "kept"),
            ("a", 2, 1, 0, "passed", "inserted"),
            ("b", 2, 1, 0, "passed", "kept"),
        ]
    )
    assert spark.read.parquet(str(tmp_path)).filter("batch = 2").count() == 2
