from plumbline.plans.repair import ReplicaTable
from tests.support.results import as_multiset

SCHEMA = "day int, v string, loaded string"


def test_repair_is_idempotent_and_reloads_only_mismatched_days(spark, frame, tmp_path):
    source = frame(SCHEMA, [(1, None, "new"), (2, "a", "new"), (3, "c", "new")])
    initial_load = frame(
        SCHEMA, [(1, None, "old"), *[(2, "a", "old")] * 3, (None, "x", "old")]
    )
    replica = ReplicaTable(
        spark, str(tmp_path), initial_load.schema, "day", ["day", "v"]
    )
    replica.rows.take_over(initial_load, "first")
    replica.repair(source)
    files = set(tmp_path.rglob("*"))
    replica.repair(source)

    assert set(tmp_path.rglob("*")) == files
    assert as_multiset(replica.rows.read()) == as_multiset(
        [(1, None, "old"), (2, "a", "new"), (3, "c", "new")]
    )
    unmatched = [(2, "a", "copy", 2), (3, "c", "source", 1), (None, "x", "copy", 1)]
    assert as_multiset(replica.evidence()) == as_multiset(unmatched)
