from datetime import datetime, timedelta
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from plumbline.sources.tables import KeyedTable
from plumbline.streaming import replicas


def hour(offset):
    return datetime(2024, 3, 1) + timedelta(hours=offset)


def test_matches_late_arriving_rows_from_either_stream(new_feed, tmp_path):
    source, replica = (
        new_feed(f"k int, v int, {time_col} timestamp_ntz")
        for time_col in ("made", "seen")
    )
    comparison = replicas.ReplicaComparison(
        source.stream,
        replica.stream,
        ["k"],
        ("made", "seen"),
        timedelta(hours=30),
        str(tmp_path),
    )

    def collect_verdicts():
        rows = comparison.monitor.read().collect()
        return {row.k: (row.n_matches, row.first_copied_at, row.result) for row in rows}

    source.deliver(
        (1, 1, hour(23)), (2, None, hour(0)), (3, 3, hour(900)), (4, 4, None)
    )
    replica.deliver(
        (2, None, hour(1)), (5, 5, hour(500)), (5, 5, hour(500)), (1, 1, hour(54))
    )
    comparison.monitor.catch_up()
    comparison.settle(as_of=str(hour(100)))
    pending = (0, None, None)
    different = (0, None, "different")
    assert collect_verdicts() == {1: different, 2: different, 3: pending, 4: pending}

    source.deliver((5, 5, hour(470)))
    replica.deliver(
        (1, 1, hour(53)), (3, 3, hour(899)), (3, 9, hour(901)), (6, 6, hour(0))
    )
    comparison.monitor.catch_up()
    comparison.settle()
    matched = {1: (1, hour(53), "same"), 5: (2, hour(500), "same")}
    assert collect_verdicts() == matched | dict.fromkeys([2, 3, 4], different)


def test_finalized_verdict_is_only_overwritten_by_match(new_feed, tmp_path):
    source, replica = (new_feed("k int, v int, at timestamp_ntz") for _ in range(2))
    comparison = replicas.ReplicaComparison(
        source.stream,
        replica.stream,
        ["k"],
        ("at", "at"),
        timedelta(hours=1),
        str(tmp_path),
    )
    source.deliver(*[(key, 0, hour(1)) for key in (1, 2, 3, 4)])
    comparison.monitor.catch_up()
    comparison.settle()

    source.deliver((2, 0, hour(1)), (5, 0, hour(1)))
    replica.deliver((3, 9, hour(1)), (4, 0, hour(2)))
    comparison.monitor.catch_up()
    results = dict(comparison.monitor.read().select("k", "result").collect())
    assert results == {
        1: "different",
        2: "different",
        3: "different",
        4: "same",
        5: None,
    }


def test_crash_between_writes_does_not_double_count_matches(
    new_feed, tmp_path, monkeypatch
):
    source, replica = (new_feed("k int, at timestamp_ntz") for _ in range(2))
    monitor = replicas.ReplicaComparison(
        source.stream,
        replica.stream,
        ["k"],
        ("at", "at"),
        timedelta(hours=1),
        str(tmp_path),
    ).monitor
    pre_epoch_time = datetime(1969, 12, 31, 23)
    source.deliver((1, pre_epoch_time))
    replica.deliver((1, pre_epoch_time))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", Mock(side_effect=ConnectionError))
        monitor.catch_up()
    monitor.catch_up()
    assert monitor.read().select("k", "n_matches").collect() == [(1, 1)]
