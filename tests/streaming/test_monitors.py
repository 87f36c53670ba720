from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from plumbline.bounds import Bounds
from plumbline.operators import check_nulls
from plumbline.sources.digests import NameConflictError
from plumbline.sources.tables import KeyedTable
from plumbline.streaming import monitors
from plumbline.streaming.replay import Replay
from tests.support.results import as_multiset


def test_batch_replayed_after_crash_is_not_double_counted(
    new_feed, tmp_path, monkeypatch
):
    feed = new_feed("k int, at int")
    original_upsert = KeyedTable.upsert

    def run_monitor():
        monitor = monitors.monitor_duplicates(feed.stream, ["k"], "at", str(tmp_path))
        monitor.catch_up()
        return as_multiset(monitor.read())

    def upsert_and_crash(*args):
        original_upsert(*args)
        raise ConnectionError("lost before the batch was committed")

    feed.deliver((1, 1), (2, 1), (2, 2))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_and_crash)
        run_monitor()
    assert run_monitor() == as_multiset([(2, 2, 1, 2)])
    feed.deliver((1, 900), (3, 900))
    assert run_monitor() == as_multiset([(2, 2, 1, 2), (1, 2, 1, 900)])


def test_very_late_row_updates_its_hourly_window(new_feed, tmp_path):
    feed = new_feed("at timestamp_ntz, v int")
    old_hour = datetime(2000, 1, 1)
    new_hour = datetime(2024, 3, 1)
    monitor = monitors.monitor_hours(check_nulls(feed.stream, "v"), "at", str(tmp_path))
    for batch in [
        [(old_hour, 1), (new_hour, 1)],
        [(old_hour.replace(minute=59), None), (None, 1)],
    ]:
        feed.deliver(*batch)
        monitor.catch_up()
    verdicts_df = monitor.read().select("hour_start", "n_total", "summary")
    assert as_multiset(verdicts_df) == as_multiset(
        [(old_hour, 2, "failed"), (new_hour, 1, "passed")]
    )


def test_small_state_uses_few_partitions(spark, new_feed, configure, tmp_path):
    configure("spark.sql.shuffle.partitions", "500")
    feed = new_feed("at timestamp_ntz")
    feed.deliver(datetime(2024, 3, 1))
    monitors.monitor_hours(
        check_nulls(feed.stream, "at"), "at", str(tmp_path)
    ).catch_up()
    assert len([*tmp_path.glob("checkpoint/state/0/[0-9]*")]) == 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_completeness_is_updated_after_each_batch(new_feed, frame, tmp_path):
    feed = new_feed("k int, at timestamp_ntz")
    bounds = Bounds("20240301", "20240301")
    monitor = monitors.monitor_completeness(
        feed.stream, "at", frame("k int", [1]), bounds, "day", str(tmp_path)
    )
    assert monitor.read().first().n_missing == 24
    expected_by_batch = {
        range(2, 23): (3, "00,01,23", "failed"),
        range(1, 3): (2, "00,23", "passed"),
    }
    for hours, expected in expected_by_batch.items():
        feed.deliver(
            *[
                (key, datetime(2024, 3, 1, hour))
                for hour in hours
                for key in (1, 9, None)
            ]
        )
        monitor.catch_up()
        assert monitor.read().collect() == [(1, date(2024, 3, 1), *expected)]


def test_stored_iqr_fences_are_unchanged_by_new_history(frame, tmp_path):
    for values in ([1, 3], [100, 300]):
        history_df = frame(
            "k int, v int", [(key, value) for key in (1, None) for value in values]
        )
        assert monitors.store_fences(
            history_df, "v", ["k"], str(tmp_path)
        ).collect() == [(1, -2, 6)]


def test_replay_delivers_rows_exactly_once_across_reruns(spark, frame, tmp_path):
    df = frame(
        "at timestamp_ntz", [None, *[datetime(2024, 3, day) for day in (1, 2, 2, 3)]]
    )
    for _ in range(2):
        replay = Replay(spark, str(tmp_path), ["2024-03-02"])
        monitor = monitors.monitor_rows(
            replay.stream(df, "at"), ["at"], {}, str(tmp_path)
        )
        assert as_multiset(replay.run(monitor)) == as_multiset(df)
    with pytest.raises(NameConflictError):
        Replay(spark, str(tmp_path), ["2024-03-02"]).stream(df.union(df), "at")
