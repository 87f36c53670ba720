import pytest
from pyspark.errors import PySparkException

from plumbline.sources.tables import BatchTable, KeyedTable
from tests.support.results import as_multiset, get_physical_plan

SCHEMA = "day string, v bigint"


@pytest.fixture
def table(spark, tmp_path):
    return BatchTable(spark, str(tmp_path / "table"), SCHEMA, ["day"])


def test_append_is_idempotent_and_fills_missing_columns_from_labels(table, frame):
    assert table.read().isEmpty()
    table.append(frame(SCHEMA, [("01", 1), ("01", 1), (None, 2)]), "007")
    table.append(frame(SCHEMA, [("01", 9)]), "007")
    table.append(frame("v bigint", [3]), "1e5", {"day": "02", "v": 0, "unused": 0})
    table.append(frame(SCHEMA), "empty")

    assert table.batches() == ["007", "1e5", "empty"]
    assert as_multiset(table.read()) == as_multiset(
        [("01", 1), ("01", 1), (None, 2), ("02", 3)]
    )
    assert table.read_with_batch(["1e5", "unknown"]).collect() == [("02", 3, "1e5")]


def test_empty_string_partition_value_round_trips_and_supports_pruning(
    spark, frame, tmp_path
):
    table = BatchTable(spark, str(tmp_path), "day string not null, v bigint", ["day"])
    table.append(frame(SCHEMA, [("", 1), ("02", 2)]), "load")
    filtered_df = table.read().filter("day < '01'")
    assert "PartitionFilters" in get_physical_plan(filtered_df)
    assert filtered_df.collect() == [("", 1)]


def test_failed_write_exposes_no_partial_rows(spark, table):
    failing_df = spark.range(0, 80, numPartitions=8).selectExpr(
        "'01' AS day", "1 div (79 - id) AS v"
    )
    with pytest.raises(PySparkException):
        table.append(failing_df, "first")
    assert not table.has("first")
    assert table.read().isEmpty()


@pytest.mark.parametrize("name", ["../up", "a b", "a'b", "*", ""])
def test_rejects_unsafe_batch_names(table, name):
    with pytest.raises(ValueError):
        table.has(name)


def test_upsert_keeps_latest_row_per_key_across_snapshot(spark, frame, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["day"], max_deltas=1)
    expected = {}
    for changes in [{"a": 1, None: 1}, {None: 2}, {"a": None, "b": 3}, {"b": 4}]:
        table.upsert(frame(SCHEMA, changes.items()))
        expected |= changes
        assert dict(table.read().collect()) == expected
    assert len(table.superseded()) == 2

    assert table.upsert(frame(SCHEMA, [("replayed", 9)]), version=table.version) == 3
    assert dict(table.read().collect()) == expected
