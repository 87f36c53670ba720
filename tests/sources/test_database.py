import json

import pytest
from plumbline.sources.control import (
    DATE_SCHEMA,
    ITEM_SCHEMA,
    RULE_SCHEMA,
    ControlTables,
)
from plumbline.sources.database import Database
from plumbline.sources.results import result_table
from tests.support.results import as_multiset, max_partition_fraction, get_physical_plan

SCHEMA = "run_id string, text string"


def test_rule_filter_is_pushed_down(database, frame):
    database.append(frame(RULE_SCHEMA, [(1, "it's"), (2, "other")]), "quality_rule")
    database.append(frame(ITEM_SCHEMA, [(10, 1, "{}"), (20, 2, "{}")]), "rule_item")
    database.append(frame(DATE_SCHEMA), "date_parameter")
    control = ControlTables.from_database(database).only("it's")
    assert "EqualTo(rule_id,1)" in get_physical_plan(control.items)
    assert "EqualTo(rule_id,1)" in get_physical_plan(control.dates)
    assert control.items.collect() == [(10, 1, "{}")]


def test_append_replaces_only_stale_rows_from_same_batch(database, frame):
    table = result_table(database, "findings", SCHEMA)
    database.append(frame(SCHEMA, [("a", "left over"), ("b", "other run")]), "findings")
    batch_rows = [("a", "'电\"" * 20_000)] * 2
    table.append(frame(SCHEMA, batch_rows), "a")
    assert as_multiset(table.read()) == as_multiset([*batch_rows, ("b", "other run")])


def test_full_table_read_is_partitioned_and_returns_each_row_once(database, frame):
    rows = [
        (run_id, "x") for run_id in (None, "", "0a", "1", "9f", "A", "e0", "f", "zz")
    ]
    table = result_table(database, "findings", SCHEMA)
    database.append(frame(SCHEMA, rows[1:]), "findings")
    with database.statement() as statement:
        statement.executeUpdate("INSERT INTO findings VALUES (NULL, 'x')")
    assert as_multiset(table.read()) == as_multiset(rows)
    assert max_partition_fraction(table.read()) < 0.5


@pytest.mark.parametrize("doubled_writes", [1, 3])
def test_append_removes_task_retry_duplicates_or_raises(
    database, frame, monkeypatch, doubled_writes
):
    table = result_table(database, "findings", SCHEMA)
    df = frame(SCHEMA, [("a", "x")])
    original_append = Database.append
    duplicate_dfs = [df] * doubled_writes

    def append_with_duplicates(self, batch_df, name):
        original_append(
            self,
            batch_df.union(duplicate_dfs.pop()) if duplicate_dfs else batch_df,
            name,
        )

    monkeypatch.setattr(Database, "append", append_with_duplicates)
    if doubled_writes == 1:
        table.append(df, "a")
        assert table.read().count() == 1
    else:
        with pytest.raises(RuntimeError):
            table.append(df, "a")


def test_repr_hides_credentials(spark):
    # The password is a dummy test value.
    assert "s3cret" not in repr(
        Database(spark, "jdbc:x?password=s3cret", {"password": "s3cret"})
    )
