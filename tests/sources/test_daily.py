import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from plumbline.sources.daily import DailyTable
from plumbline.sources.digests import NameConflictError
from tests.support.results import as_multiset

SCHEMA = "day string, v bigint"
ROWS = [("d1", 1), ("d1", 2), ("d1", None), ("d2", 5), ("d3", 1), (None, 1)]


@pytest.fixture
def table(spark, tmp_path):
    return DailyTable(spark, str(tmp_path), SCHEMA, "day")


def test_single_day_read_lists_only_its_partition(table, frame):
    table.append(frame(SCHEMA, ROWS), "load")
    for value in (6, 7):
        table.on("d2").append(frame(SCHEMA, [("d2", value)]), "1e5")
    day_df = table.on("d2").read()
    assert as_multiset(day_df) == as_multiset([("d2", 5), ("d2", 6)])
    assert all("/day=d2/batch=" in path for path in day_df.inputFiles())
    assert table.read_with_batch(["1e5", "unknown"]).collect() == [("d2", 6, "1e5")]
    assert table.on("d9").read().isEmpty()


def test_failed_write_exposes_no_partial_rows(spark, table):
    failing_df = spark.range(0, 80, numPartitions=8).selectExpr(
        "'d1' AS day", "1 div (79 - id) AS v"
    )
    with pytest.raises(PySparkException):
        table.on("d1").append(failing_df, "first")
    assert not table.has("first")
    assert table.read().isEmpty()


def test_import_resumes_on_retry_and_rejects_conflicting_rows(table, frame):
    for rows in (ROWS[:3], ROWS):
        table.take_over(frame(SCHEMA, rows), "imported")
    with pytest.raises(NameConflictError):
        table.take_over(frame(SCHEMA, [*ROWS, ROWS[-1]]), "imported")
    assert as_multiset(table.read()) == as_multiset(ROWS)


def test_drop_rows_hides_rows_from_all_readers_without_deleting_files(
    spark, table, frame, tmp_path
):
    table.append(frame(SCHEMA, ROWS), "load")
    original_files = set(tmp_path.rglob("*.parquet"))
    table.drop_rows(lit(True), col("v") == 1)
    assert as_multiset(table.superseded()) == as_multiset(
        (day, "load") for day in ("d1", "d3", None)
    )
    table.drop_rows(col("day") < "d2", col("v") > 1)

    expected = as_multiset([("d1", None), ("d2", 5)])
    assert (
        as_multiset(table.read())
        == as_multiset(spark.sql(table.view_query()))
        == expected
    )
    duckdb_result = duckdb.sql(f"""
        SELECT day, v FROM read_parquet('{tmp_path}/day=*/*/*.parquet') stored
        ANTI JOIN read_parquet('{tmp_path}/day=*/*/_replaces/list/*.parquet', hive_partitioning = 0)
            replaced
        ON stored.batch = replaced.batch
            AND nullif(stored.day, '__HIVE_DEFAULT_PARTITION__') IS NOT DISTINCT FROM replaced.day
    """)
    assert as_multiset(duckdb_result.fetchall()) == expected
    assert original_files < set(tmp_path.rglob("*.parquet"))


def test_replace_days_adds_overwrites_and_clears_partitions(table, frame):
    table.append(frame(SCHEMA, ROWS), "load")
    replacement_df = frame(SCHEMA, [("d1", 7), ("d2", 8), ("d4", 9)])
    table.replace_days(replacement_df, frame("day string", ["d1", "d4", None]))
    assert as_multiset(table.read()) == as_multiset(
        [("d1", 7), ("d2", 5), ("d3", 1), ("d4", 9)]
    )
