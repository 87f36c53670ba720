"""Compare each job that has a reference SQL query against that query's result in DuckDB."""

import inspect

import pytest

from plumbline.jobs.catalog import JOBS
from tests.support.results import as_multiset, connect_duckdb, get_physical_plan

STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (statement := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
}


def assert_matches_statement(result_df, name, data_dir):
    expected = connect_duckdb(data_dir).sql(STATEMENTS[name])
    assert result_df.columns == expected.columns
    expected_rows = expected.fetchall()
    assert expected_rows
    assert as_multiset(result_df) == as_multiset(expected_rows)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_data(spark, small_dir, name):
    assert_matches_statement(JOBS[name](spark, small_dir), name, small_dir)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases_with_large_table_plan(spark, odd_dir, name):
    result_df = JOBS[name](spark, odd_dir)
    plan = get_physical_plan(result_df)
    assert not [
        slow_op
        for slow_op in ("Cartesian", "NestedLoop", "EvalPython")
        if slow_op in plan
    ]
    assert_matches_statement(result_df, name, odd_dir)
