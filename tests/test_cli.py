import json

import pytest

from plumbline.cli import EXIT_ERROR, EXIT_FAILED, main
from plumbline.sources.control import DATE_SCHEMA, ITEM_SCHEMA, RULE_SCHEMA
from tests.support.items import item


@pytest.fixture
def command(spark, capsys):
    """Provide a CLI runner that returns the exit code and parsed JSON lines from stdout."""

    def run_cli(*args):
        exit_code = main([*map(str, args)])
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_cli


@pytest.fixture(scope="module")
def warehouse(frame, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    config = item(
        content="select v from sales where day between '${startDate}' and '${endDate}'"
    )
    tables = {
        "quality_rule": frame(RULE_SCHEMA, [(1, "daily"), (2, "draft")]),
        "rule_item": frame(ITEM_SCHEMA, [(1, 1, config), (2, 2, "{}")]),
        "date_parameter": frame(DATE_SCHEMA, [(1, 1, "20240301", "20240301")]),
        "sales": frame("day string, v int", [("20240301", 1), ("20240302", None)]),
    }
    for table_name, df in tables.items():
        df.write.parquet(str(warehouse_dir / f"{table_name}.parquet"))
    return ["--warehouse", warehouse_dir]


def test_validate_and_preview_do_not_require_store(command, warehouse):
    exit_code, rows = command("validate", *warehouse)
    assert (exit_code, [row["status"] for row in rows]) == (
        EXIT_ERROR,
        ["ok", "missing_field"],
    )
    assert command("preview", "daily", *warehouse)[0] == 0
    assert command("preview", "unknown", *warehouse) == (EXIT_ERROR, [])


def test_same_run_time_resumes_existing_run(command, warehouse, tmp_path):
    options = [*warehouse, "--store", tmp_path, "--run-time", "2024-04-10"]
    exit_code, (daily_run,) = command("run", "daily", *options)
    assert (exit_code, daily_run["n_total"], daily_run["summary"]) == (0, 1, "passed")
    exit_code, (resumed_run, draft_run) = command("run-all", *options)
    assert (exit_code, resumed_run, draft_run["summary"]) == (
        EXIT_ERROR,
        daily_run,
        "error",
    )


def test_backfill_prints_window_results_in_order(command, warehouse, tmp_path):
    args = ["daily", "20240301", "20240302", *warehouse, "--store", tmp_path]
    exit_code, rows = command("backfill", *args)
    assert (exit_code, [row["summary"] for row in rows]) == (
        EXIT_FAILED,
        ["passed", "failed"],
    )


def test_item_command_reads_file_and_writes_result_to_database(
    command, database, tmp_path
):
    (tmp_path / "item.json").write_text(item())
    (tmp_path / "db.toml").write_text(f'url = "{database.url}"\nbatchsize = 10')
    assert (
        command("item", tmp_path / "item.json", "--database", tmp_path / "db.toml")[0]
        == 0
    )
    assert database.table("result_detail").count() == 1


def test_job_writes_result_to_parquet(spark, command, small_dir, tmp_path):
    output = str(tmp_path / "days")
    assert command(
        "job", "missing_days", "--warehouse", small_dir, "--output", output
    ) == (0, [])
    assert spark.read.parquet(output).count() == 60


@pytest.mark.parametrize(
    "arguments",
    [
        "validate",
        "run r --rules x",
        "backfill r 20240230 20240301 --rules x --store y",
        "job null_check",
        "job null_check --warehouse x --store y",
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2
