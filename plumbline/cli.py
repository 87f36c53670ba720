"""Run data-quality rules and jobs from the command line or a scheduler.

The rule commands print one JSON line per item. They exit with 0 if all items passed, 3 if any
failed, and 4 if any could not run or there were no items.
"""

import argparse
import json
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession

from plumbline.bounds import DEFAULT_END, DEFAULT_START, Bounds
from plumbline.functions.verdicts import FAILED, PASSED, TOLERANCE
from plumbline.jobs import catalog
from plumbline.plans.items import OK, Conventions
from plumbline.plans.legacy_rules import legacy_conventions
from plumbline.plans.preview import preview_rules
from plumbline.plans.runner import RuleRunner
from plumbline.plans.validation import validate_items
from plumbline.session import PARALLEL_ITEMS, start_session
from plumbline.sources import legacy
from plumbline.sources.control import ControlTables
from plumbline.sources.database import Database
from plumbline.sources.results import ResultStore
from plumbline.sources.warehouse import Warehouse

EXIT_FAILED = 3
EXIT_ERROR = 4

Arguments = argparse.Namespace

_VERDICT_COLUMNS = ["n_total", "n_unqualified", "reason", "summary"]
_RUN_COLUMNS = ["start_date", "end_date", "run_id", *_VERDICT_COLUMNS]

_log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    _set_up_logging()
    parser = _build_parser()
    args = parser.parse_args(argv)
    if error_message := _find_argument_error(args):
        parser.error(error_message)
    return args.action(start_session(dict(args.conf), args.hive), args)


def _validate(spark: SparkSession, args: Arguments) -> int:
    """Validate all rule items without running them."""
    return _print_report(
        validate_items(_control(spark, args), _get_conventions(args)), ["status"]
    )


def _preview(spark: SparkSession, args: Arguments) -> int:
    """Dry-run a rule without storing results."""
    report = preview_rules(
        _control(spark, args).only(args.rule), **_run_options(spark, args)
    )
    return _print_report(report, _VERDICT_COLUMNS)


def _run(spark: SparkSession, args: Arguments) -> int:
    """Run one rule."""
    report = _build_runner(spark, args).run_rule(
        _control(spark, args), args.rule, args.run_time
    )
    return _print_report(report, _RUN_COLUMNS)


def _run_all(spark: SparkSession, args: Arguments) -> int:
    """Run every rule."""
    report = _build_runner(spark, args).run_all(_control(spark, args), args.run_time)
    return _print_report(report, _RUN_COLUMNS)


def _backfill(spark: SparkSession, args: Arguments) -> int:
    """Run a rule for each window of a historical date range."""
    control = _control(spark, args)
    bounds = Bounds(args.start, args.end)
    report = _build_runner(spark, args).backfill(
        control, args.rule, bounds, args.window, args.run_time
    )
    return _print_report(report, _RUN_COLUMNS)


def _run_item(spark: SparkSession, args: Arguments) -> int:
    """Run one item from a JSON file."""
    text = args.file.read_text(encoding="utf-8")
    bounds = Bounds(args.start, args.end)
    return _print_report(
        _build_runner(spark, args).run_item(text, bounds, args.run_time), _RUN_COLUMNS
    )


def _run_job(spark: SparkSession, args: Arguments) -> int:
    """Run a built-in job and write or show its result."""
    result = catalog.JOBS[args.name](spark, args.warehouse, **_job_options(args))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)
    return 0


def _job_options(args: Arguments) -> dict[str, str]:
    return {
        name: value for name in ("store", "load_name") if (value := getattr(args, name))
    }


def _set_up_logging() -> None:
    logging.basicConfig(format="%(message)s")
    logging.getLogger("plumbline").setLevel(logging.INFO)
    # These loggers would repeat each item's error along with its full query plan and stack trace.
    for name in ("SQLQueryContextLogger", "DataFrameQueryContextLogger"):
        PySparkLogger.getLogger(name).setLevel(logging.CRITICAL)


def _build_parser() -> argparse.ArgumentParser:
    session_opts, rule_opts, run_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    option = session_opts.add_argument
    option(
        "--warehouse", help="folder of <table>.parquet (default: the catalog's tables)"
    )
    option(
        "--hive", action="store_true", help="connect the catalog to the Hive metastore"
    )
    option(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        help="Spark setting, name=value",
    )
    option = rule_opts.add_argument
    option("--database", type=Path, help="TOML file with the JDBC url and options")
    option(
        "--legacy-prefix",
        type=legacy.Layout,
        dest="layout",
        help="use the legacy layout",
    )
    option(
        "--rules",
        help="folder of the control tables (default: database, else warehouse)",
    )
    option(
        "--tolerance",
        type=float,
        default=TOLERANCE,
        help="share of bad rows that passes",
    )
    option(
        "--parallel-items", type=int, default=PARALLEL_ITEMS, help="items run at a time"
    )
    option = run_opts.add_argument
    now = datetime.now(UTC).replace(microsecond=0)
    option("--store", help="folder of the result store (default: the database)")
    option(
        "--run-time",
        type=datetime.fromisoformat,
        default=now,
        help="repeat it to resume a run",
    )

    parser = argparse.ArgumentParser(prog="plumbline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, parents=[session_opts, *parents], help=action.__doc__
        )
        command.set_defaults(action=action)
        return command

    add_command("validate", _validate, rule_opts)
    add_command("preview", _preview, rule_opts).add_argument("rule")
    add_command("run", _run, rule_opts, run_opts).add_argument("rule")
    add_command("run-all", _run_all, rule_opts, run_opts)
    backfill = add_command("backfill", _backfill, rule_opts, run_opts)
    for name in ("rule", "start", "end"):
        backfill.add_argument(name)
    backfill.add_argument(
        "--window", type=int, default=1, help="days or hours per window"
    )
    item = add_command("item", _run_item, rule_opts, run_opts)
    item.add_argument("file", type=Path)
    item.add_argument("start", nargs="?", default=DEFAULT_START)
    item.add_argument("end", nargs="?", default=DEFAULT_END)
    job = add_command("job", _run_job)
    job.formatter_class = argparse.RawDescriptionHelpFormatter
    job.epilog = "\n".join(
        f"{name}\n    {catalog.get_job_description(name)}" for name in catalog.JOBS
    )
    job.add_argument("name", choices=catalog.JOBS, metavar="name")
    job.add_argument(
        "--store", help="folder for what the job keeps (default: a scratch folder)"
    )
    job.add_argument("--load-name", help="name under which a gate stores this load")
    job.add_argument(
        "--output", help="new folder for the result (default: show its first rows)"
    )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _find_argument_error(args: Arguments) -> str | None:
    if args.action is _run_job:
        if not args.warehouse:
            return "name the job's tables with --warehouse"
        for option in _job_options(args):
            if not catalog.takes(args.name, option):
                return f"{args.name} takes no --{option.replace('_', '-')}"
    elif args.action is not _run_item and not (
        args.rules or args.database or args.warehouse
    ):
        return "name the control tables with --rules, --database or --warehouse"
    elif "store" in args and not (args.store or args.database):
        return "name the result store with --store or --database"
    elif args.action is _backfill:
        try:
            Bounds(args.start, args.end).windows(args.window)
        except ValueError as error:
            return str(error)
    return None


def _print_report(report: DataFrame, columns: Sequence[str]) -> int:
    """Print one JSON line per item and return an exit code based on the last of ``columns``."""
    output_df = report.select("rule_item_id", "rule_name", *columns)
    outcomes = set()
    for row in output_df.sort(*output_df.columns).collect():
        print(json.dumps(row.asDict(), ensure_ascii=False))
        outcomes.add(row[columns[-1]])
    if not outcomes or outcomes - {OK, PASSED, FAILED}:
        return EXIT_ERROR
    return EXIT_FAILED if FAILED in outcomes else 0


def _build_runner(spark: SparkSession, args: Arguments) -> RuleRunner:
    _log.info("resume this run with --run-time %s", args.run_time.isoformat())
    return RuleRunner(
        spark, _build_result_store(spark, args), **_run_options(spark, args)
    )


def _run_options(spark: SparkSession, args: Arguments) -> dict:
    return {
        "sql": Warehouse(spark, args.warehouse).sql if args.warehouse else None,
        "parallel_items": args.parallel_items,
        "tolerance": args.tolerance,
        "conventions": _get_conventions(args),
    }


def _get_conventions(args: Arguments) -> Conventions:
    return legacy_conventions(args.layout) if args.layout else Conventions()


def _database(spark: SparkSession, args: Arguments) -> Database:
    settings = tomllib.loads(args.database.read_text(encoding="utf-8"))
    options = {name: str(value) for name, value in settings.items()}
    return Database(spark, options.pop("url"), options)


def _control(spark: SparkSession, args: Arguments) -> ControlTables:
    if args.rules or not args.database:
        return ControlTables.from_warehouse(
            Warehouse(spark, args.rules or args.warehouse)
        )
    if args.layout:
        return legacy.read_control_tables(_database(spark, args).table)
    return ControlTables.from_database(_database(spark, args))


def _build_result_store(spark: SparkSession, args: Arguments) -> ResultStore:
    if args.store:
        in_folder = (
            args.layout.store_in_folder if args.layout else ResultStore.in_folder
        )
        return in_folder(spark, args.store)
    in_database = (
        args.layout.store_in_database if args.layout else ResultStore.in_database
    )
    return in_database(_database(spark, args))
