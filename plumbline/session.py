"""Helpers to create a Spark session, read its configuration and submit jobs concurrently."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.logger import PySparkLogger
from pyspark.sql import SparkSession

Task = TypeVar("Task")
Outcome = TypeVar("Outcome")

# Run enough items concurrently to keep executors busy between each item's stages.
PARALLEL_ITEMS = 8
# How long to buffer completed items so that their verdicts are written in one batch.
RESULT_BATCH_SECONDS = 30

DEFAULT_BROADCAST_BYTES = 10 * 2**20

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every Column operation doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A rule's items share much of their generated code, and the default cache is too small for it.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def start_session(
    settings: Mapping[str, str] | None = None, enable_hive: bool = False
) -> SparkSession:
    """Get or create the session. ``enable_hive`` lets sample queries read Hive metastore tables."""
    builder = SparkSession.builder.appName("plumbline").config(
        map=_SETTINGS | dict(settings or {})
    )
    return (builder.enableHiveSupport() if enable_hive else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles whose data size understates the downstream work.

    Adaptive query execution coalesces partitions by size unless the count is set explicitly.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that can be broadcast.

    Falls back to the default if automatic broadcast joins are disabled, since that setting
    guards against unreliable size estimates rather than measured sizes.
    """
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    if setting.startswith("-"):
        return DEFAULT_BROADCAST_BYTES
    number, unit = re.fullmatch(r"([0-9]+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def run_in_parallel(
    spark: SparkSession,
    action: Callable[[Task], Outcome],
    tasks: Iterable[Task],
    max_workers: int,
) -> Iterator[list[Outcome]]:
    """Submit the Spark jobs of independent tasks concurrently, in the caller's job group.

    Yields a batch of completed results every ``RESULT_BATCH_SECONDS``. If a task fails, queued
    tasks are cancelled and the error is raised after the completed results have been yielded.
    """
    # PySpark creates these loggers lazily by swapping the global logger class. Concurrent failures
    # could race and leave a plain logger, which turns every later query error into a TypeError.
    for name in ("SQLQueryContextLogger", "DataFrameQueryContextLogger"):
        PySparkLogger.getLogger(name)
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap each task separately so that it gets its own copy of the caller's job properties.
        pending = {
            pool.submit(inheritable_thread_target(spark)(action), task)
            for task in tasks
        }
        try:
            while pending:
                done, pending = wait(pending, RESULT_BATCH_SECONDS, FIRST_EXCEPTION)
                errors = [future.exception() for future in done if future.exception()]
                if errors:
                    pool.shutdown(wait=False, cancel_futures=True)
                yield [future.result() for future in done if not future.exception()]
                if errors:
                    raise errors[0]
        finally:
            pool.shutdown(cancel_futures=True)
