"""Materialize intermediate results in shared storage that survives executor loss."""

import re
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_PATTERN = re.compile(r"\b(Exchange|CollectLimit|TakeOrderedAndProject)\b")
_setup_lock = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
            if not configured_dir and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="plumbline-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that later reads see the same content, partitioning and order."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def as_table(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet so that reads benefit from predicate pushdown."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for repeated reads if its plan shuffles or is nondeterministic.

    A plain scan is cheaper to recompute, so it is returned unchanged.
    """
    execution = df._jdf.queryExecution()
    is_scan = not _SHUFFLE_PATTERN.search(execution.executedPlan().toString())
    return (
        df if is_scan and execution.optimizedPlan().deterministic() else materialize(df)
    )
