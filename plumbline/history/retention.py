"""Retention for old detail rows, most of which only record a passing check."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from plumbline.functions.columns import quoted
from plumbline.functions.verdicts import is_unqualified
from plumbline.operators.skew import null_safe_join
from plumbline.sources.daily import REWRITE_PREFIX
from plumbline.sources.results import detail_table
from plumbline.sources.scratch import materialize
from plumbline.sources.tables import BATCH, BatchTable

_RUN_KEY = ["run_id", "run_date"]
_COUNT_SCHEMA = "source string, run_id string, run_date string, n_rows bigint"


class RetentionPolicy:
    """Prunes old detail rows while preserving each run's failing rows and original row count."""

    def __init__(self, spark: SparkSession, store_path: str):
        self._spark = spark
        self._detail = detail_table(spark, store_path)
        self._counts = BatchTable(spark, f"{store_path}/run_size", _COUNT_SCHEMA)

    def apply(self, cutoff: str) -> None:
        """Drop non-failing rows whose run date (yyyyMMdd) is before ``cutoff``.

        Counts are saved first and never overwritten, so this is idempotent and safe to interrupt.
        """
        self._save_counts()
        self._detail.drop_rows(
            col("run_date") < cutoff, ~is_unqualified("check_result")
        )

    def report(self) -> DataFrame:
        """Return the original, retained and removed row counts for each run with a saved count."""
        original = (
            self._counts.read()
            .groupBy(*_RUN_KEY)
            .agg(F.sum("n_rows").alias("n_before"))
        )
        retained = (
            self._detail.read().groupBy(*_RUN_KEY).agg(count("*").alias("n_kept"))
        )
        runs = null_safe_join(original, retained, _RUN_KEY, "left").fillna(
            0, ["n_kept"]
        )
        return runs.withColumn("n_removed", col("n_before") - col("n_kept"))

    def publish_view(self, name: str) -> None:
        """Create or replace a catalog view of the retained rows, including those of future runs.

        Call this after the first ``apply``. The underlying directory still contains the dropped
        rows until its owner deletes the partitions listed by ``reclaimable``.
        """
        view = ".".join(map(quoted, name.split(".")))
        self._spark.sql(f"CREATE OR REPLACE VIEW {view} AS {self._detail.view_query()}")

    def reclaimable(self) -> DataFrame:
        """Return the ``run_date`` and ``batch`` of each detail partition that is no longer read."""
        return self._detail.superseded()

    def _save_counts(self) -> None:
        """Save per-run row counts for batches that have not been counted yet."""
        ingested = self._detail.read_with_batch().filter(
            ~col(BATCH).startswith(REWRITE_PREFIX)
        )
        run_counts = (
            ingested.groupBy(BATCH, *_RUN_KEY)
            .count()
            .toDF("source", *_RUN_KEY, "n_rows")
        )
        saved_keys = self._counts.read().drop("n_rows")
        new_counts = materialize(
            null_safe_join(run_counts, saved_keys, saved_keys.columns, "left_anti")
        )
        if not new_counts.isEmpty():
            self._counts.append(new_counts, uuid.uuid4().hex)
