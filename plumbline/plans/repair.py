"""Repair a table replica by reloading only the daily partitions that differ from the source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, when
from pyspark.sql.types import StructType

from plumbline.functions.columns import named
from plumbline.operators.compare import compare_counts
from plumbline.sources.daily import DailyTable
from plumbline.sources.digests import content_digest
from plumbline.sources.scratch import materialize
from plumbline.sources.tables import BatchTable

SOURCE, COPY = "source", "copy"


class ReplicaTable:
    """A replica, partitioned by ``day``, that must match its source on ``compare_cols``.

    The comparison is null-safe and matches rows one to one, so duplicate counts must agree.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day: str,
        compare_cols: Sequence[str],
    ):
        self.rows = DailyTable(spark, f"{path}/rows", schema, day)
        self._day = day
        self._compared = list(compare_cols)
        audit_schema = StructType([schema[name] for name in compare_cols])
        audit_schema.add("side", "string").add("n_rows", "long")
        self._evidence = BatchTable(spark, f"{path}/evidence", audit_schema)

    def unpaired(self, source_df: DataFrame) -> DataFrame:
        """Return distinct rows whose counts differ; ``side`` has ``n_rows`` more than the other."""
        columns = [named(name) for name in self._compared]
        counts_df = compare_counts(
            source_df.select(*columns), self.rows.read().select(*columns)
        )
        count_diff = col("n_source") - col("n_copy")
        side = when(count_diff > 0, SOURCE).otherwise(COPY).alias("side")
        return counts_df.filter(count_diff != 0).select(
            *columns, side, F.abs(count_diff).alias("n_rows")
        )

    def repair(self, source_df: DataFrame) -> None:
        """Record unmatched rows, overwrite their partitions from ``source_df``, and compare again.

        ``source_df`` must have all of the replica's columns. Each day is replaced atomically, so
        rerunning completes an interrupted repair. Nothing is written if there are no differences.
        """
        unmatched_df = materialize(self.unpaired(source_df))
        if unmatched_df.isEmpty():
            return
        self._evidence.append(unmatched_df, content_digest(unmatched_df))
        # Distinct days are few enough to broadcast.
        self.rows.replace_days(
            source_df, broadcast(unmatched_df.select(self._day).distinct())
        )
        if not self.unpaired(source_df).isEmpty():
            raise RuntimeError(
                "the copy still differs; its source may have changed meanwhile"
            )

    def evidence(self) -> DataFrame:
        """Return the audit trail of unmatched rows recorded before each repair."""
        return self._evidence.read()
