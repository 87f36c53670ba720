"""Reconcile a source stream with its replica stream.

A stream-stream join would have to keep every row in state, because either side can be
arbitrarily late. Instead, rows are persisted to a Parquet table, and each micro-batch reads
only the event-time days it can affect.
"""

import math
from collections.abc import Iterable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, count, lit, when
from pyspark.sql.types import StructType

from plumbline.functions.columns import all_not_null
from plumbline.functions.dates import Grain, time_to_period
from plumbline.functions.verdicts import COMPARE, RESULT
from plumbline.operators.compare import IS_SOURCE, union_sides
from plumbline.operators.skew import null_safe_join, with_group_aggregates
from plumbline.sources.tables import BATCH, BatchTable, KeyedTable
from plumbline.streaming.sinks import Monitor, checkpointed_writer

_TIME = "event_time"
_DAY = "event_day"

# Micro-batch upserts use multiples of this as their version; settle() uses those in between.
_VERSIONS_PER_BATCH = 1_000_000


class ReplicaComparison:
    """Finds source rows with no matching replica row within ``max_delay`` of their event time.

    ``keys`` identify a source row. Apart from their time columns, both streams have the same
    columns, all of which must be equal; nulls never match. The stored results contain
    ``n_matches``, ``first_copied_at`` and a ``result`` that is null while the row is pending.
    """

    def __init__(
        self,
        source: DataFrame,
        copy: DataFrame,
        keys: Sequence[str],
        times: tuple[str, str],
        max_delay: timedelta,
        path: str,
    ):
        spark = source.sparkSession
        source_time, replica_time = times
        combined_df = union_sides(
            source.withColumnRenamed(source_time, _TIME),
            copy.withColumnRenamed(replica_time, _TIME),
        )
        # Rows with a null event time never match, so they can be assigned to any day.
        combined_df = combined_df.withColumn(
            _DAY, coalesce(time_to_period(_TIME, Grain.DAY), lit(0))
        )
        self._keys = list(keys)
        self._compared = [name for name in source.columns if name != source_time]
        self._max_delay = lit(max_delay)
        self._days_of_delay = range(math.ceil(max_delay / timedelta(days=1)) + 1)
        self._time_type = combined_df.schema[_TIME].dataType
        self._seen = BatchTable(spark, f"{path}/seen", combined_df.schema)
        self._verdicts = KeyedTable(
            spark, f"{path}/findings", self._verdict_schema(combined_df), keys
        )
        writer = checkpointed_writer(combined_df, path).foreachBatch(self._take_batch)
        self.monitor = Monitor(spark, writer, self._verdicts.read)

    def settle(self, as_of: str | None = None) -> None:
        """Mark pending rows as ``different``: all of them, or those that expired before ``as_of``.

        Call this while the query is stopped. A match that arrives later still updates the result.
        """
        pending_df = self._verdicts.read().filter(col(RESULT).isNull())
        if as_of is not None:
            pending_df = pending_df.filter(col(_TIME) + self._max_delay < as_of)
        self._verdicts.upsert(pending_df.withColumn(RESULT, lit(COMPARE.bad)))

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_by_day = dict(batch_df.groupBy(_DAY).count().collect())
        if not counts_by_day:
            return
        # Encode the day range in the batch name so that later reads can prune by it.
        batch = f"{batch_id}_{min(counts_by_day)}_{max(counts_by_day)}"
        self._seen.append(batch_df, batch)
        batch_keys_df = self._seen.read([batch]).select(*self._keys)
        affected_df = null_safe_join(
            self._around(counts_by_day.keys()), batch_keys_df, self._keys, "left_semi"
        )
        self._verdicts.upsert(
            self._judge(affected_df, batch), (batch_id + 1) * _VERSIONS_PER_BATCH
        )

    def _around(self, days: Iterable[int]) -> DataFrame:
        """Read the source rows that new data on ``days`` may affect, and all candidate matches."""
        source_days = {day - delay for day in days for delay in self._days_of_delay}
        replica_days = {
            day + delay for day in source_days for delay in self._days_of_delay
        }

        def overlaps_replica_days(batch: str) -> bool:
            _, first_day, last_day = map(int, batch.split("_"))
            return any(first_day <= day <= last_day for day in replica_days)

        df = self._seen.read_with_batch(
            [*filter(overlaps_replica_days, self._seen.batches())]
        )
        day = col(_DAY)
        return df.filter(
            day.isin(replica_days) & (~col(IS_SOURCE) | day.isin(source_days))
        )

    def _judge(self, df: DataFrame, batch: str) -> DataFrame:
        """Return results for new or matched source rows. Only a match may overwrite a result."""
        is_source = col(IS_SOURCE)
        event_time = col(_TIME)
        source_time = col("_since")
        df = df.filter(is_source | all_not_null(self._compared))
        df = with_group_aggregates(
            df, self._compared, _since=F.max(when(is_source, event_time))
        )
        matched_at = when(
            ~is_source & event_time.between(source_time, source_time + self._max_delay),
            event_time,
        )
        results_df = df.groupBy(*self._compared).agg(
            bool_or(is_source).alias("_has_source"),
            bool_and(~is_source | (col(BATCH) == batch)).alias("_is_new"),
            F.max(source_time).alias(_TIME),
            count(matched_at).alias("n_matches"),
            F.min(matched_at).alias("first_copied_at"),
        )
        result = when(col("n_matches") > 0, COMPARE.good)
        return results_df.withColumn(RESULT, result).filter(
            "_has_source AND _is_new OR n_matches > 0"
        )

    def _verdict_schema(self, df: DataFrame) -> StructType:
        schema = StructType([df.schema[name] for name in [*self._keys, _TIME]])
        schema.add("n_matches", "long").add("first_copied_at", self._time_type)
        return schema.add(RESULT, "string")
