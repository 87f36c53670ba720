"""Replay stored tables through a streaming query to backtest a monitor or bootstrap its state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from plumbline.sources.digests import require_same_rows
from plumbline.sources.folders import Folder
from plumbline.streaming.sinks import Monitor

_PENDING = "pending"
_LANDED = "landed"
_DELIVERY = "replay_delivery"


class Replay:
    """Replays table rows unchanged, in arrival order, split into batches at the ``cutoffs`` times.

    The query starts for each batch and stops once it has caught up, like a scheduled
    incremental job, so every batch after the first restarts from the checkpoint.
    Replaying into the same directory is idempotent; different rows raise ``NameConflictError``.
    """

    def __init__(self, spark: SparkSession, path: str, cutoffs: Sequence[str]):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._cuts = list(cutoffs)
        self._feeds: list[Folder] = []

    def stream(self, df: DataFrame, arrival_column: str) -> DataFrame:
        """Return a stream that replays ``df``, batched by the timestamp in ``arrival_column``."""
        feed_dir = self._folder / f"feed-{len(self._feeds)}"
        self._feeds.append(feed_dir)
        if (feed_dir / _PENDING).exists():
            reader = self._spark.read.schema(df.schema)
            require_same_rows(
                reader.parquet(feed_dir.path, recursiveFileLookup=True),
                df,
                feed_dir.path,
            )
        else:
            # Rows with a null arrival time go in the last batch.
            cutoff_flags = [
                when(col(arrival_column) < cutoff, 0).otherwise(1)
                for cutoff in self._cuts
            ]
            staging_dir = feed_dir.new_stage()
            batched_df = df.withColumn(_DELIVERY, sum(cutoff_flags, lit(0)))
            batched_df.write.partitionBy(_DELIVERY).parquet(staging_dir.path)
            staging_dir.publish_as(feed_dir / _PENDING)
        (feed_dir / _LANDED).create()
        reader = self._spark.readStream.schema(df.schema)
        return reader.parquet((feed_dir / _LANDED).path, recursiveFileLookup=True)

    def run(self, monitor: Monitor) -> DataFrame:
        """Publish and process each batch in turn, then return the monitor's stored findings."""
        for batch_index in range(len(self._cuts) + 1):
            partition = f"{_DELIVERY}={batch_index}"
            for feed_dir in self._feeds:
                if (feed_dir / _PENDING / partition).exists():
                    (feed_dir / _PENDING / partition).publish_as(
                        feed_dir / _LANDED / partition
                    )
            monitor.catch_up()
        return monitor.read()
