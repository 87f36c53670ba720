"""Exactly-once sinks for the findings of streaming checks."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from plumbline.session import shuffle_partitions
from plumbline.sources.tables import KeyedTable

# Session settings for queries whose state grows with key cardinality and may exceed the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_MIN_STATE_PARTITIONS = 4
_STATE_ROWS_PER_PARTITION = 100_000


@dataclass(frozen=True)
class Monitor:
    """A streaming check that is ready to start, with a ``read`` callable for its stored findings."""

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, **trigger: bool | str) -> StreamingQuery:
        """Start or resume the query. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = self.writer.trigger(**trigger) if trigger else self.writer
        with _override_conf(self.spark, self.settings):
            return writer.start()

    def catch_up(self) -> None:
        """Resume the query, process all available data, and stop."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def state_partition_settings(spark: SparkSession, n_rows: int) -> dict[str, str]:
    """Return shuffle partition settings for a query with about ``n_rows`` state rows.

    Each state partition writes a file per micro-batch, so the session default can be far too high.
    """
    n_partitions = max(n_rows // _STATE_ROWS_PER_PARTITION, _MIN_STATE_PARTITIONS)
    return {
        "spark.sql.shuffle.partitions": str(
            min(n_partitions, shuffle_partitions(spark))
        )
    }


def checkpointed_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that checkpoints in the monitor's directory, next to its findings."""
    return stream_df.writeStream.option("checkpointLocation", f"{path}/checkpoint")


def create_append_monitor(df: DataFrame, path: str) -> Monitor:
    """Append to a Parquet sink, whose metadata log hides output from failed tasks and batches."""
    spark = df.sparkSession
    findings_path = f"{path}/findings"
    writer = (
        checkpointed_writer(df, path).format("parquet").option("path", findings_path)
    )
    return Monitor(
        spark, writer, lambda: spark.read.schema(df.schema).parquet(findings_path)
    )


def create_upsert_monitor(
    updates_df: DataFrame,
    keys: Sequence[str],
    path: str,
    seed_df: DataFrame | None = None,
    settings: Mapping[str, str] | None = None,
) -> Monitor:
    """Upsert each micro-batch's updated aggregates into a table, optionally seeded by ``seed_df``."""
    table = KeyedTable(
        updates_df.sparkSession, f"{path}/findings", updates_df.schema, keys
    )
    if seed_df is not None:
        table.upsert(seed_df, version=0)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        stored_version = table.upsert(batch_df, version)
        if version == stored_version:
            # A replayed batch is already stored, but state only advances if it is evaluated.
            batch_df.write.format("noop").mode("append").save()
        elif version < stored_version:
            raise RuntimeError(
                f"the checkpoint in {path} is older than the findings beside it"
            )

    writer = (
        checkpointed_writer(updates_df, path)
        .outputMode("update")
        .foreachBatch(write_batch)
    )
    return Monitor(updates_df.sparkSession, writer, table.read, settings or {})


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
