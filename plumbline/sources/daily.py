"""An append-only Parquet table partitioned as ``<day column>=<day>/batch=<name>/``.

Single-day operations list only that day's partition. A batch is committed to a partition with a
single rename. A rewrite batch records the batches it supersedes in a manifest,
``_replaces/list``, so the same rename also commits the replacement.
"""

import copy
import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from plumbline.functions.columns import named, quoted
from plumbline.sources.digests import require_same_rows
from plumbline.sources.folders import Folder
from plumbline.sources.local import as_struct, create_local_table
from plumbline.sources.scratch import as_table
from plumbline.sources.tables import BATCH, validate_name, scan_batches

# Name prefix for batches that supersede existing batches rather than add new rows.
REWRITE_PREFIX = "rewrite-"

_REPLACES, _LIST = "_replaces", "list"


class DailyTable:
    """A Parquet table partitioned by the column named in ``day``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        day: str,
        write_options: Mapping[str, str] | None = None,
    ):
        self.schema = as_struct(schema)
        self._spark = spark
        self._day = day
        self._write_options = write_options or {}
        self._root = self._scope = Folder(spark, path)

    def on(self, day: str) -> "DailyTable":
        """Return this table scoped to a single day partition."""
        scoped_table = copy.copy(self)
        scoped_table._scope = self._root / f"{self._day}={validate_name(day)}"
        return scoped_table

    def has(self, batch: str) -> bool:
        """Return whether the batch exists."""
        return bool(self._batch_folders(validate_name(batch)))

    def append(self, df: DataFrame, batch: str) -> None:
        """Write ``df`` as one batch, skipping partitions that already have a batch of that name."""
        df = df.select(*map(named, self.schema.names))
        if self._scope == self._root:
            staging_dir = self._stage_by_day(df)
            for partition in staging_dir.names(f"{self._day}=*"):
                _publish(staging_dir / partition, self._root / partition, batch)
        elif not self.has(batch):
            staging_dir = self._root.new_stage()
            df.drop(self._day).write.options(**self._write_options).parquet(
                staging_dir.path
            )
            _publish(staging_dir, self._scope, batch)

    def take_over(self, df: DataFrame, batch: str) -> None:
        """Like ``append``, but raise ``NameConflictError`` if skipped rows differ from stored ones."""
        if self.has(batch):
            stored_df = self.read([batch])
            join_keys = [self._day]
            days_df = stored_df.select(*join_keys).distinct()
            require_same_rows(
                stored_df,
                _null_safe_join(df, days_df, join_keys, "left_semi"),
                f"batch {batch!r}",
            )
            df = _null_safe_join(df, days_df, join_keys, "left_anti")
        self.append(df, batch)

    def read(self, batches: Collection[str] | None = None) -> DataFrame:
        """Read the given batches or, by default, all batches that have not been superseded."""
        return self.read_with_batch(batches).drop(BATCH)

    def read_with_batch(self, batches: Collection[str] | None = None) -> DataFrame:
        """Like ``read``, with each row's batch name in the column ``batch``."""
        if batches is not None:
            folders = [
                f
                for batch in batches
                for f in self._batch_folders(validate_name(batch))
            ]
            return scan_batches(self._root, folders, self.schema, [self._day])
        df = scan_batches(self._root, [self._scope], self.schema, [self._day])
        return _null_safe_join(df, self.superseded(), [self._day, BATCH], "left_anti")

    def superseded(self) -> DataFrame:
        """Return the day and ``batch`` of each superseded directory, which is safe to delete."""
        schema = StructType([self.schema[self._day]]).add(BATCH, "string").toNullable()
        if not self._batch_folders(f"{REWRITE_PREFIX}*"):
            return create_local_table(self._spark, schema)
        return self._spark.read.schema(schema).parquet(self._lists())

    def replace_days(self, df: DataFrame, days_df: DataFrame) -> None:
        """Overwrite the partitions listed in ``days_df`` with ``df``, leaving others untouched."""
        join_keys = [self._day]
        stored_df = _null_safe_join(
            self.read_with_batch(), days_df.select(*join_keys), join_keys, "left_semi"
        )
        superseded_df = as_table(stored_df.select(*join_keys, BATCH).distinct())
        self._rewrite(
            _null_safe_join(df, days_df.select(*join_keys), join_keys, "left_semi"),
            superseded_df,
        )

    def drop_rows(self, partition_filter: Column, condition: Column) -> None:
        """Delete matching rows from the selected partitions, rewriting only the affected batches."""
        df = self.read_with_batch().filter(partition_filter)
        join_keys = [self._day, BATCH]
        superseded_df = as_table(df.filter(condition).select(*join_keys).distinct())
        if not superseded_df.isEmpty():
            remaining_df = _null_safe_join(
                df.filter(~condition.eqNullSafe(True)),
                superseded_df,
                join_keys,
                "left_semi",
            )
            self._rewrite(remaining_df, superseded_df)

    def view_query(self) -> str:
        """Return a Spark SQL query equivalent to ``read``, for consumers without this library."""
        day_field = self.schema[self._day]
        day_expr = f"CAST(stored.{quoted(day_field.name)} AS {day_field.dataType.simpleString()})"
        day_expr = day_expr if day_field.nullable else f"coalesce({day_expr}, '')"
        columns = [
            (
                f"{day_expr} AS {quoted(name)}"
                if name == day_field.name
                else f"stored.{quoted(name)}"
            )
            for name in self.schema.names
        ]
        query = (
            f"SELECT {', '.join(columns)} FROM parquet.{quoted(self._root.path)} stored"
        )
        if not self._batch_folders(f"{REWRITE_PREFIX}*"):
            return query
        return f"""{query} LEFT ANTI JOIN parquet.{quoted(self._lists())} replaced
            ON {day_expr} <=> replaced.{quoted(day_field.name)} AND stored.batch = replaced.batch"""

    def _rewrite(self, df: DataFrame, superseded_df: DataFrame) -> None:
        batch = REWRITE_PREFIX + uuid.uuid4().hex
        staged_manifests = self._root.new_stage()
        manifest_df = superseded_df.withColumn("on", named(self._day)).repartition("on")
        manifest_df.write.partitionBy("on").parquet(staged_manifests.path)
        staging_dir = self._stage_by_day(df.select(*map(named, self.schema.names)))
        for name in staged_manifests.names("on=*"):
            manifest_dir = (
                staging_dir / f"{self._day}={name.partition('=')[2]}" / _REPLACES
            )
            manifest_dir.create()
            (staged_manifests / name).publish_as(manifest_dir / _LIST)
        for partition in staging_dir.names(f"{self._day}=*"):
            _publish(staging_dir / partition, self._root / partition, batch)

    def _stage_by_day(self, df: DataFrame) -> Folder:
        staging_dir = self._root.new_stage()
        writer = df.hint("rebalance", self._day).write
        writer.options(**self._write_options).partitionBy(self._day).parquet(
            staging_dir.path
        )
        return staging_dir

    def _days(self) -> Folder:
        return (
            self._root / f"{self._day}=*" if self._scope == self._root else self._scope
        )

    def _batch_folders(self, pattern: str) -> list[Folder]:
        return self._days().matches(f"{BATCH}={pattern}")

    def _lists(self) -> str:
        return (self._days() / f"{BATCH}={REWRITE_PREFIX}*" / _REPLACES / _LIST).path


def _publish(staging_dir: Folder, day: Folder, batch: str) -> None:
    target = day / f"{BATCH}={validate_name(batch)}"
    if not target.exists():
        day.create()
        staging_dir.publish_as(target)


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Perform a semi or anti join using null-safe equality on the join keys."""
    right_df = right_df.select(
        *[named(key).alias(f"_other_{key}") for key in join_keys]
    )
    return left_df.join(
        right_df,
        [named(key).eqNullSafe(named(f"_other_{key}")) for key in join_keys],
        how,
    )
