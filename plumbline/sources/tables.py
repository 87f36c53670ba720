"""Parquet tables with idempotent writes: retrying after a crash never loses or duplicates rows.

Both table types only add directories. When new rows supersede old ones, readers skip the old
directories and ``superseded()`` lists them; cleanup is left to the table's owner.
"""

import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StringType, StructField, StructType

from plumbline.functions.columns import named
from plumbline.sources.folders import Folder
from plumbline.sources.local import as_struct, create_local_table

BATCH = "batch"

# Constant values for every row in a batch, keyed by column name.
Labels = Mapping[str, object]

_SAFE_NAME = re.compile(r"[A-Za-z0-9._-]+")
_SNAPSHOT_SUFFIX = "-snapshot"


def validate_name(name: str) -> str:
    """Return a batch or partition name, raising ``ValueError`` if it is unsafe in a path or SQL."""
    if not _SAFE_NAME.fullmatch(name):
        raise ValueError(
            f"name {name!r} may hold only letters, digits, '.', '_' and '-'"
        )
    return name


def with_labels(
    df: DataFrame, columns: Sequence[str], labels: Labels | None
) -> DataFrame:
    """Select ``columns`` from ``df``, filling missing columns with literals from ``labels``."""
    literals = {
        name: value for name, value in (labels or {}).items() if name not in df.columns
    }
    return df.select(
        *[lit(literals[c]).alias(c) if c in literals else named(c) for c in columns]
    )


def scan_batches(
    root: Folder,
    folders: Sequence[Folder],
    schema: StructType,
    partition_by: Sequence[str],
) -> DataFrame:
    """Read ``folders`` with their ``batch`` column, skipping any that don't exist."""
    stored_schema = StructType([*schema, StructField(BATCH, StringType())]).toNullable()
    paths = [folder.path for folder in folders if folder.exists()]
    if not paths:
        return create_local_table(root.spark, stored_schema)
    reader = root.spark.read.schema(stored_schema).option("basePath", root.path)
    df = reader.parquet(*paths).select(*stored_schema.names)
    # Spark writes empty strings to the null partition.
    non_nullable_columns = [name for name in partition_by if not schema[name].nullable]
    return df.fillna("", non_nullable_columns) if non_nullable_columns else df


class BatchTable:
    """An append-only table of named batches, laid out as ``batch=<name>/<partition>=<value>/``.

    Each batch is written to a hidden staging directory and renamed on completion, so commits
    are atomic and different batches can be written concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._root = Folder(spark, path)
        self._partition_by = list(partition_by)
        self._schema = as_struct(schema)
        self._columns = self._schema.names

    def has(self, batch: str) -> bool:
        """Return whether the batch has been committed."""
        return self._folder(batch).exists()

    def batches(self) -> list[str]:
        """Return the sorted names of the committed batches."""
        return [name.partition("=")[2] for name in self._root.names(f"{BATCH}=*")]

    def append(self, df: DataFrame, batch: str, labels: Labels | None = None) -> None:
        """Write ``df`` as one batch, unless a batch with that name already exists."""
        if not self.has(batch):
            staging_dir = self._root.new_stage()
            writer = with_labels(df, self._columns, labels).write
            writer.partitionBy(self._partition_by).parquet(staging_dir.path)
            staging_dir.publish_as(self._folder(batch))

    def read(self, batches: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given batches."""
        return self.read_with_batch(batches).drop(BATCH)

    def read_with_batch(self, batches: Collection[str] | None = None) -> DataFrame:
        """Like ``read``, but include each row's batch name in the ``batch`` column."""
        folders = (
            [self._root]
            if batches is None
            else [self._folder(batch) for batch in batches]
        )
        return scan_batches(self._root, folders, self._schema, self._partition_by)

    def _folder(self, batch: str) -> Folder:
        return self._root / f"{BATCH}={validate_name(batch)}"


class KeyedTable:
    """A merge-on-read table with one row per key, maintained by versioned upserts.

    Each upsert writes only the changed rows, and readers take the latest row per key. After
    ``max_deltas`` upserts, the next one writes a full snapshot to bound the cost of reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        max_deltas: int = 24,
    ):
        self._log = BatchTable(spark, path, schema)
        self._columns = as_struct(schema).names
        self._keys = list(keys)
        self._max_deltas = max_deltas

    @property
    def version(self) -> int:
        """The version of the latest upsert, or -1 for a new table."""
        return _last_version(self._log.batches())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        live_batches = self._live_batches()
        df = self._log.read_with_batch(live_batches)
        return self._newest(df) if len(live_batches) > 1 else df.drop(BATCH)

    def upsert(self, updates_df: DataFrame, version: int | None = None) -> int:
        """Upsert ``updates_df``, which must have at most one row per key (null keys compare equal).

        Returns the previously stored version. A ``version`` at or below it is a replay and a no-op.
        """
        live_batches = self._live_batches()
        stored_version = _last_version(live_batches)
        version = stored_version + 1 if version is None else version
        if version <= stored_version:
            return stored_version
        batch = f"{version:019}"
        if len(live_batches) > self._max_deltas:
            batch += _SNAPSHOT_SUFFIX
            incoming_df = updates_df.select(*self._columns, lit(batch).alias(BATCH))
            updates_df = self._newest(
                self._log.read_with_batch(live_batches).unionByName(incoming_df)
            )
        self._log.append(updates_df, batch)
        return stored_version

    def superseded(self) -> list[str]:
        """List batch directories older than the latest snapshot, relative to the table root."""
        live_batches = self._live_batches()
        return [
            f"{BATCH}={batch}"
            for batch in self._log.batches()
            if batch not in live_batches
        ]

    def _live_batches(self) -> list[str]:
        batches = self._log.batches()
        snapshot_indices = [
            i for i, batch in enumerate(batches) if batch.endswith(_SNAPSHOT_SUFFIX)
        ]
        return batches[max(snapshot_indices, default=0) :]

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        values = struct(*[name for name in self._columns if name not in self._keys])
        latest_df = versions_df.groupBy(*self._keys).agg(
            max_by(values, BATCH).alias("_values")
        )
        return latest_df.select(*self._keys, "_values.*").select(*self._columns)


def _last_version(batches: Sequence[str]) -> int:
    return int(batches[-1].removesuffix(_SNAPSHOT_SUFFIX)) if batches else -1
