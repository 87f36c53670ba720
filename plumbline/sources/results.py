"""Storage for the results of rule runs.

``detail`` has one row per checked row, ``overview`` one per rule item run, and ``errors`` one
per item that failed to run. File-backed stores partition all three by run date.
"""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plumbline.sources.daily import DailyTable
from plumbline.sources.database import Database, DatabaseTable
from plumbline.sources.local import as_struct
from plumbline.sources.tables import Labels, with_labels

DETAIL_SCHEMA = """run_id string, sample_json string, check_result string, basis string,
    run_version string, run_date string not null, start_date string, end_date string"""
OVERVIEW_SCHEMA = """run_id string, rule_name string, check_category string, check_method string,
    check_scene string, check_content string, check_object string, summary string,
    run_version string, run_date string not null"""
ERROR_SCHEMA = """run_id string, rule_name string, rule_item_id bigint, status string,
    reason string, run_version string, run_date string, start_date string, end_date string"""

DETAIL_WRITE_OPTIONS = {
    # Snappy has no entropy coding, so each digit in the JSON would still take a full byte.
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Min/max statistics on JSON don't help filters; the other columns use dictionary filtering.
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


class ResultTable(Protocol):
    """Storage-agnostic interface for a result table whose first column is the run ID."""

    def on(self, run_date: str) -> "ResultTable":
        """Return the table to use for runs on ``run_date``."""

    def has(self, run_id: str) -> bool:
        """Return whether ``append`` has written rows for the run."""

    def append(self, df: DataFrame, run_id: str, labels: Labels | None = None) -> None:
        """Append one run's rows idempotently. A retry completes a partial write."""

    def append_each(self, df: DataFrame) -> None:
        """Append one row per run in a single write, for a few runs that have no rows yet."""

    def read(self, run_ids: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given runs."""

    def count_by(self, columns: Sequence[str], run_ids: Collection[str]) -> DataFrame:
        """Return the row ``count`` for the given runs, grouped by ``columns``."""


@dataclass(frozen=True)
class FileTable:
    """A Parquet result table. Large runs get their own directory so reads can skip other runs."""

    files: DailyTable
    has_folder_per_run: bool = False

    def on(self, run_date: str) -> "FileTable":
        """Scope the table to one date partition, so reads don't list the others."""
        return replace(self, files=self.files.on(run_date))

    def has(self, run_id: str) -> bool:
        """Return whether the run's directory exists."""
        return self.files.has(run_id)

    def append(self, df: DataFrame, run_id: str, labels: Labels | None = None) -> None:
        """Write one run to its own directory, unless that directory already exists."""
        self.files.append(with_labels(df, self.files.schema.names, labels), run_id)

    def append_each(self, df: DataFrame) -> None:
        """Write one row per run to a single file, for a small number of runs."""
        self.files.append(df.coalesce(1), f"group-{uuid.uuid4().hex}")

    def read(self, run_ids: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given runs."""
        if run_ids is None or self.has_folder_per_run:
            return self.files.read(run_ids)
        return self.files.read().filter(
            col(self.files.schema.names[0]).isin([*run_ids])
        )

    def count_by(self, columns: Sequence[str], run_ids: Collection[str]) -> DataFrame:
        """Return the row ``count`` for the given runs, grouped by ``columns``."""
        return self.read(run_ids).groupBy(*columns).count()


@dataclass(frozen=True)
class ResultStore:
    """The three result tables. If ``is_atomic``, readers never see a partially written run."""

    detail: ResultTable
    overview: ResultTable
    errors: ResultTable
    is_atomic: bool = False

    @classmethod
    def in_folder(cls, spark: SparkSession, path: str) -> "ResultStore":
        """Open a new or existing Parquet-backed store under ``path``."""
        return cls(
            detail=FileTable(detail_table(spark, path), has_folder_per_run=True),
            overview=FileTable(overview_table(spark, path)),
            errors=FileTable(
                DailyTable(spark, f"{path}/result_error", ERROR_SCHEMA, "run_date")
            ),
            is_atomic=True,
        )

    @classmethod
    def in_database(cls, database: Database) -> "ResultStore":
        """Open a database-backed store, creating any missing tables."""
        return cls(
            detail=result_table(database, "result_detail", DETAIL_SCHEMA),
            overview=result_table(database, "result_overview", OVERVIEW_SCHEMA),
            errors=result_table(database, "result_error", ERROR_SCHEMA),
        )

    def on(self, run_date: str) -> "ResultStore":
        """Return the store to use for runs on ``run_date`` (yyyyMMdd)."""
        tables = self.detail, self.overview, self.errors
        return ResultStore(*[table.on(run_date) for table in tables], self.is_atomic)


def detail_table(spark: SparkSession, store_path: str) -> DailyTable:
    """Return the detail table of a file-backed store."""
    path = f"{store_path}/result_detail"
    return DailyTable(spark, path, DETAIL_SCHEMA, "run_date", DETAIL_WRITE_OPTIONS)


def overview_table(spark: SparkSession, store_path: str) -> DailyTable:
    """Return the overview table of a file-backed store."""
    return DailyTable(
        spark, f"{store_path}/result_overview", OVERVIEW_SCHEMA, "run_date"
    )


def result_table(
    database: Database,
    name: str,
    schema: str,
    varchar_columns: Sequence[str] = ("run_id", "check_result"),
) -> DatabaseTable:
    """Get or create a database table whose first column is the run ID.

    ``varchar_columns`` use a short VARCHAR, as databases can't index or group by unbounded text.
    """
    struct = as_struct(schema)
    database.create(
        name, struct, {c: "varchar(32)" for c in varchar_columns if c in struct.names}
    )
    return DatabaseTable(database, name, struct.names)
