"""Adapters for the legacy rule and result layout, which uses prefixed names and Chinese values."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, create_map, lit

from plumbline.functions import verdicts
from plumbline.sources.control import ControlTables
from plumbline.sources.daily import DailyTable
from plumbline.sources.database import Database
from plumbline.sources.results import (
    DETAIL_WRITE_OPTIONS,
    ERROR_SCHEMA,
    FileTable,
    ResultStore,
    ResultTable,
    result_table,
)
from plumbline.sources.tables import Labels, validate_name, with_labels

# Legacy names for an item's JSON fields and for the columns of both result tables.
# The {} placeholder is filled with the installation's prefix.
_FIELD_NAMES = {
    "check_category": "{}Category",
    "check_method": "{}Method",
    "check_scene": "scene",
    "check_content": "{}Content",
    "check_object": "{}Object",
    "second_content": "{}Content2",
    "lower_limit": "lowerLimit",
    "upper_limit": "upperLimit",
}
_DETAIL_COLUMNS = {
    "run_id": "{}_hc",
    "sample_json": "{}_sample",
    "check_result": "{}_result",
    "basis": "judgment_basis",
    "run_version": "{}_version",
    "run_date": "{}_date",
    "start_date": "start_date",
    "end_date": "end_date",
}
_OVERVIEW_COLUMNS = {
    "run_id": "{}_hc",
    "rule_name": "{}_rule",
    "check_category": "{}_category",
    "check_method": "{}_method",
    "check_scene": "{}_scene",
    "check_content": "{}_content",
    "check_object": "{}_object",
    "summary": "{}_summary",
    "run_version": "{}_version",
    "run_date": "{}_date",
}

# Legacy result, reason and summary values by column. They must match exactly, including whitespace.
VALUE_TRANSLATIONS = {
    "check_result": {
        "out_of_range": "值域检测不通过",
        "in_range": "值域检测通过",
        "null": "空值",
        "not_null": "非空值",
        "outlier": "异常值",
        "not_outlier": "非异常值",
        "duplicate": "重复",
        "unique": "不重复",
        "missing": "缺失",
        "present": "不缺失",
        "different": "不同",
        "same": "相同",
    },
    "basis": {
        verdicts.RANGE.reason: " 不在值域范围内!!！",
        verdicts.NULL.reason: "数据为NULL或NaN!!!",
        verdicts.OUTLIER.reason: " 超过了上四分位+1.5倍IQR距离/下四分位-1.5倍IQR距离!!!",
        verdicts.DUPLICATE.reason: "结果集有重复!!!",
        verdicts.MISSING.reason: "结果集有缺失!!!",
        verdicts.COMPARE.reason: "两个结果集当前行对应的数据不完全相同!!!",
    },
    "summary": {"passed": "本次质检通过", "failed": "本次质检不通过"},
}


@dataclass(frozen=True)
class Layout:
    """The naming scheme of a legacy installation, where most names start with ``prefix``."""

    prefix: str

    @property
    def field_names(self) -> dict[str, str]:
        """Mapping from item fields to their legacy JSON keys."""
        return self._prefixed(_FIELD_NAMES)

    @property
    def detail_columns(self) -> dict[str, str]:
        """Mapping from detail table columns to their legacy names."""
        return self._prefixed(_DETAIL_COLUMNS)

    @property
    def overview_columns(self) -> dict[str, str]:
        """Mapping from overview table columns to their legacy names."""
        return self._prefixed(_OVERVIEW_COLUMNS)

    def store_in_database(self, database: Database) -> ResultStore:
        """Return a result store backed by the legacy detail and overview database tables."""
        code_columns = [
            self.detail_columns["run_id"],
            self.detail_columns["check_result"],
        ]
        detail, overview = self._tables(
            lambda *table_args: result_table(database, *table_args, code_columns)
        )
        return ResultStore(
            detail, overview, result_table(database, "result_error", ERROR_SCHEMA)
        )

    def store_in_folder(self, spark: SparkSession, path: str) -> ResultStore:
        """Return a Parquet result store under ``path`` that uses legacy column names and values."""

        def open_table(name: str, schema: str) -> FileTable:
            is_detail = not name.endswith("overview")
            day_column = self.detail_columns["run_date"]
            options = DETAIL_WRITE_OPTIONS if is_detail else None
            daily_table = DailyTable(
                spark, f"{path}/{name}", schema, day_column, options
            )
            return FileTable(daily_table, has_folder_per_run=is_detail)

        detail, overview = self._tables(open_table)
        return replace(
            ResultStore.in_folder(spark, path), detail=detail, overview=overview
        )

    def _tables(
        self, open_table: Callable[[str, str], ResultTable]
    ) -> list["TranslatedTable"]:
        tables = {
            "result": self.detail_columns,
            "result_overview": self.overview_columns,
        }
        return [
            TranslatedTable(
                open_table(f"{self.prefix}_{name}", _string_schema(columns)), columns
            )
            for name, columns in tables.items()
        ]

    def _prefixed(self, templates: Mapping[str, str]) -> dict[str, str]:
        return {
            name: template.format(validate_name(self.prefix))
            for name, template in templates.items()
        }


def read_control_tables(read_table: Callable[[str], DataFrame]) -> ControlTables:
    """Load the legacy control tables using a function that reads a table by name.

    If the date table has no ``parameter_id`` column, each rule uses its earliest date range.
    """
    dates_df = read_table("date_parameter")
    if "parameter_id" not in map(str.lower, dates_df.columns):
        dates_df = dates_df.withColumn("parameter_id", lit(0))
    return ControlTables.of(read_table("rule"), read_table("rule_item"), dates_df)


def to_layout(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Convert results to legacy values and rename them using the detail or overview ``columns``."""
    return df.select(
        *[
            _translate_column(name, VALUE_TRANSLATIONS.get(name, {})).alias(
                columns[name]
            )
            for name in df.columns
        ]
    )


def from_layout(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Convert legacy column names and values to internal ones. The inverse of ``to_layout``."""
    name_pairs = [
        (legacy_name, _invert_mapping(columns)[legacy_name.lower()])
        for legacy_name in df.columns
    ]
    return df.select(
        *[
            _translate_column(
                legacy_name, _invert_mapping(VALUE_TRANSLATIONS.get(name, {}))
            ).alias(name)
            for legacy_name, name in name_pairs
        ]
    )


@dataclass(frozen=True)
class TranslatedTable:
    """An adapter that exposes the legacy table ``stored`` with internal column names and values."""

    stored: ResultTable
    columns: Mapping[str, str]

    def on(self, run_date: str) -> "TranslatedTable":
        return replace(self, stored=self.stored.on(run_date))

    def has(self, run_id: str) -> bool:
        return self.stored.has(run_id)

    def append(self, df: DataFrame, run_id: str, labels: Labels | None = None) -> None:
        df = with_labels(df, list(self.columns), labels)
        self.stored.append(to_layout(df, self.columns), run_id)

    def append_each(self, df: DataFrame) -> None:
        self.stored.append_each(to_layout(df, self.columns))

    def read(self, run_ids: Collection[str] | None = None) -> DataFrame:
        return from_layout(
            self.stored.read(run_ids).select(*self.columns.values()), self.columns
        )

    def count_by(self, columns: Sequence[str], run_ids: Collection[str]) -> DataFrame:
        counts_df = self.stored.count_by(
            [self.columns[name] for name in columns], run_ids
        )
        return from_layout(counts_df, {**self.columns, "count": "count"})


def _string_schema(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{legacy_name} string" for legacy_name in columns.values())


def _invert_mapping(mapping: Mapping[str, str]) -> dict[str, str]:
    return {value: key for key, value in mapping.items()}


def _translate_column(name: str, value_mapping: Mapping[str, str]) -> Column:
    if not value_mapping:
        return col(name)
    translations = create_map(*map(lit, chain.from_iterable(value_mapping.items())))
    return coalesce(translations[col(name)], name)
