"""The control tables: rules, their items and their date parameters."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from plumbline.sources.database import Database
from plumbline.sources.local import as_struct, create_local_table
from plumbline.sources.warehouse import Warehouse

RULE_SCHEMA = "rule_id bigint, rule_name string"
ITEM_SCHEMA = "rule_item_id bigint, rule_id bigint, method_text string"
DATE_SCHEMA = "parameter_id bigint, rule_id bigint, start_date string, end_date string"


@dataclass(frozen=True)
class ControlTables:
    """Rule definitions. These tables are maintained manually and don't grow with data volume."""

    rules: DataFrame
    items: DataFrame
    dates: DataFrame

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> "ControlTables":
        """Load the control tables from a Parquet warehouse."""
        return cls(
            rules=warehouse.table("quality_rule", RULE_SCHEMA),
            items=warehouse.table("rule_item", ITEM_SCHEMA),
            dates=warehouse.table("date_parameter", DATE_SCHEMA),
        )

    @classmethod
    def from_database(cls, database: Database) -> "ControlTables":
        """Load the control tables from a relational database."""
        return cls.of(
            *map(database.table, ("quality_rule", "rule_item", "date_parameter"))
        )

    @classmethod
    def of(
        cls, rules_df: DataFrame, items_df: DataFrame, dates_df: DataFrame
    ) -> "ControlTables":
        """Build control tables from DataFrames, casting each to its expected schema."""
        return cls(
            _cast_to_schema(rules_df, RULE_SCHEMA),
            _cast_to_schema(items_df, ITEM_SCHEMA),
            _cast_to_schema(dates_df, DATE_SCHEMA),
        )

    @classmethod
    def of_trial_items(cls, items_df: DataFrame) -> "ControlTables":
        """Build one rule per item from its ``rule_name``, ``start_date`` and ``end_date``."""
        item_id = col("rule_item_id")
        df = items_df.withColumns({"rule_id": item_id, "parameter_id": item_id})
        return cls.of(df, df, df)

    @classmethod
    def for_texts(
        cls, spark: SparkSession, rule_name: str, method_texts: Sequence[str]
    ) -> "ControlTables":
        """Build a single rule with no date parameters and item IDs starting at 1."""
        items = [
            {"rule_item_id": item_id, "rule_id": 1, "method_text": text}
            for item_id, text in enumerate(method_texts, start=1)
        ]
        return cls(
            rules=create_local_table(
                spark, RULE_SCHEMA, [{"rule_id": 1, "rule_name": rule_name}]
            ),
            items=create_local_table(spark, ITEM_SCHEMA, items),
            dates=create_local_table(spark, DATE_SCHEMA),
        )

    def only(self, rule_name: str) -> "ControlTables":
        """Filter all tables to the rule with this exact name, using predicate pushdown.

        The name is compared as bytes because database collations are often case-insensitive.
        """
        name_matches = col("rule_name").cast("binary") == lit(rule_name.encode())
        rule_ids = [row.rule_id for row in self.rules.filter(name_matches).collect()]
        rule_filter = col("rule_id").isin(rule_ids)
        tables = self.rules, self.items, self.dates
        return ControlTables(*[table.filter(rule_filter) for table in tables])


def _cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    return df.select(
        *[col(f.name).cast(f.dataType).alias(f.name) for f in as_struct(schema)]
    )
