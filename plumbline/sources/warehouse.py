"""Access to a directory of Parquet tables, each a file or directory named ``<table>.parquet``."""

import re
from collections.abc import Mapping
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from plumbline.sources.folders import Folder

_SUFFIX = ".parquet"


class Warehouse:
    """Reads and queries tables by name, for data that isn't registered in a catalog.

    Tables listed in ``schemas`` (table name to DDL) are read without a schema inference job.
    """

    def __init__(
        self, spark: SparkSession, path: str, schemas: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self._folder = Folder(spark, str(path))
        self._schemas = schemas or {}
        self._listed_once = cache(self.table)

    def table(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table by name."""
        schema = schema or self._schemas.get(name)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet((self._folder / f"{name}{_SUFFIX}").path)

    def sql(self, query: str) -> DataFrame:
        """Run a query that may reference warehouse tables, leaving no temp views in the session."""
        tokens = set(re.findall(r"\w+", query.lower()))
        names = [name for name in self._table_names if name.lower() in tokens]
        if not names:
            return self.spark.sql(query)
        tables = {f"table_{name}": self._listed_once(name) for name in names}
        ctes = ", ".join(f"`{name}` AS (TABLE {{table_{name}}})" for name in names)
        escaped_query = query.replace("{", "{{").replace("}", "}}")
        return self.spark.sql(
            f"WITH {ctes} SELECT * FROM (\n{escaped_query}\n)", **tables
        )

    @cached_property
    def _table_names(self) -> list[str]:
        return [
            name.removesuffix(_SUFFIX) for name in self._folder.names(f"*{_SUFFIX}")
        ]
