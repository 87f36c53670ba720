"""Read and write relational database tables through Spark's JDBC data source."""

from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from plumbline.sources.local import create_local_table
from plumbline.sources.scratch import materialize
from plumbline.sources.tables import Labels, validate_name, with_labels

# Default insert batch size, connections per write and fetch size. Caller options take precedence.
_WRITE_DEFAULTS = {"batchsize": "2000", "numPartitions": "8"}
_READ_DEFAULTS = {"fetchsize": "2000"}

_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection options, such as ``user`` and ``password``."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def table(self, name: str, predicates: Sequence[str] | None = None) -> DataFrame:
        """Read a table, pushing simple filters and column pruning down to the database.

        ``predicates`` are SQL conditions that partition the read, with one task per predicate.
        """
        options = {**_READ_DEFAULTS, **self.options}
        return self.spark.read.jdbc(
            self.url, name, predicates=predicates, properties=options
        )

    def query(self, statement: str) -> DataFrame:
        """Run a query in the database and return the result as a DataFrame."""
        return self.table(f"({statement}) answer")

    def append(self, df: DataFrame, name: str) -> None:
        """Insert ``df`` with one transaction per partition, creating the table if needed."""
        self._write(df, name, "append")

    def create(
        self, name: str, schema: StructType, column_types: Mapping[str, str]
    ) -> None:
        """Create an empty table unless it exists. ``column_types`` override Spark's type mapping."""
        types = ", ".join(
            f"{column} {data_type}" for column, data_type in column_types.items()
        )
        self._write(
            create_local_table(self.spark, schema),
            name,
            "ignore",
            createTableColumnTypes=types,
        )

    def quote(self, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.url).quoteIdentifier(column)

    @contextmanager
    def statement(self) -> Iterator[JavaObject]:
        """Yield a ``java.sql.Statement`` for scalar queries and updates that need no Spark job."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.options))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            with closing(connection.createStatement()) as statement:
                yield statement

    def _write(self, df: DataFrame, name: str, mode: str, **extra_options: str) -> None:
        df.write.jdbc(
            self.url, name, mode, {**_WRITE_DEFAULTS, **self.options, **extra_options}
        )


class DatabaseTable:
    """A database table written in batches. The first of its ``columns`` holds the batch name."""

    def __init__(self, database: Database, name: str, columns: Sequence[str]):
        self._database = database
        self._name = name
        self._columns = list(columns)
        self._batch_column = columns[0]

    def on(self, run_date: str) -> "DatabaseTable":
        """Return this table unchanged: batches are looked up by index, regardless of date."""
        return self

    def has(self, batch: str) -> bool:
        """Return whether the table contains any rows for the batch."""
        return self._size([batch]) > 0

    def read(self, batches: Collection[str] | None = None) -> DataFrame:
        """Read the whole table in 16 partitions, or the given batches in one partition each."""
        batch_column = self._database.quote(self._batch_column)
        if batches is not None:
            predicates = [
                f"{batch_column} = '{validate_name(batch)}'" for batch in set(batches)
            ] or ["1 = 0"]
        else:
            # Batch names are usually hex digests, but the ranges cover all other values too.
            predicates = [
                f"{batch_column} >= '{a}' AND {batch_column} < '{b}'"
                for a, b in pairwise("123456789abcdef")
            ]
            predicates += [
                f"({batch_column} < '1' OR {batch_column} IS NULL)",
                f"{batch_column} >= 'f'",
            ]
        return self._database.table(self._name, predicates)

    def count_by(self, columns: Sequence[str], batches: Collection[str]) -> DataFrame:
        """Return the batches' row ``count`` grouped by ``columns``, aggregated in the database."""
        group_columns = ", ".join(map(self._database.quote, columns))
        statement = f"SELECT {group_columns}, COUNT(*) AS n {self._from(batches)} GROUP BY {group_columns}"
        counts_df = self._database.query(statement).toDF(*columns, "count")
        return counts_df.withColumn("count", col("count").cast("long"))

    def append(self, df: DataFrame, batch: str, labels: Labels | None = None) -> None:
        """Write ``df`` as one batch, replacing any rows left by a previous attempt."""
        # Materialize first so that a failing query inserts nothing, and the few JDBC connections
        # neither limit the query's parallelism nor sit idle while it runs.
        df = materialize(with_labels(df, self._columns, labels))
        self._replace([batch], df, df.count())

    def append_each(self, df: DataFrame) -> None:
        """Like ``append``, but insert several small batches in a single transaction."""
        batch_names = [name for (name,) in df.select(self._batch_column).collect()]
        self._replace(set(batch_names), df.coalesce(1), len(batch_names))

    def _replace(
        self, batches: Collection[str], df: DataFrame, expected_count: int
    ) -> None:
        """Delete and reinsert the batches, retrying if the stored row count doesn't match.

        A task lost just after its commit is rerun and inserts duplicates, hence the count check.
        """
        for _ in range(_WRITE_ATTEMPTS):
            if self._size(batches):
                with self._database.statement() as statement:
                    statement.executeUpdate(f"DELETE {self._from(batches)}")
            self._database.append(df, self._name)
            if self._size(batches) == expected_count:
                return
        raise RuntimeError(
            f"{self._name} doesn't hold the rows written as {', '.join(batches)}"
        )

    def _size(self, batches: Collection[str]) -> int:
        with self._database.statement() as statement:
            result_set = statement.executeQuery(
                f"SELECT COUNT(*) {self._from(batches)}"
            )
            result_set.next()
            return result_set.getLong(1)

    def _from(self, batches: Collection[str]) -> str:
        names = ", ".join(f"'{validate_name(batch)}'" for batch in batches)
        condition = (
            f"{self._database.quote(self._batch_column)} IN ({names})"
            if names
            else "1 = 0"
        )
        return f"FROM {self._name} WHERE {condition}"
