"""Build sample DataFrames from stored queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from plumbline.bounds import Bounds

SqlRunner = Callable[[str], DataFrame]


def query_sample(query_template: str, bounds: Bounds, sql: SqlRunner) -> DataFrame:
    """Run a stored query for the given bounds, wrapped in a subquery to prevent DDL and DML."""
    query = bounds.fill(query_template).rstrip().rstrip(";")
    return sql(f"SELECT * FROM (\n{query}\n)")


def force_evaluation(df: DataFrame) -> None:
    """Evaluate every column so that column pruning cannot hide an evaluation error.

    The scan is skipped if the plan only selects stored columns, as there is nothing to compute.
    """
    patterns = getattr(
        df.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    if df._jdf.queryExecution().optimizedPlan().containsPattern(patterns.ALIAS()):
        positional_df = df.toDF(*map(str, range(len(df.columns))))
        positional_df.write.format("noop").mode("append").save()
