"""Built-in jobs for a power utility's data warehouse.

Each job takes a SparkSession and the directory containing the tables, and returns a DataFrame.
Stateful jobs persist to the ``store`` directory and can be rerun against it; by default they use
a new directory under ``spark.checkpoint.dir``. A ``*_SQL`` constant next to a job is the DuckDB
reference query that the tests compare its output against.
"""
