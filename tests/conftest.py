"""Shared Spark session and test data fixtures."""

import os
import uuid
from pathlib import Path

import pytest

from plumbline.session import start_session
from plumbline.sources.database import Database
from plumbline.sources.local import as_struct, create_local_table
from tests.support.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        {
            # Retry a failed task once, to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.buffer.pageSize": "1m",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, small_dir, tmp_path_factory):
    """Write the standard rules and a warehouse of nulls, duplicates, extreme values and hot keys."""
    data_dir = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(data_dir, rules_from=Path(small_dir))
    return str(data_dir)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a DataFrame factory that takes DDL and tuples, or scalars for a single column."""

    def create_df(schema, rows=()):
        names = as_struct(schema).names
        tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
        return create_local_table(
            spark, schema, [dict(zip(names, row, strict=True)) for row in tuples]
        )

    return create_df


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a session setting for one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Force large-table plans on small inputs: no partition coalescing or automatic broadcasts."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "0")


@pytest.fixture
def database(spark):
    """Return an empty in-memory Derby database embedded in the Spark JVM."""
    return Database(spark, f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true")
