from unittest.mock import Mock

import pytest
from pyspark.sql.functions import java_method, lit

from plumbline.sources.scratch import (
    materialize,
    new_scratch_path,
    materialize_if_needed,
    get_scratch_dir,
)
from tests.support.results import as_multiset


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "any")
    assert new_scratch_path(spark, "any") != new_scratch_path(spark, "any")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_directory(master):
    spark_context = Mock(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(Mock(sparkContext=spark_context, conf={}))


def test_materialized_rows_are_not_recomputed(spark):
    nano_time = java_method(lit("java.lang.System"), lit("nanoTime"))
    df = materialize(spark.range(3).select(nano_time))
    assert as_multiset(df.select("*")) == as_multiset(df.select("*"))


@pytest.mark.parametrize(
    "query, is_scan",
    [
        ("select id + 1 from range(9) where id > 2", True),
        ("select id % 2, count(*) from range(9) group by 1", False),
        ("select id from range(9) limit 3", False),
        ("select uuid() from range(9)", False),
    ],
)
def test_only_simple_scans_skip_materialization(spark, query, is_scan):
    df = spark.sql(query)
    assert (materialize_if_needed(df) is df) == is_scan
