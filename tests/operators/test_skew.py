import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    lit,
    nullif,
    repeat,
    rpad,
    when,
)

from plumbline.operators import skew
from plumbline.operators.skew import (
    fits_broadcast,
    find_hot_keys,
    null_safe_join,
    join_lookup_table,
    with_group_aggregates,
)
from tests.support.results import as_multiset, max_partition_fraction, get_physical_plan

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with skewed keys: 50% null, 25% equal to -1 and 25% unique."""
    key = when(col("id") % 4 == 0, col("id")).when(col("id") % 4 == 1, -1)
    return spark.range(0, 48_000, numPartitions=8).withColumn("k", key)


@pytest.fixture(scope="module")
def large_table(spark):
    return spark.range(-2, 900_000).select(
        nullif("id", lit(-2)).alias("k"), expr("id AS v")
    )


def test_finds_hot_keys_including_null(skewed):
    assert as_multiset(find_hot_keys(skewed, ["k"])) == as_multiset([(None,), (-1,)])
    assert find_hot_keys(skewed, ["id"]) is None


def test_keeps_only_hottest_keys_within_broadcast_limit(skewed, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEY_BYTES", 30)
    assert as_multiset(find_hot_keys(skewed, ["k"])) == as_multiset([(None,)])


def test_group_aggregates_match_window_functions_without_partition_skew(skewed):
    window = Window.partitionBy("k")
    aggregated = with_group_aggregates(skewed, ["k"], n=count("*"), first=F.min("id"))
    assert max_partition_fraction(aggregated) < 0.15
    assert as_multiset(aggregated) == as_multiset(
        skewed.select("*", count("*").over(window), F.min("id").over(window))
    )


def test_hot_groups_too_large_to_broadcast_are_still_aggregated_separately(
    skewed, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_KEY_BYTES", 100)
    monkeypatch.setattr(skew, "MAX_HOT_ROW_BYTES", 100)
    long_keys = skewed.select(rpad(concat_ws("", "k"), 200, "-").alias("k"))
    aggregated = with_group_aggregates(long_keys, ["k"], n=count("*"))
    assert "SortMergeJoin" in get_physical_plan(aggregated)
    assert as_multiset(aggregated.groupBy("n").count()) == as_multiset(
        [(1, 12_000), (12_000,) * 2, (24_000,) * 2]
    )


def test_fits_broadcast_compares_byte_size_to_session_threshold(spark, configure):
    assert not fits_broadcast(spark.range(1))
    configure("spark.sql.autoBroadcastJoinThreshold", "16MB")
    assert fits_broadcast(spark.range(0))
    assert fits_broadcast(spark.range(100_000))
    assert not fits_broadcast(
        spark.range(20).select(repeat(lit("x"), 2**20).alias("text"))
    )


def test_small_lookup_table_is_broadcast(skewed, frame, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "100")
    joined = join_lookup_table(
        skewed, frame("k bigint, v int", [(None, 1)]), ["k"], "inner"
    )
    assert "hashpartitioning" not in get_physical_plan(joined)
    assert joined.count() == 24_000


@pytest.mark.parametrize("how", ["left", "left_semi"])
def test_large_lookup_table_is_joined_without_partition_skew(skewed, large_table, how):
    joined = join_lookup_table(skewed, large_table, ["k"], how)
    assert "SortMergeJoin" in get_physical_plan(joined)
    assert max_partition_fraction(joined) < 0.15
    assert as_multiset(joined) == as_multiset(
        null_safe_join(skewed, large_table, ["k"], how)
    )
