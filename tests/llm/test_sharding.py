from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, xxhash64

from plumbline.llm.sharding import HashRing, assign_shards, write_shards
from tests.support.results import as_multiset, column, max_partition_fraction


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "ring", [HashRing(8), HashRing(5, virtual_nodes=2, slack=0.1), HashRing(1)]
)
def test_shard_assignment_matches_sequential_insertion(spark, ring):
    df = spark.range(3_003).selectExpr("id AS doc_id", "if(id % 3 = 0, -1, id) AS key")
    positions, node_shards = (values.tolist() for values in ring.nodes())
    capacities = ring.capacities(3_003)
    loads = Counter()
    expected = []
    for position, doc_id in sorted(df.select(xxhash64("key"), "doc_id").collect()):
        node = bisect_left(positions, position)
        while loads[shard := node_shards[node % len(node_shards)]] == capacities[shard]:
            node += 1
        expected.append((doc_id, shard, loads[shard]))
        loads[shard] += 1

    sharded = assign_shards(df, ring, "key")
    assert as_multiset(sharded.drop("key")) == as_multiset(expected)
    assert max(loads.values()) < (1 + ring.slack) * 3_003 / ring.n_shards + 1
    assert ring.slack or max(loads.values()) - min(loads.values()) <= 1
    assert max_partition_fraction(sharded) < 0.25


def test_adding_a_shard_reassigns_few_rows(spark):
    df = spark.range(9_000).toDF("doc_id")
    before, after = (
        dict(assign_shards(df, HashRing(n)).drop("slot").collect()) for n in (8, 9)
    )
    assert sum(before[doc_id] != after[doc_id] for doc_id in before) < 1.6 * 1_000


def test_edge_case_rows_get_unique_slots_and_preserve_columns(documents):
    docs = documents([None, "", "x" * 2_000_000], [(None, "no id"), (1, ""), (1, "")])
    sharded = assign_shards(docs.withColumn("shard", lit("old")), HashRing(4))
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    assert as_multiset(sharded.drop("shard", "slot")) == as_multiset(docs)
    expected_slots = [(0, 0), (0, 1), (1, 0), (1, 1), (2, 0), (3, 0)]
    assert as_multiset(sharded.select("shard", "slot")) == as_multiset(expected_slots)
    assert assign_shards(documents(), HashRing(4)).isEmpty()


def test_shards_are_written_in_slot_order(spark, tmp_path):
    sharded = assign_shards(spark.range(300).toDF("doc_id"), HashRing(3))
    write_shards(sharded, str(tmp_path / "out"))
    stored = pq.read_table(sorted(tmp_path.glob("out/shard=1/*.parquet")))
    assert stored["doc_id"].to_pylist() == column(
        sharded.filter("shard = 1").sort("slot"), "doc_id"
    )


def test_hash_ring_rejects_zero_shards():
    with pytest.raises(ValueError):
        HashRing(0)
