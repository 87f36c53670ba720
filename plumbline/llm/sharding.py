"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring. Rows are assigned in key hash order to the next
node clockwise whose shard has spare capacity. All rows between two nodes share a probe sequence,
so the assignment needs only a row count per node and a distributed row number.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct, xxhash64

from plumbline.functions.columns import ColumnOrName, as_column, named
from plumbline.llm.arrays import mix, generate_salts
from plumbline.operators.ranking import number_rows


@dataclass(frozen=True)
class HashRing:
    """A hash ring whose shards exceed the mean row count by at most the fraction ``slack``.

    With zero slack, shard sizes differ by at most one row. More slack means fewer rows overflow,
    so fewer are reassigned when a shard is added.
    """

    n_shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self):
        if self.n_shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs a shard, a virtual node, and a slack of at least 0"
            )

    def nodes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted node positions and their shards. Adding shards never moves a node."""
        positions = mix(
            mix(generate_salts(self.n_shards))[:, None]
            + generate_salts(self.virtual_nodes)
        )
        positions = positions.ravel().view(np.int64)
        order = np.argsort(positions, kind="stable")
        return positions[order], order // self.virtual_nodes

    def capacities(self, n_rows: int) -> list[int]:
        """Return the maximum row count of each shard, given ``n_rows`` rows in total."""
        base_size, remainder = divmod(n_rows, self.n_shards)
        slack_capacity = math.floor((1 + self.slack) * n_rows / self.n_shards)
        return [
            max(base_size + (shard < remainder), slack_capacity)
            for shard in range(self.n_shards)
        ]


def assign_shards(
    df: DataFrame,
    ring: HashRing,
    key: ColumnOrName = "doc_id",
    tiebreak: ColumnOrName = "doc_id",
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot`` (the row's 0-based index in its shard).

    Rows with equal keys, including null keys, are consecutive and ordered by ``tiebreak``. They
    share a shard unless it reaches capacity, so the load bound holds even for hot keys. Duplicate
    rows each get their own slot. Empty input gives an empty result. ``df`` is read twice.
    """
    keyed_df = df.select(
        xxhash64(as_column(key)).alias("position"),
        as_column(tiebreak).alias("tiebreak"),
        struct(*map(named, df.drop("shard", "slot").columns)).alias("row"),
    )
    numbered_df = number_rows(keyed_df, ["position", "tiebreak"], "number")
    positions, _ = ring.nodes()

    def find_next_node(position: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(positions, position.to_numpy()))

    node_counts_df = numbered_df.groupBy(
        arrow_udf(find_next_node, "long")("position")
    ).count()
    range_starts, shards, first_slots = _compute_shard_ranges(
        ring, dict(node_counts_df.collect())
    )

    def lookup_shard_and_slot(row_number: pa.Array) -> pa.Array:
        row_number = row_number.to_numpy()
        range_idx = np.searchsorted(range_starts, row_number, side="right") - 1
        columns = [
            shards[range_idx].astype(np.int32),
            first_slots[range_idx] + row_number - range_starts[range_idx],
        ]
        return pa.StructArray.from_arrays(columns, ["shard", "slot"])

    assigned_df = numbered_df.withColumn(
        "place", arrow_udf(lookup_shard_and_slot, "shard int, slot long")("number")
    )
    return assigned_df.select("row.*", "place.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. A shard's files, read in name order, are sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _compute_shard_ranges(ring: HashRing, rows_per_node: dict[int, int]) -> np.ndarray:
    """Return the first row number, shard and first slot of each range of rows assigned together.

    ``rows_per_node`` counts the rows that hash to each node. A range ends at a node or a full shard.
    """
    node_shards = ring.nodes()[1].tolist()
    capacities = ring.capacities(sum(rows_per_node.values()))
    loads = [0] * ring.n_shards
    ranges, row_number = [], 1
    for node, n_remaining in sorted(rows_per_node.items()):
        while n_remaining:
            shard = node_shards[node % len(node_shards)]
            if n_assigned := min(n_remaining, capacities[shard] - loads[shard]):
                ranges.append((row_number, shard, loads[shard]))
                loads[shard] += n_assigned
            node = node + 1
            row_number = row_number + n_assigned
            n_remaining = n_remaining - n_assigned
    return np.array(ranges, np.int64).reshape(-1, 3).T
