import random

import pytest
from pyspark.sql.functions import col

from plumbline.operators import check_duplicate_clusters
from tests.support import brute_force
from tests.support.results import as_multiset


def find_clusters(frame, keys_by_id):
    df = frame(
        "id bigint, a int, b int",
        [(row_id, *keys) for row_id, keys in keys_by_id.items()],
    )
    checked = check_duplicate_clusters(df, "id", [col("a"), col("b")])
    return as_multiset(checked.select("id", "cluster_id", "num"))


def test_matches_brute_force_on_long_chain_hot_key_and_random_keys(frame):
    rng = random.Random(1)
    chain = [(n // 2, (n + 1) // 2) for n in range(100)]
    star = [(-1, None)] * 60
    random_keys = [
        (rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)
    ]
    keys_by_id = dict(
        zip(rng.sample(range(-500, 500), 220), chain + star + random_keys)
    )
    assert find_clusters(frame, keys_by_id) == as_multiset(
        brute_force.clusters(keys_by_id)
    )


def test_rows_are_not_linked_by_nulls_or_across_key_columns(frame):
    keys_by_id = {1: (5, None), 2: (None, 5), 3: (None, None)}
    assert find_clusters(frame, keys_by_id) == as_multiset(
        [(1, 1, 1), (2, 2, 1), (3, 3, 1)]
    )


@pytest.mark.usefixtures("many_partitions")
def test_ordered_chain_uses_min_id_as_cluster_id(frame):
    keys_by_id = {n: (n // 2, (n + 1) // 2) for n in range(60)}
    assert find_clusters(frame, keys_by_id) == as_multiset(
        (n, 0, 60) for n in range(60)
    )
