from math import inf, nan

import numpy as np
import pytest

from plumbline.llm import embeddings
from plumbline.llm.embeddings import SignHasher, find_similar_vectors
from tests.llm.corpus import components
from tests.support.results import as_multiset

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.usefixtures("many_partitions")
def test_neighbor_counts_and_components_match_brute_force_with_tiled_buckets(
    cluttered, monkeypatch
):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 25)
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(30, 16))
    angles = np.arange(15)[:, None] * 0.25
    dense_cluster = centroids[0] + rng.normal(0, 0.03, (90, 16))
    loose_clusters = np.repeat(centroids, 5, axis=0) + rng.normal(0, 0.22, (150, 16))
    chain = np.cos(angles) * np.eye(16)[0] + np.sin(angles) * np.eye(16)[1]
    vectors = rng.permutation(
        np.vstack(
            [dense_cluster, dense_cluster[:9], dense_cluster[:3], loose_clusters, chain]
        )
    )

    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    ) & ~np.eye(len(vectors), dtype=bool)
    component_ids = components(range(len(vectors)), np.argwhere(adjacency).tolist())
    expected = [
        (n, degree, component_ids[n], n == component_ids[n])
        for n, degree in enumerate(adjacency.sum(axis=1))
    ]
    result_df = find_similar_vectors(
        cluttered(SCHEMA, enumerate(vectors.tolist())), miss_rate=1e-6
    )
    assert as_multiset(result_df) == as_multiset(expected)


def test_near_duplicates_colliding_in_multiple_lsh_tables_are_shuffled_once(
    cluttered, monkeypatch
):
    tile_counts = []
    original_compare = embeddings._compare

    def spy_compare(tiles_df, *args):
        tile_counts.append(tiles_df.count())
        return original_compare(tiles_df, *args)

    monkeypatch.setattr(embeddings, "_compare", spy_compare)
    result_df = find_similar_vectors(
        cluttered(SCHEMA, enumerate([[1.0, 2.0], [1.0, 2.01]]))
    )
    assert (as_multiset(result_df), tile_counts) == (
        as_multiset([(0, 1, 0, True), (1, 1, 0, False)]),
        [1],
    )


@pytest.mark.parametrize("n_vectors", [100, 10**6])
def test_recall_at_threshold_holds_across_dataset_sizes(n_vectors):
    vectors, noise = np.random.default_rng(1).normal(size=(2, 2_000, 64))
    vectors = normalize_vectors(vectors)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    neighbors = 0.95 * vectors + (1 - 0.95**2) ** 0.5 * orthogonal
    hasher = SignHasher.sized_for(n_vectors, 0.95, 1e-3)
    assert (hasher.buckets(vectors) == hasher.buckets(neighbors)).any(
        axis=1
    ).mean() > 0.995


def test_handles_edge_case_vectors(cluttered):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [1.0, -inf]] * 2
    similar = [[1e300, 1e300], [1e-300, 1e-300], [2.0, 2.1]]
    rows = [*enumerate([*similar, [1.0, 1.0, 0.0], [-1.0, -1.0], *invalid])]
    result_df = find_similar_vectors(
        cluttered(SCHEMA, [*rows, rows[2], (None, [1.0, 1.0])])
    )
    cluster = [(n, 3, 0, n == 0) for n in (0, 1, 2, 2)]
    assert as_multiset(result_df) == as_multiset(
        cluster + [(n, 0, n, True) for n in range(3, len(rows))]
    )


def test_handles_empty_table(cluttered):
    assert find_similar_vectors(cluttered(SCHEMA)).isEmpty()
