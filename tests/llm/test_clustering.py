"""Test bit-plane k-means against a pure-Python integer implementation of Lloyd's algorithm."""

import hashlib
import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from brewledger.llm.bit_planes import BitPlanes, plane_weights
from brewledger.llm.clustering import ClusterSettings, cluster_embeddings
from brewledger.llm.jobs import embedding_clusters
from tests.llm.samples import count_rows, create_df, write_corpus


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(
    rows: list[tuple], clusters: int = 40, rounds: int = 5, dimensions: int = 64
) -> tuple[list, list[tuple]]:
    quantized_rows = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in rows
        if vector is not None
        and len(vector) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    shuffled_rows = sorted(
        quantized_rows, key=lambda row: (row[0] is None, sha256(f"2:{row[0]}"), row[1])
    )
    centroids = [vector for _, vector in shuffled_rows[:clusters]]

    def find_nearest_centroid(vector: list[int]) -> tuple[int, int]:
        return min(
            (sum((x - c) ** 2 for x, c in zip(vector, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    for _ in range(rounds):
        labels = [find_nearest_centroid(vector)[1] for _, vector in quantized_rows]
        for cluster_id in set(labels):
            members = [
                vector
                for (_, vector), label in zip(quantized_rows, labels)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return centroids, [
        (vec_id, *find_nearest_centroid(vector)[::-1])
        for vec_id, vector in quantized_rows
    ]


def generate_random_vectors(count: int, dimensions: int) -> list[tuple]:
    return list(
        enumerate(
            np.random.default_rng(0)
            .normal(0, 0.3, (count, dimensions))
            .astype(np.float32)
            .tolist()
        )
    )


def create_embeddings_df(spark, rows):
    return create_df(spark, rows, "vec_id long, embedding array<float>")


@given(
    st.data(),
    st.sampled_from([1, 64, 65, 130]),
    st.sampled_from([0, 7, 27, 28, 31, 63, 64, 140]),
)
def test_bit_plane_dot_products_and_sums_are_exact_at_any_size(data, dimensions, bits):
    component = st.sampled_from([-(1 << bits), (1 << bits) - 1]) | st.integers(
        -(1 << bits), (1 << bits) - 1
    )
    pattern = st.lists(component, min_size=1, max_size=5)
    vectors = np.array(
        [(data.draw(pattern) * dimensions)[:dimensions] for _ in range(3)], object
    )
    planes = BitPlanes.pack(vectors)
    assert (
        planes.dot(BitPlanes.pack(vectors[:1])).tolist()
        == (vectors @ vectors[0]).tolist()
    )
    assert (4 * planes.dot(planes)).tolist() == (4 * vectors * vectors).sum(
        axis=1
    ).tolist()
    sums = np.array(plane_weights(planes.depth), object) @ planes.set_bits(np.arange(3))
    assert sums[:dimensions].tolist() == vectors.sum(axis=0).tolist()


def test_job_matches_reference_kmeans_on_edge_cases(spark, tmp_path):
    rows = generate_random_vectors(250, 64)
    valid_vector = rows[0][1]
    invalid_vectors = [
        None,
        [],
        valid_vector[:63],
        [*valid_vector, 0.0],
        *([bad, *valid_vector[1:]] for bad in (None, math.nan, -math.inf)),
    ]
    rows += [
        *enumerate(
            [
                *invalid_vectors,
                [0.0] * 64,
                [-0.0] * 64,
                [-1e-9] * 64,
                [4096.0] * 64,
                *[valid_vector] * 30,
            ],
            1000,
        )
    ]
    rows += [rows[1], rows[1], (2, valid_vector), (None, valid_vector)]
    centroids, assignments = reference_kmeans(rows)
    inertia = Counter()
    for _, cluster, distance in assignments:
        inertia[cluster] += distance
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertia[row[1]], inertia.total(), digests[row[1]]) for row in assignments
    ]
    assert count_rows(
        embedding_clusters(spark, write_corpus(tmp_path, embeddings=rows)), "*"
    ) == Counter(expected)


def test_results_are_exact_for_wide_multi_block_vectors_and_huge_components(spark):
    rows = [
        *generate_random_vectors(3500, 70),
        (-1, [2.0**100] * 70),
        (-2, [-(2.0**90)] * 70),
        (-3, [2.0**101] * 70),
    ]
    centroids, assignments = reference_kmeans(rows, clusters=3, rounds=2, dimensions=70)
    result = cluster_embeddings(
        create_embeddings_df(spark, rows),
        ClusterSettings(clusters=3, rounds=2, dimensions=70),
    )
    expected = [
        (vec_id, cluster, distance if distance < 2**63 else None)
        for vec_id, cluster, distance in assignments
    ]
    assert result.centroids == centroids
    assert count_rows(result.assignments, "*") == Counter(expected)
    null_inertia_clusters = {
        row.cluster for row in result.summary().collect() if row.cluster_inertia is None
    }
    assert (
        null_inertia_clusters
        == {cluster for _, cluster, distance in expected if distance is None}
        != set()
    )


def test_initial_centroids_support_warm_start_and_assigning_new_vectors(spark):
    rows = generate_random_vectors(300, 8)
    settings = ClusterSettings(clusters=5, rounds=1, dimensions=8)
    centroids, assignments = reference_kmeans(rows, clusters=5, rounds=2, dimensions=8)
    initial_centroids = cluster_embeddings(
        create_embeddings_df(spark, rows), settings
    ).centroids
    assert (
        cluster_embeddings(
            create_embeddings_df(spark, rows), settings, initial_centroids
        ).centroids
        == centroids
        != initial_centroids
    )

    result = cluster_embeddings(
        create_embeddings_df(spark, [*rows[:3], (7, None)]),
        replace(settings, rounds=0),
        centroids,
    )
    assert result.centroids == centroids and count_rows(
        result.assignments, "*"
    ) == Counter(assignments[:3])
    for invalid_centroids in ([], [[0] * 8, [0] * 7]):
        with pytest.raises(ValueError, match="8 components"):
            cluster_embeddings(
                create_embeddings_df(spark, rows), settings, invalid_centroids
            )


def test_ties_go_to_lowest_cluster_id_and_empty_clusters_keep_centroids(spark):
    result = cluster_embeddings(
        create_embeddings_df(spark, [(n, [0.5, -0.5]) for n in range(3)]),
        ClusterSettings(dimensions=2),
    )
    assert result.centroids == [[128, -128]] * 3
    assert count_rows(result.summary(), "*") == Counter([(0, 3, 0)])


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, [math.nan] * 64)]], ids=["empty", "unusable"]
)
def test_returns_no_clusters_without_valid_vectors(spark, tmp_path, rows):
    assert (
        embedding_clusters(spark, write_corpus(tmp_path, embeddings=rows)).collect()
        == []
    )
