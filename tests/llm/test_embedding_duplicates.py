"""Test near-duplicate detection with a random projection forest against a brute-force all-pairs comparison."""

from collections import Counter

import numpy as np

from brewledger.llm import embedding_duplicates
from brewledger.llm.embedding_duplicates import (
    ForestSettings,
    find_embedding_duplicates,
)
from tests.llm.samples import count_rows, create_df, capture_tile_inputs

SCHEMA = "vec_id long, embedding array<double>, label int"


def assert_matches_brute_force(spark, vectors: np.ndarray, labels: np.ndarray) -> None:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = np.arange(len(vectors))
    for _ in range(20):
        component_ids = np.where(adjacency, component_ids, len(vectors)).min(1)
    expected = [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]

    embeddings_df = create_df(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    assert count_rows(
        find_embedding_duplicates(embeddings_df, ForestSettings(leaf_size=64)), "*"
    ) == Counter(expected)


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(400, 24))
    dense_cluster = base_vectors[0] + 0.12 * rng.normal(size=(250, 24))
    near_duplicates = base_vectors[:80] + 0.17 * rng.normal(size=(80, 24))
    angles = np.arange(12) * 0.17
    arc = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 22)))
    vectors = np.vstack(
        [
            base_vectors,
            dense_cluster,
            near_duplicates,
            arc,
            [base_vectors[5]] * 20,
            3 * base_vectors[6:9],
            base_vectors[10:14],
        ]
    )
    labels = (np.arange(len(vectors)) >= len(vectors) - 4).astype(int)
    assert_matches_brute_force(spark, vectors, labels)


def test_dense_cluster_is_counted_exactly_without_self_join(spark, monkeypatch):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(300, 24))
    centre = base_vectors[0] / np.linalg.norm(base_vectors[0])
    dense_cluster = centre + 0.002 * rng.normal(size=(3000, 24))
    boundary_vectors = centre + 0.04 * rng.normal(size=(20, 24))
    vectors = np.vstack(
        [base_vectors, dense_cluster, boundary_vectors, dense_cluster[:50]]
    )
    tile_dfs = capture_tile_inputs(monkeypatch, embedding_duplicates)
    assert_matches_brute_force(spark, vectors, np.zeros(len(vectors), int))
    # A self-join of the dense cluster would replicate each member to 47 tiles per tree.
    assert tile_dfs[0].count() < 6 * ForestSettings().trees * len(vectors)


def test_partitions_correlated_vectors_and_finds_near_duplicates(spark, monkeypatch):
    def normalize(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)

    rng = np.random.default_rng(2)
    # Pairwise cosine similarity is about 0.9, versus 0.981 between a vector and its near-duplicate.
    correlated = normalize(
        3 * normalize(rng.normal(size=64)) + normalize(rng.normal(size=(15_500, 64)))
    )
    noise = rng.normal(size=(500, 64))
    orthogonal = normalize(
        noise - (noise * correlated[:500]).sum(axis=1, keepdims=True) * correlated[:500]
    )
    vectors = np.vstack(
        [correlated, 0.981 * correlated[:500] + np.sqrt(1 - 0.981**2) * orthogonal]
    )
    tile_dfs = capture_tile_inputs(monkeypatch, embedding_duplicates)
    result_df = find_embedding_duplicates(
        create_df(spark, [(*row, 0) for row in enumerate(vectors.tolist())], SCHEMA)
    )
    expected_links = sum(
        (block @ vectors.T >= 0.98).sum() for block in np.split(vectors, 16)
    ) - len(vectors)
    actual_links = result_df.groupBy().sum("n_links").first()[0]
    num_comparisons = sum(n * n for n in count_rows(tile_dfs[0], "cell").values())
    assert 0.95 * expected_links <= actual_links <= expected_links
    assert num_comparisons < 0.4 * len(vectors) ** 2


def test_invalid_vectors_have_no_links_and_all_rows_are_counted(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [-inf, 1.0],
    ] * 2
    singletons = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    singletons += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (23, [-1.0, -2.0], 1),
    ]
    duplicates = [
        (31, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (30, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    expected = [(row[0], 0, row[0], True) for row in singletons] + [
        (row[0], 3, 30, row[0] == 30) for row in duplicates
    ]
    assert count_rows(
        find_embedding_duplicates(create_df(spark, singletons + duplicates, SCHEMA)),
        "*",
    ) == Counter(expected)


def test_empty_input_returns_no_components(spark):
    assert find_embedding_duplicates(create_df(spark, [], SCHEMA)).collect() == []
