"""Tests for ProbMinHash and near-duplicate clustering against brute-force reference implementations."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from brewledger.llm import near_duplicates
from brewledger.llm.graph import (
    TILE_KEYS,
    connected_components,
    in_tiles,
    tile_pair_mask,
    with_resolved_component,
)
from brewledger.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from brewledger.llm.probminhash import Shingles
from tests.llm.samples import (
    count_rows,
    create_documents_df,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    capture_tile_inputs,
)


def compute_weighted_shingles(text: str) -> dict[tuple, float]:
    words = re.findall(r"[^\W_]+", text.lower())
    shingle_counts = Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )
    return {shingle: 1 + math.log(count) for shingle, count in shingle_counts.items()}


def probability_jaccard(x: dict, y: dict) -> float:
    shared_keys = x.keys() & y.keys()
    return sum(
        1
        / sum(max(x.get(t, 0) / x[s], y.get(t, 0) / y[s]) for t in x.keys() | y.keys())
        for s in shared_keys
    )


def brute_force_clusters(rows: list[tuple]) -> Counter:
    shingles = {text or "": compute_weighted_shingles(text or "") for _, text in rows}
    clusters = {text: {text} for text in shingles}
    for a, b in combinations(shingles, 2):
        if (
            clusters[a] is not clusters[b]
            and probability_jaccard(shingles[a], shingles[b]) >= 0.8 - 1e-9
        ):
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    member_ids = [
        [
            other_id
            for other_id, other_text in rows
            if (other_text or "") in clusters[text or ""]
        ]
        for _, text in rows
    ]
    return Counter(
        (row[0], min(set(ids) - {None}, default=None), len(ids))
        for row, ids in zip(rows, member_ids)
    )


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    base = generate_text(1, 120)
    template = generate_text(2, 70)
    passage = generate_text(3, 60)
    edit_chain = [generate_text(4, 80)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 1))
    exactly_at_threshold = [
        " ".join(f"w{n}" for n in range(length)) for length in (20, 24)
    ]
    texts = [
        *[base] * 30,
        base.upper().replace(",", " —"),
        *(replace_random_words(base, seed, 1) for seed in range(20)),
        *(replace_random_words(template, seed, 1) for seed in range(25)),
        *(f"{passage} {generate_text(100 + seed, 15)}" for seed in range(15)),
        *edit_chain,
        *exactly_at_threshold,
        *(generate_text(200 + seed, 50) for seed in range(10)),
        "Word!",
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *make_edge_case_documents()]


def test_similarity_upper_bound_and_estimate_agree_with_reference():
    base = generate_text(1, 60)
    phrase = generate_text(2, 9) + " "
    texts = [
        base,
        replace_random_words(base, 1, 3),
        base + phrase * 9,
        base + phrase * 2,
        phrase * 30,
        "one two",
        "One, two.",
    ]
    shingles = Shingles.of(pa.array(texts), 5)
    bounds = shingles.similarity_bounds(columns_at_once=16)
    signatures = shingles.signatures(2048)
    for a, b in combinations(range(len(texts)), 2):
        exact = probability_jaccard(
            compute_weighted_shingles(texts[a]), compute_weighted_shingles(texts[b])
        )
        assert shingles.similarity(a, b) == pytest.approx(exact)
        assert bounds[a, b] >= exact - 1e-9
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(exact, abs=0.04)


def test_signature_is_independent_of_batch():
    texts = [generate_text(1, 300), "", "short", generate_text(2, 5000)]
    unbatched_signatures = [
        Shingles.of(pa.array([text]), 5).signatures(64)[0] for text in texts
    ]
    assert np.array_equal(
        Shingles.of(pa.array(texts), 5).signatures(64), unbatched_signatures
    )


def test_clusters_match_brute_force(spark, corpus, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 6)
    clusters_df = near_duplicate_classes(create_documents_df(spark, corpus))
    assert count_rows(
        clusters_df, "doc_id", "class_id", "class_size"
    ) == brute_force_clusters(corpus)


def test_outlier_does_not_trigger_all_pairs_comparison_in_large_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 20)
    base = generate_text(1, 200)
    outlier = replace_random_words(base, 999, 7)
    assert (
        0.65
        < probability_jaccard(
            compute_weighted_shingles(base), compute_weighted_shingles(outlier)
        )
        < 0.8
    )
    rows = [
        *((doc_id, f"{base} copy{doc_id}") for doc_id in range(600)),
        (600, outlier),
    ]
    tile_inputs = capture_tile_inputs(monkeypatch, near_duplicates)
    assert count_rows(
        near_duplicate_classes(create_documents_df(spark, rows)), "class_id"
    ) == {(0,): 600, (600,): 1}
    # Within a bucket, each near-duplicate is assigned to one tile. The outlier is assigned to its own tile
    # and replicated to the tiles of up to 30 blocks of near-duplicates.
    assert 500 < max(count_rows(tile_inputs[0], "bucket").values()) <= 600 + 31


def test_texts_sharing_only_boilerplate_are_not_compared(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 20)
    boilerplate = generate_text(1, 150)
    rows = [
        (n, " ".join([boilerplate, *(f"own{n}x{word}" for word in range(25 + n % 20))]))
        for n in range(1000)
    ]
    rows += [(1000 + n, f"{text} again") for n, text in rows[:100]]
    tile_inputs = capture_tile_inputs(monkeypatch, near_duplicates)
    clusters_df = near_duplicate_classes(create_documents_df(spark, rows))
    assert count_rows(clusters_df, "doc_id", "class_id") == Counter(
        (n, n % 1000) for n, _ in rows
    )
    # With pairwise comparison, each of the 32 buckets would hold a quarter of the texts, each replicated to 13 tiles.
    assert tile_inputs[0].count() < len(rows)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 20)
    rows = [
        (3, text),
        (2, replace_random_words(text, 1, 1)),
        (2, replace_random_words(text, 1, 1)),
        (5, None),
        (6, ""),
        *[(None, other_text)] * 2,
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert count_rows(deduplicated_df, "doc_id", "text") == Counter(
        [rows[1], rows[3], rows[-1]]
    )


def test_empty_input_has_no_clusters(spark):
    assert near_duplicate_classes(create_documents_df(spark, [])).collect() == []


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 200)),
        (500, 500),
    ]
    expected = [
        *((node, 0) for node in range(1, 60)),
        *((node, 100) for node in [*range(101, 200), 999]),
    ]
    assert count_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")), "*"
    ) == Counter(expected)


def count_pairs_with_small_tiles(members_df: DataFrame) -> Counter:
    pairs = Counter()
    for _, tile_pdf in (
        in_tiles(members_df, 20).toArrow().to_pandas().groupby(list(TILE_KEYS))
    ):
        assert len(tile_pdf) <= 70
        pair_indices = np.argwhere(tile_pair_mask(pa.Table.from_pandas(tile_pdf)))
        pairs.update(
            tuple(sorted(pair))
            for pair in tile_pdf.node.to_numpy()[pair_indices].tolist()
        )
    return pairs


def test_tiles_skip_only_pairs_within_largest_component(spark):
    members_df = spark.range(200).selectExpr(
        "0 AS bucket", "id AS node", "IF(id < 150, 0, id - id % 5) AS root"
    )
    pairs = count_pairs_with_small_tiles(
        with_resolved_component(members_df, "bucket", lit(1), 20)
    )
    assert pairs == Counter(
        pair for pair in combinations(range(200), 2) if max(pair) >= 150
    )


def test_tiles_are_small_and_cover_each_pair_once(spark):
    pairs = count_pairs_with_small_tiles(
        spark.range(200).select(col("id").alias("node"), lit(200).alias("size"))
    )
    assert pairs == Counter(combinations(range(200), 2))
