"""Near-duplicate document detection using ProbMinHash, LSH banding and exact similarity verification."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    struct,
    unhex,
    when,
)

from brewledger.functions.columns import alias_columns
from brewledger.llm.arrays import (
    mix64,
    lengths_to_offsets,
    random_uint64,
    element_row_indices,
)
from brewledger.llm.graph import (
    TILE_KEYS,
    connected_components,
    in_tiles,
    tile_pair_mask,
    with_root,
    with_resolved_component,
)
from brewledger.llm.probminhash import Shingles
from brewledger.llm.tasks import (
    ColumnBatch,
    select_id_and_text,
    map_groups,
    map_partitions,
    map_texts,
    slice_text_batches,
    text_or_empty,
)
from brewledger.operators.joins import lookup_join
from brewledger.sources.scratch import stored

EPSILON = 1e-9
# Approximate per-block limits on text count and bytes, whichever is hit first. A tile compares two blocks of a bucket.
BLOCK_TEXTS, BLOCK_BYTES = 512, 2 << 20


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH parameters. With the defaults, a pair at the threshold shares a band with probability 0.99994."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    registers_per_band: int = 6


def near_duplicate_classes(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return `doc_id`, `class_id` (the smallest id in its duplicate class), `class_size` and `kept` for each document.

    Two texts match if they are identical, or if they share an LSH band and their exact probability Jaccard similarity
    is at least the threshold. Classes are the connected components of these matches. Case and punctuation are ignored.

    Null texts are treated as empty, and texts without words match only their exact duplicates. Rows with a duplicate
    or null `doc_id` are included. `kept` is true where `doc_id` equals `class_id`, using null-safe equality.
    """
    return _assign_duplicate_classes(docs, settings).select(
        "doc_id", "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep exactly one row with the smallest id from each class of `near_duplicate_classes`, preserving all columns."""
    representatives = (
        _assign_duplicate_classes(docs, settings)
        .filter("kept")
        .groupBy("root")
        .agg(F.min(struct("doc_id", "digest")))
    )
    join_key = struct(col("doc_id").cast("long").alias("doc_id"), _text_digest()).alias(
        "key"
    )
    keyed_docs = docs.select(join_key, struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(representatives.toDF("root", "key"), "key", "left_semi")
        .select("row.*")
    )


def _text_digest() -> Column:
    return unhex(md5(text_or_empty())).alias("digest")


def _assign_duplicate_classes(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Assign each document to a class, first collapsing exact duplicates into one node so they add no comparisons."""
    docs = select_id_and_text(docs).select("*", _text_digest())
    schema = "doc_id long, digest binary, bytes long, buckets array<long>"
    hashed_docs = stored(
        map_texts(
            docs.withColumn("bytes", octet_length("text")),
            partial(_compute_lsh_buckets, settings),
            schema,
        )
    )
    unique_texts = hashed_docs.groupBy("digest", "bytes", "buckets").agg(
        *alias_columns(first_id=F.min("doc_id"), copies=count("*"))
    )
    nodes = stored(unique_texts.withColumn("node", monotonically_increasing_id()))
    nodes_with_root = with_root(
        nodes.drop("buckets"), _find_components(nodes, docs, settings)
    )
    classes = nodes_with_root.groupBy("root").agg(
        F.min("first_id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    classified = lookup_join(
        hashed_docs.select("doc_id", "digest"),
        lookup_join(nodes_with_root, classes, "root"),
        "digest",
    )
    return classified.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def _find_components(
    nodes: DataFrame, docs: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Find the connected components of near-duplicates without materializing all candidate pairs in each bucket.

    Each member is first verified against only the bucket's hub, which connects a cluster of near-duplicates in linear
    time. If a bucket's non-hub members still span multiple components, they are compared tile by tile, skipping pairs
    within the largest component.
    """
    members = _find_shared_buckets(nodes)
    candidate_nodes = stored(
        nodes.join(members, "node", "left_semi").select("digest", "node")
    )
    texts = _hint_shuffle_join(
        stored(
            docs.join(_hint_shuffle_join(candidate_nodes), "digest")
            .select("node", "text")
            .dropDuplicates(["node"])
        )
    )

    non_hub_members = stored(
        lookup_join(members, _select_hubs(members), "bucket").filter("node != hub")
    )
    hub_pairs = (
        non_hub_members.select("node", "hub")
        .distinct()
        .join(texts, "node")
        .join(texts.toDF("hub", "hub_text"), "hub")
    )
    hub_components = connected_components(
        map_partitions(
            hub_pairs, partial(_verify_hub_pairs, settings), "a long, b long"
        )
    )

    unresolved = stored(
        _filter_unresolved(
            with_root(non_hub_members.select("bucket", "node", "bytes"), hub_components)
        )
    )
    is_oversized = col("size") - col("settled") > BLOCK_TEXTS
    if not (oversized := unresolved.filter(is_oversized)).isEmpty():
        unresolved = unresolved.filter(~is_oversized).unionByName(
            _prune_boilerplate_candidates(oversized, texts, settings)
        )
    tiles = in_tiles(unresolved.drop("bytes").join(texts, "node"), BLOCK_TEXTS)
    tile_edges = map_groups(
        tiles,
        ["bucket", *TILE_KEYS],
        partial(_verify_tile, settings),
        "node long, root long",
    )
    return connected_components(hub_components.unionByName(tile_edges))


def _filter_unresolved(members: DataFrame) -> DataFrame:
    row_weight = greatest(lit(1), col("bytes") / BLOCK_BYTES * BLOCK_TEXTS)
    return with_resolved_component(members, "bucket", row_weight, BLOCK_TEXTS)


def _prune_boilerplate_candidates(
    oversized: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Prune candidates that share a bucket only because of boilerplate, without losing any matches.

    A new edge can only come from shingles that occur in multiple components. If those make up fractions x and y of
    two texts' weights, their similarity is at most xy / (x + y - xy). A text whose fraction is below the threshold t
    is therefore dropped from its bucket, and texts with fractions below 2t / (1 + t) need no comparison to each other.
    """
    members = oversized.select("node", "root").distinct().join(texts, "node")
    schema = "node long, root long, shingle long, share double"
    shingles = map_texts(members, partial(_shingle_shares, settings), schema)
    cross_component_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("root") < F.max("root")).alias("spans"))
        .filter("spans")
    )
    common_shingles = lookup_join(
        shingles.drop("root"),
        _hint_shuffle_join(cross_component_shingles),
        "shingle",
        how="left_semi",
    )
    shares = stored(common_shingles.groupBy("node").agg(F.sum("share").alias("share")))
    min_share = settings.threshold - 2 * EPSILON
    candidates = oversized.select("bucket", "node", "bytes", "root").join(
        shares.filter(col("share") >= min_share), "node"
    )
    effective_root = when(col("share") < 2 * min_share / (1 + min_share), -1).otherwise(
        col("root")
    )
    pruned = _filter_unresolved(
        candidates.withColumns({"own_root": col("root"), "root": effective_root})
    )
    return pruned.drop("root", "share").withColumnRenamed("own_root", "root")


def _hint_shuffle_join(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a table that grows with the corpus is never broadcast."""
    return table.hint("merge")


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    memberships = nodes.select("node", "bytes", explode("buckets").alias("bucket"))
    bucket_sizes = stored(
        memberships.groupBy("bucket").agg(count("*").alias("crowd")).filter("crowd > 1")
    )
    return stored(memberships.join(_hint_shuffle_join(bucket_sizes), "bucket"))


def _select_hubs(members: DataFrame) -> DataFrame:
    """Select each bucket's hub: the member with the largest total bucket size across bands, likely the most central."""
    node_totals = members.groupBy("node").agg(
        F.sum("crowd").alias("company"), collect_list("bucket").alias("buckets")
    )
    by_bucket = node_totals.select(
        "node", "company", explode("buckets").alias("bucket")
    ).groupBy("bucket")
    return by_bucket.agg(F.max(struct("company", "node"))["node"].alias("hub"))


def _compute_lsh_buckets(
    settings: MinHashSettings, docs: pa.RecordBatch
) -> ColumnBatch:
    shingles = Shingles.of(docs["text"], settings.shingle_words)
    has_words = np.diff(shingles.offsets) > 0
    num_registers = settings.bands * settings.registers_per_band
    salted_signatures = mix64(
        shingles.signatures(num_registers)[has_words]
        + random_uint64(np.zeros(1, np.uint64), num_registers)
    )
    buckets = (
        salted_signatures.reshape(-1, settings.registers_per_band).sum(1).view(np.int64)
    )
    bucket_lists = pa.LargeListArray.from_arrays(
        lengths_to_offsets(has_words * settings.bands), buckets
    )
    return {
        "doc_id": docs["doc_id"],
        "digest": docs["digest"],
        "bytes": docs["bytes"],
        "buckets": bucket_lists,
    }


def _shingle_shares(settings: MinHashSettings, texts: pa.RecordBatch) -> ColumnBatch:
    shingles = Shingles.of(texts["text"], settings.shingle_words)
    text_indices = element_row_indices(np.diff(shingles.offsets))
    shingle_nodes = texts.select(["node", "root"]).take(text_indices)
    shares = (
        shingles.weights / np.bincount(text_indices, shingles.weights)[text_indices]
    )
    return {
        "node": shingle_nodes["node"],
        "root": shingle_nodes["root"],
        "shingle": shingles.hashes.view(np.int64),
        "share": shares,
    }


def _verify_hub_pairs(
    settings: MinHashSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for pairs in slice_text_batches(batches, columns=("text", "hub_text")):
        texts = pa.concat_arrays([pairs["text"], pairs["hub_text"]]).dictionary_encode()
        shingles = Shingles.of(texts.dictionary, settings.shingle_words)
        similarity = np.fromiter(
            map(shingles.similarity, *texts.indices.to_numpy().reshape(2, -1)), float
        )
        matches = pairs.select(["node", "hub"]).filter(
            similarity >= settings.threshold - EPSILON
        )
        yield {"a": matches["node"], "b": matches["hub"]}


def _verify_tile(settings: MinHashSettings, tile: pa.Table) -> ColumnBatch:
    """Return a minimal set of edges that merges all components connected by a matching pair in this tile."""
    shingles = Shingles.of(tile["text"].combine_chunks(), settings.shingle_words)
    min_similarity = settings.threshold - EPSILON
    candidate_mask = tile_pair_mask(tile) & (
        shingles.similarity_bounds() >= min_similarity
    )
    initial_roots = tile["root"].to_numpy()
    roots = initial_roots.copy()
    for i in np.flatnonzero(candidate_mask.any(1)):
        for j in np.flatnonzero(candidate_mask[i] & (roots != roots[i])):
            if roots[j] != roots[i] and shingles.similarity(i, j) >= min_similarity:
                min_root, max_root = sorted((roots[i], roots[j]))
                roots[roots == max_root] = min_root
    return {
        "node": initial_roots[roots != initial_roots],
        "root": roots[roots != initial_roots],
    }
