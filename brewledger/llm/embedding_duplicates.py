"""Find groups of near-duplicate vectors using a forest of random-projection spill trees."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from brewledger.llm.arrays import (
    MIX_MULTIPLIERS,
    mix64,
    element_positions,
    random_uint64,
    element_row_indices,
)
from brewledger.llm.graph import (
    TILE_KEYS,
    connected_components,
    in_tiles,
    local_component_roots,
    tile_pair_mask,
    with_root,
    with_resolved_component,
)
from brewledger.llm.tasks import ColumnBatch, map_groups, map_partitions
from brewledger.operators.joins import lookup_join
from brewledger.sources.scratch import stored

BATCH_COMPONENTS = 1 << 15
UNIFORM_BYTE_STDDEV = np.arange(256).std()
EPSILON = 1e-9
PASS_RECALL = 0.45


@dataclass(frozen=True)
class ForestSettings:
    """Settings for the random-projection forest.

    A unit vector whose projection (standard deviation 1) is within `spill` of a split is sent to both children.

    With the defaults, a split separates a pair at the threshold with probability 0.03 and replicates 4% of the vectors.
    At depth 20, enough for half a billion vectors per label, recall for such pairs is still 99.7%. This assumes
    well-spread vectors. Vectors that share a direction are separated more often, and get additional subtrees.
    """

    threshold: float = 0.98
    trees: int = 8
    spill: float = 0.05
    leaf_size: int = 512
    seed: int = 0

    @property
    def link_distance(self) -> float:
        """Euclidean distance between two unit vectors whose cosine similarity equals the threshold."""
        return (2 - 2 * self.threshold) ** 0.5


def find_embedding_duplicates(
    vectors: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` (smallest id in the connected component) and `kept` for each vector.

    Two rows are linked if they have the same `label`, share a leaf in some tree, and the double-precision cosine
    similarity of their `embedding` reaches the threshold. Links are counted within tasks and never materialised as an
    edge list. The dense core of a cluster that no tree can split is verified only against its centre, which guarantees
    that all pairs within it are linked.

    A row has no links if its label is null, or its vector is null, empty, zero, or has a null or non-finite component.
    Vectors of different dimensions are never linked. Every row counts, even with a duplicate or null `vec_id`;
    `kept` is true where `vec_id` equals `component_id` under null-safe equality.
    """
    rows = vectors.select(col("vec_id").cast("long"), "label", "embedding")
    max_abs = greatest(F.abs(array_max("embedding")), F.abs(array_min("embedding")))
    has_no_nulls = F.size(array_compact("embedding")) == F.size("embedding")
    is_valid = coalesce(
        isnotnull("label") & has_no_nulls & (max_abs > 0) & (max_abs < float("inf")),
        lit(False),
    )

    digest = struct(
        "label",
        *(xxhash64(lit(half), "embedding").alias(half) for half in ("high", "low")),
    )
    valid_rows = rows.filter(is_valid).withColumn("digest", digest)
    deduplicated = valid_rows.groupBy("digest", "label", "embedding").agg(
        F.min("vec_id"), count("*")
    )
    deduplicated = deduplicated.toDF(
        "digest", "label", "embedding", "first_id", "copies"
    )
    nodes = stored(deduplicated.withColumn("node", monotonically_increasing_id()))
    leaves = _build_forest(nodes, settings)
    cores = stored(
        _find_dense_cores(
            nodes, leaves.filter(col("size") > settings.leaf_size), settings
        )
    )
    matches = stored(
        _compare_in_leaves(nodes, leaves, cores.drop("links"), settings)
    ).unionByName(cores)

    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    node_counts = nodes.drop("label", "embedding").join(link_counts, "node", "left")
    node_roots = with_root(
        node_counts, connected_components(matches.select("node", "root"))
    )
    components = lookup_join(
        node_roots,
        node_roots.groupBy("root").agg(F.min("first_id").alias("component_id")),
        "root",
    )
    n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
    valid_results = lookup_join(valid_rows, components, "digest", how="inner").select(
        "vec_id", n_links, "component_id"
    )
    invalid_results = rows.filter(~is_valid).select(
        "vec_id", lit(0).cast("long"), "vec_id"
    )
    return valid_results.union(invalid_results).withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )


def _build_forest(nodes: DataFrame, settings: ForestSettings) -> DataFrame:
    """Return one row per `node` and leaf (`cell`), with the leaf's `size`.

    A split's direction depends only on the cell id, so each pass descends every oversized cell by as many levels as its
    size requires. The first pass splits at the origin. Later passes split at the cell's mean, which also separates
    vectors that share a direction. Vectors within about `link_distance` of that mean form a dense cluster in which most
    pairs are linked; it becomes a leaf regardless of size, and is compared in tiles.
    """
    roots = (
        xxhash64("label", F.size("embedding"), lit(settings.seed), lit(t))
        for t in range(settings.trees)
    )
    assignments = nodes.select(
        "node", explode(array(*roots)).alias("cell"), lit(False).alias("is_dense")
    )
    needs_split = (col("size") > settings.leaf_size) & ~col("is_dense")
    vectors = nodes.select("node", "embedding")
    leaves = []
    while True:
        with_sizes = stored(
            lookup_join(
                assignments,
                assignments.groupBy("cell").agg(count("*").alias("size")),
                "cell",
            )
        )
        leaves.append(with_sizes.filter(~needs_split).select("node", "cell", "size"))
        if (oversized := with_sizes.filter(needs_split)).isEmpty():
            return reduce(DataFrame.unionByName, leaves)
        cells = oversized.groupBy("node").agg(
            collect_list(struct("cell", "size")).alias("cells")
        )
        members = cells.join(vectors, "node").select(
            "node", "embedding", inline("cells").alias("crowd", "size")
        )
        if len(leaves) > 1:
            members = lookup_join(members, _compute_dense_centers(members), "crowd")
        assignments = stored(
            _map_vectors(
                members,
                partial(_descend_trees, settings),
                "node long, cell long, is_dense boolean",
            )
        )


def _compute_dense_centers(members: DataFrame) -> DataFrame:
    """Sum the unit vectors of each oversized cell (`crowd`) into its `centre`."""
    partial_sums = _map_vectors(
        members, _sum_unit_vectors, "crowd long, axis long, total double"
    )
    axis_totals = partial_sums.groupBy("crowd", "axis").agg(
        F.sum("total").alias("total")
    )
    center = sort_array(collect_list(struct("axis", "total")))["total"].alias("centre")
    return stored(axis_totals.groupBy("crowd").agg(center))


def _find_dense_cores(
    nodes: DataFrame, oversized_leaves: DataFrame, settings: ForestSettings
) -> DataFrame:
    """Return each `node` in a dense core, with its `links` count within the core and the smallest node as `root`.

    Nodes are grouped by their largest leaf (`crowd`). A group's core is the nodes within half the threshold angle of
    its mean direction. By the triangle inequality, any two members of a core are linked.
    """
    largest_leaves = oversized_leaves.groupBy("node").agg(
        F.max(struct("size", "cell"))["cell"].alias("crowd")
    )
    members = stored(
        nodes.select("node", "embedding", "copies").join(stored(largest_leaves), "node")
    )
    with_centers = lookup_join(members, _compute_dense_centers(members), "crowd")
    core_nodes = stored(
        _map_vectors(
            with_centers,
            partial(_filter_near_center, settings),
            "node long, crowd long, copies long",
        )
    )
    totals = core_nodes.groupBy("crowd").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    return lookup_join(core_nodes, totals, "crowd").select(
        "node", (col("rows") - col("copies")).alias("links"), "root"
    )


def _compare_in_leaves(
    nodes: DataFrame, leaves: DataFrame, cores: DataFrame, settings: ForestSettings
) -> DataFrame:
    """Return the per-tile `links` count and local component `root` of each node with links outside its own core."""
    oversized = with_root(
        leaves.filter(col("size") > settings.leaf_size).drop("size"), cores
    )
    oversized = with_resolved_component(
        oversized, "cell", lit(1), settings.leaf_size
    ).drop("root")
    small_leaves = leaves.filter(col("size").between(2, settings.leaf_size))
    assignments = oversized.unionByName(
        small_leaves.withColumns({"settled": lit(0), "is_settled": lit(False)})
    )
    node_leaves = assignments.groupBy("node").agg(
        collect_list(struct("cell", "size", "settled", "is_settled")).alias("homes")
    )
    members = nodes.join(with_root(node_leaves, cores), "node").select(
        "node",
        "root",
        "label",
        "embedding",
        "copies",
        F.size("embedding").alias("dimension"),
        col("homes.cell").alias("leaves"),
        inline("homes"),
    )
    keys = ["label", "dimension", "cell", *TILE_KEYS]
    schema = "node long, links long, root long"
    return map_groups(
        in_tiles(members, settings.leaf_size),
        keys,
        partial(_compare_tile, settings),
        schema,
    )


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two so that its squares neither overflow nor underflow."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])


def _to_unit_vectors(embeddings: pa.Array) -> np.ndarray:
    matrix = _to_scaled_matrix(embeddings)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _map_vectors(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], ColumnBatch], schema: str
) -> DataFrame:
    """Apply `kernel` to small batches of rows with the same `embedding` dimension."""
    return map_partitions(
        df, lambda batches: map(kernel, _batch_by_dimension(batches)), schema
    )


def _batch_by_dimension(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = batch["embedding"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            group, batch_size = batch.filter(dimensions == dimension), max(
                1, BATCH_COMPONENTS // dimension
            )
            yield from (
                group.slice(start, batch_size)
                for start in range(0, group.num_rows, batch_size)
            )


def _sum_unit_vectors(batch: pa.RecordBatch) -> ColumnBatch:
    unit_vectors = _to_unit_vectors(batch["embedding"])
    cell_ids, row_cell_idx = np.unique(batch["crowd"].to_numpy(), return_inverse=True)
    sums = np.zeros((len(cell_ids), unit_vectors.shape[1]))
    np.add.at(sums, row_cell_idx, unit_vectors)
    cell_idx, axis = np.indices(sums.shape).reshape(2, -1)
    return {"crowd": cell_ids[cell_idx], "axis": axis, "total": sums.ravel()}


def _filter_near_center(settings: ForestSettings, batch: pa.RecordBatch) -> ColumnBatch:
    half_angle_cosine = np.sqrt((1 + settings.threshold) / 2) + EPSILON
    centers = _to_scaled_matrix(batch["centre"])
    dot_products = np.einsum("ij,ij->i", _to_unit_vectors(batch["embedding"]), centers)
    core_rows = batch.filter(
        dot_products > half_angle_cosine * np.linalg.norm(centers, axis=1)
    )
    return dict(zip(core_rows.column_names, core_rows.columns))


def _descend_trees(settings: ForestSettings, batch: pa.RecordBatch) -> ColumnBatch:
    cell = batch["crowd"].to_numpy().view(np.uint64)
    size = batch["size"].to_numpy()
    vectors = _to_unit_vectors(batch["embedding"])
    levels = np.ceil(np.log2(size / settings.leaf_size)) + 1
    n_subtrees = np.ones(len(cell), np.int64)
    dense_rows = np.empty(0, np.int64)
    if "centre" in batch.column_names:
        means = (
            batch["centre"].flatten().to_numpy().reshape(vectors.shape) / size[:, None]
        )
        vectors -= means
        distance = np.linalg.norm(vectors, axis=1)
        spread = np.sqrt(np.abs(1 - np.square(means).sum(axis=1)))
        dense_rows = np.flatnonzero(distance <= settings.link_distance + settings.spill)
        should_descend = distance > max(
            settings.link_distance - settings.spill, settings.spill
        )
        n_subtrees = _required_subtrees(settings, spread, levels) * should_descend
    dense_cell = mix64(cell[dense_rows])
    row = element_row_indices(n_subtrees)
    cell = (
        cell[row] + element_positions(n_subtrees).astype(np.uint64) * MIX_MULTIPLIERS[0]
    )
    levels = levels[row]
    while len(active := np.flatnonzero(levels > 0)):
        directions = (
            random_uint64(cell[active], -(-vectors.shape[1] // 8)).view(np.int8)[
                :, : vectors.shape[1]
            ]
            + 0.5
        )
        projection = (
            np.einsum("ij,ij->i", directions, vectors[row[active]])
            / UNIFORM_BYTE_STDDEV
        )
        left = active[projection <= settings.spill]
        right = active[projection > -settings.spill]
        finished = np.flatnonzero(levels <= 0)
        cell = np.concatenate(
            [cell[finished], mix64(cell[left] + 1), mix64(cell[right] + 2)]
        )
        source_idx = np.concatenate([finished, left, right])
        row = row[source_idx]
        levels = levels[source_idx] - 1
    is_dense = np.repeat([False, True], [len(row), len(dense_rows)])
    cell = np.concatenate([cell, dense_cell]).view(np.int64)
    return {
        "node": batch["node"].take(np.concatenate([row, dense_rows])),
        "cell": cell,
        "is_dense": is_dense,
    }


def _required_subtrees(
    settings: ForestSettings, spread: np.ndarray, levels: np.ndarray
) -> np.ndarray:
    """Return the number of independent subtrees a cell needs to reach `PASS_RECALL` for pairs at the threshold.

    The closer a cell's vectors are to their mean, the more likely a split is to separate such a pair. This happens when
    the pair's midpoint is closer to the split than half their distance minus the spill. Both the midpoint and the
    distance are modelled as normally distributed along the split direction.
    """
    half_gap = NormalDist(0, max(settings.link_distance / 2, EPSILON))
    spill = settings.spill
    expected_excess = 2 * (
        half_gap.variance * half_gap.pdf(spill) - spill * half_gap.cdf(-spill)
    )
    midpoint_stddev = np.sqrt(
        np.maximum(spread, 2 * half_gap.stdev + spill) ** 2 - half_gap.variance
    )
    subtree_recall = np.minimum(
        (1 - np.sqrt(2 / np.pi) * expected_excess / midpoint_stddev) ** levels,
        PASS_RECALL,
    )
    return np.ceil(np.log1p(-PASS_RECALL) / np.log1p(-subtree_recall) - EPSILON).astype(
        np.int64
    )


def _compare_tile(settings: ForestSettings, tile: pa.Table) -> ColumnBatch:
    """Verify the tile's candidate pairs. A pair that shares several leaves counts only in the one with the lowest id."""
    matrix = _to_scaled_matrix(tile["embedding"].combine_chunks())
    norms = np.linalg.norm(matrix, axis=1)
    core_ids = tile["root"].to_numpy()
    is_similar = matrix @ matrix.T / np.outer(norms, norms) >= settings.threshold
    adjacency = tile_pair_mask(tile) & (core_ids[:, None] != core_ids) & is_similar
    adjacency |= adjacency.T
    linked_rows = np.flatnonzero(adjacency.any(1))
    current_leaf = tile["cell"][0].as_py()
    tile = tile.take(linked_rows)
    adjacency = adjacency[np.ix_(linked_rows, linked_rows)]

    leaves = tile["leaves"].combine_chunks()
    leaf_ids = leaves.flatten().to_numpy()
    row_idx = leaves.value_parent_indices().to_numpy()
    lower_leaves, col_idx = np.unique(
        leaf_ids[leaf_ids < current_leaf], return_inverse=True
    )
    membership = np.zeros((len(linked_rows), len(lower_leaves)), np.float32)
    membership[row_idx[leaf_ids < current_leaf], col_idx] = 1
    adjacency &= membership @ membership.T == 0

    nodes = tile["node"].to_numpy()
    links = adjacency @ tile["copies"].to_numpy()
    return {
        "node": nodes[links > 0],
        "links": links[links > 0],
        "root": local_component_roots(nodes, adjacency)[links > 0],
    }
