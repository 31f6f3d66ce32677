"""Exact k-means over quantised embeddings, with distances computed from popcounts of bit planes.

Vectors are packed into bit planes once. In each iteration, every task assigns its own vectors and counts their set bits
per cluster, so only those counts are shuffled and only the centroids are sent to executors. All arithmetic is on
integers, so the result does not depend on partitioning or task retries.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    concat,
    count,
    forall,
    lit,
    sha2,
    try_sum,
    when,
)

from brewledger.functions.columns import alias_columns
from brewledger.llm.bit_planes import BitPlanes, plane_weights, words_per_plane
from brewledger.llm.tasks import ColumnBatch, map_partitions
from brewledger.sources.scratch import stored

Centroids = list[list[int]]

BLOCK_VECTORS = 1024
# Vectors with a larger component are packed into separate blocks, so that the rest need few bit planes.
TYPICAL_MAGNITUDE = 1 << 15
MAX_DISTANCE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class ClusterSettings:
    """K-means settings. A component `x` is quantised to `floor(scale * x)`. `seed` selects the initial centroids."""

    clusters: int = 40
    rounds: int = 5
    dimensions: int = 64
    scale: int = 256
    seed: int = 2

    def __post_init__(self) -> None:
        if min(self.clusters, self.dimensions, self.scale) < 1 or self.rounds < 0:
            raise ValueError(
                "clusters, dimensions and scale must be positive, and rounds must not be negative"
            )


@dataclass(frozen=True)
class ClusteringResult:
    """The final `centroids`, and the `assignments`: each vector's `vec_id`, `cluster` and squared `distance`."""

    centroids: Centroids
    assignments: DataFrame

    def summary(self) -> DataFrame:
        """Return `n_vectors` and `cluster_inertia` per non-empty cluster. Inertia is null if it overflows a long."""
        inertia = when(count("distance") == count("*"), try_sum("distance"))
        return self.assignments.groupBy("cluster").agg(
            *alias_columns(n_vectors=count("*"), cluster_inertia=inertia)
        )


def cluster_embeddings(
    embeddings: DataFrame,
    settings: ClusterSettings = ClusterSettings(),
    start: Centroids | None = None,
) -> ClusteringResult:
    """Cluster the `embedding` of every `vec_id` using Lloyd's algorithm.

    The initial centroids are the vectors with the smallest SHA-256 of `<seed>:<vec_id>`. Each iteration assigns every
    vector to its nearest centroid, breaking ties by lowest cluster id, and updates each centroid to the mean of its
    vectors, rounded down. An empty cluster keeps its centroid. Vectors are assigned once more after the last iteration.

    Pass the centroids of an earlier run as `start` to warm-start from them, preserving cluster ids. With `rounds=0`
    the centroids are not updated, which assigns new vectors to the existing clusters.

    Vectors that are null, have the wrong dimension, or have a null or non-finite component are dropped. Duplicate rows
    each count, including during initialisation, and rows with a null id are sampled last. With fewer vectors than
    clusters there is one centroid per vector, and none for an empty table. A distance that overflows a long is null,
    though the cluster assignment is still exact. Other columns are ignored.
    """
    if start is not None and {len(centroid) for centroid in start} != {
        settings.dimensions
    }:
        raise ValueError(
            f"start must be one or more centroids of {settings.dimensions} components"
        )
    vector = col("embedding")
    is_finite = forall(
        vector, lambda component: F.abs(component.cast("double") * settings.scale) < inf
    )
    vectors = embeddings.select(col("vec_id").cast("long"), vector).filter(
        F.size(vector) == settings.dimensions
    )
    centroids = start or _init_centroids(vectors.filter(is_finite), settings)
    blocks = stored(
        map_partitions(
            vectors,
            partial(_pack_bit_planes, settings),
            "vec_ids array<long>, planes binary",
        )
    )
    for _ in range(settings.rounds):
        centroids, previous = (
            _update_centroids(blocks, centroids, settings.dimensions),
            centroids,
        )
        if centroids == previous:
            break
    assigned = map_partitions(
        blocks,
        partial(_assign_clusters, centroids),
        "vec_id long, cluster int, distance long",
    )
    return ClusteringResult(centroids, stored(assigned))


def _init_centroids(vectors: DataFrame, settings: ClusterSettings) -> Centroids:
    """Sample the initial centroids. Each task sends its top rows to the driver, so coalesce to one task per core."""
    id_hash = sha2(concat(lit(f"{settings.seed}:"), col("vec_id").cast("string")), 256)
    candidates = vectors.coalesce(
        vectors.sparkSession.sparkContext.defaultParallelism
    ).withColumn("lot", id_hash)
    sampled = candidates.orderBy(asc_nulls_last("lot"), "embedding").take(
        settings.clusters
    )
    return [
        list(map(int, np.floor(settings.scale * np.array(row.embedding, np.float64))))
        for row in sampled
    ]


def _update_centroids(
    blocks: DataFrame, centroids: Centroids, dimensions: int
) -> Centroids:
    """Run one iteration. Bit counts per cluster and plane are combined on the driver, where sums cannot overflow."""
    schema = "cluster int, depth int, plane int, n_vectors long, set_bits array<long>"
    totals = array(
        *(F.sum(col("set_bits")[component]) for component in range(dimensions))
    )
    counts = map_partitions(blocks, partial(_count_bits, centroids), schema).groupBy(
        "cluster", "depth", "plane"
    )
    sums = np.zeros((len(centroids), dimensions), object)
    sizes = [0] * len(centroids)
    for cluster, depth, plane, n_vectors, set_bits in counts.agg(
        F.sum("n_vectors"), totals
    ).collect():
        sums[cluster] += plane_weights(depth)[plane] * np.array(set_bits, object)
        sizes[cluster] += n_vectors if plane == 0 else 0
    return [
        (total // size).tolist() if size else old
        for total, size, old in zip(sums, sizes, centroids)
    ]


def _pack_bit_planes(
    settings: ClusterSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for rows in (
        batch.slice(i, BLOCK_VECTORS)
        for batch in batches
        for i in range(0, len(batch), BLOCK_VECTORS)
    ):
        components = (
            rows["embedding"]
            .flatten()
            .cast(pa.float64())
            .to_numpy(zero_copy_only=False)
        )
        vectors = np.floor(settings.scale * components).reshape(
            len(rows), settings.dimensions
        )
        magnitude = np.abs(vectors).max(axis=1)
        for mask in (
            magnitude <= TYPICAL_MAGNITUDE,
            (magnitude > TYPICAL_MAGNITUDE) & (magnitude < inf),
        ):
            if mask.any():
                planes = BitPlanes.pack(vectors[mask])
                yield {
                    "vec_ids": [rows["vec_id"].filter(mask).to_pylist()],
                    "planes": [planes.words.tobytes()],
                }


def _find_nearest_centroids(
    centroids: Centroids, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, BitPlanes, np.ndarray, np.ndarray]]:
    """Yield each block's ids, planes, nearest centroids, and squared distances minus the vectors' squared norms."""
    centroid_planes = [
        BitPlanes.pack(np.array([centroid], object)) for centroid in centroids
    ]
    sq_norms = [centroid.dot(centroid) for centroid in centroid_planes]
    for ids, packed in (
        block for batch in batches for block in zip(batch["vec_ids"], batch["planes"])
    ):
        words = np.frombuffer(packed.as_py(), "<u8")
        planes = BitPlanes(
            words.reshape(len(ids), -1, words_per_plane(len(centroids[0])))
        )
        partial_dists = np.stack(
            [
                sq_norm - 2 * planes.dot(c)
                for c, sq_norm in zip(centroid_planes, sq_norms)
            ]
        )
        yield ids.values, planes, partial_dists.argmin(axis=0), partial_dists.min(
            axis=0
        )


def _count_bits(
    centroids: Centroids, batches: Iterable[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    sizes = defaultdict(int)
    set_bits = defaultdict(int)
    for _, planes, clusters, _ in _find_nearest_centroids(centroids, batches):
        for cluster in np.unique(clusters).tolist():
            members = np.flatnonzero(clusters == cluster)
            sizes[cluster, planes.depth] += len(members)
            set_bits[cluster, planes.depth] += planes.set_bits(members)
    if rows := [
        (*group, plane, sizes[group], bits)
        for group in sizes
        for plane, bits in enumerate(set_bits[group])
    ]:
        yield dict(
            zip(("cluster", "depth", "plane", "n_vectors", "set_bits"), zip(*rows))
        )


def _assign_clusters(
    centroids: Centroids, batches: Iterable[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for ids, planes, clusters, partial_dists in _find_nearest_centroids(
        centroids, batches
    ):
        distances = partial_dists + planes.dot(planes)
        overflows = distances > MAX_DISTANCE
        distances = pa.array(
            np.where(overflows, 0, distances).astype(np.int64), mask=overflows
        )
        yield {"vec_id": ids, "cluster": clusters, "distance": distances}
