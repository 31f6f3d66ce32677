"""Connected components, and tiling that splits all-pairs comparison of a large bucket into tasks of bounded size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from brewledger.operators.joins import lookup_join
from brewledger.sources.scratch import stored

TILE_KEYS = ("tile_row", "tile_column")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` of the edges `(a, b)` to its `root`, the smallest node in its component. Roots get no row.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until every component is a star, which
    takes only a few iterations even for long chains. A node's neighbours are aggregated or joined, never collected.
    """
    oriented_df = stored(_orient_edges(edges_df))
    while not _is_star_forest(oriented_df):
        oriented_df = stored(_small_star(_large_star(oriented_df)))
    return oriented_df


def with_root(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add the component `root` of each row's `node`, defaulting to the node itself if it reaches no smaller node."""
    return df.join(components_df, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def with_resolved_component(
    members_df: DataFrame, bucket_col: str, weight: Column, block_size: int
) -> DataFrame:
    """Prepare bucket members for `in_tiles` when members that share a `root` need no further comparison.

    Adds the bucket's `size`, the sum of `weight` over its members. If the largest component exceeds `block_size`, its
    total weight is stored in `settled` and its members are flagged `is_settled`. Single-component buckets are dropped.
    """
    component_weights_df = members_df.groupBy(bucket_col, "root").agg(
        F.sum(weight).alias("load")
    )
    largest_component = F.max(when(col("load") > block_size, struct("load", "root")))
    bucket_stats_df = (
        component_weights_df.groupBy(bucket_col)
        .agg(count("*"), F.sum("load"), largest_component)
        .toDF(bucket_col, "roots", "size", "largest")
    )
    joined_df = lookup_join(
        members_df,
        bucket_stats_df.filter("roots > 1").drop("roots"),
        bucket_col,
        how="inner",
    )
    resolved_cols = {
        "settled": zeroifnull("largest.load"),
        "is_settled": col("root").eqNullSafe(col("largest.root")),
    }
    return joined_df.withColumns(resolved_cols).drop("largest")


def in_tiles(members_df: DataFrame, block_size: int) -> DataFrame:
    """Hash each bucket's `size` members into blocks, and replicate each `node` once per block it is compared with.

    After grouping by the bucket and `TILE_KEYS`, every pair of members is in exactly one group's `tile_pair_mask`, and
    a group has at most about twice `block_size` rows, regardless of bucket size.

    Members flagged by `with_resolved_component` get separate blocks, which are paired only with unflagged blocks. The
    cost of a huge component that shares its bucket with a few other nodes is therefore linear rather than quadratic.
    """
    defaults = {"settled": lit(0), "is_settled": lit(False)}
    members_df = members_df.withColumns(
        {
            name: value
            for name, value in defaults.items()
            if name not in members_df.columns
        }
    )
    unresolved_blocks, resolved_blocks = (
        ceil(weight / block_size)
        for weight in (col("size") - col("settled"), col("settled"))
    )
    node_hash = xxhash64("node")
    block = when(
        col("is_settled"), unresolved_blocks + pmod(node_hash, resolved_blocks)
    ).otherwise(pmod(node_hash, unresolved_blocks))
    num_replicas = when(col("is_settled"), unresolved_blocks).otherwise(
        unresolved_blocks + resolved_blocks
    )
    return (
        members_df.withColumn("block", block)
        .withColumn("_partner", explode(sequence(lit(0), num_replicas - 1)))
        .withColumns(
            {
                "tile_row": least("block", "_partner"),
                "tile_column": greatest("block", "_partner"),
            }
        )
        .drop("_partner", "size", *defaults)
    )


def tile_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return a square boolean mask over the tile's rows that selects each pair to compare exactly once."""
    is_diagonal = tile["tile_row"][0] == tile["tile_column"][0]
    sort_keys = tile["node" if is_diagonal else "block"].to_numpy()
    return sort_keys[:, None] < sort_keys


def local_component_roots(nodes: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given a symmetric `adjacency` matrix."""
    roots, unvisited = nodes.copy(), adjacency.any(1)
    while unvisited.any():
        component = frontier = np.arange(len(nodes)) == unvisited.argmax()
        while frontier.any():
            frontier = adjacency[frontier].any(0) & ~component
            component = component | frontier
        roots[component] = nodes[component].min()
        unvisited &= ~component
    return roots


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    src, dst = (col(name) for name in edges_df.columns)
    return (
        edges_df.filter(src != dst)
        .select(greatest(src, dst).alias("node"), least(src, dst).alias("root"))
        .distinct()
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = (
        edges_df.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    )
    return lookup_join(edges_df, min_neighbour_df, "root").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = lookup_join(
        edges_df,
        edges_df.groupBy("node").agg(F.min("root").alias("lowest")),
        "node",
        how="inner",
    )
    relinked_node = when(col("root") == col("lowest"), col("node")).otherwise(
        col("root")
    )
    return _orient_edges(joined_df.select(relinked_node.alias("moved"), "lowest"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("is_leaf", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("degree")
    )
    return degrees_df.filter("is_leaf = 1 AND degree > 1").count() == 0
