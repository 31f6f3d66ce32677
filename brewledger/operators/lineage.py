"""Product lineage: resolve every relaunched SKU to its original version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from brewledger.functions.columns import alias_columns
from brewledger.operators.joins import lookup_join
from brewledger.sources.scratch import stored

JUMPS_PER_PASS = 3


def sku_lineage(products: DataFrame) -> DataFrame:
    """Return one row per SKU reachable via `replaced_by_sku` from a root, a SKU with no predecessor.

    The root is the `canonical_sku` (the smallest if there are several) and has `version_number` 1. Chains may be of
    any depth and may end in a cycle; a cycle that is unreachable from any root produces no rows.

    The result is materialized so Spark can use its actual size to decide whether to broadcast it in fact table joins.
    """
    roots = _resolve_roots(products)
    is_relaunch = col("steps") > 0
    relaunched_roots = roots.filter("steps = 1").select(
        *alias_columns(product_sku="root", has_successor=lit(True))
    )
    joined = products.join(roots, "product_sku").join(
        relaunched_roots, "product_sku", "left"
    )
    lineage = joined.select(
        "product_sku",
        *alias_columns(
            canonical_sku="root",
            version_number=(col("steps") + 1).cast("int"),
            is_relaunch_version=is_relaunch,
            was_relaunched=is_relaunch | isnotnull("has_successor"),
        ),
        "product_type",
        "flavor",
        "launch_date",
        "discontinue_date",
        "list_price_eur",
    )
    return stored(lineage)


def is_capsule() -> Column:
    """Return whether a product is a coffee capsule rather than merchandise."""
    return col("product_type") == "capsule"


def _resolve_roots(products: DataFrame) -> DataFrame:
    """Find the smallest `root` that reaches each SKU, and its distance in `steps`, using pointer jumping.

    Each SKU stores its minimum `origin` (root, steps) less than one stride upstream, and a pointer to the SKU one
    stride `ahead`. Each pass propagates that origin one, two and three strides downstream, then quadruples the stride.
    State per SKU is constant in size, and a chain of 100,000 takes nine passes. Traversing a cycle only adds steps, so
    those candidates are never the minimum.
    """
    successors = products.select(
        *alias_columns(product_sku="replaced_by_sku", replaces=lit(True))
    ).distinct()
    origin = when(
        isnull("replaces"),
        struct(*alias_columns(root="product_sku", steps=lit(0).cast("long"))),
    )
    state = products.join(successors, "product_sku", "left")
    state = state.select(
        "product_sku", *alias_columns(origin=origin, ahead="replaced_by_sku")
    )
    stride = 1
    while True:
        pointers = state.select("product_sku", "ahead").toDF("ahead", "beyond")
        paths = state.withColumn("stops", array("product_sku"))
        for _ in range(JUMPS_PER_PASS):
            next_hop = alias_columns(
                stops=array_append("stops", col("ahead")), ahead="beyond"
            )
            paths = lookup_join(
                paths, pointers, "ahead", spread_by="product_sku"
            ).select("product_sku", "origin", *next_hop)
        candidates = paths.select(
            "origin", "ahead", posexplode("stops").alias("leap", "product_sku")
        )
        candidate = col("origin").withField(
            "steps", col("origin.steps") + col("leap").cast("long") * stride
        )
        aggregates = alias_columns(
            origin=F.min(candidate), ahead=F.max(when(col("leap") == 0, col("ahead")))
        )
        state = stored(
            candidates.dropna(subset="product_sku")
            .groupBy("product_sku")
            .agg(*aggregates)
        )
        stride *= JUMPS_PER_PASS + 1
        # Convergence check: an origin can only be the minimum further downstream if it is at every SKU along the path.
        if state.filter(col("origin.steps") == stride - 1).isEmpty():
            return state.dropna(subset="origin").select("product_sku", "origin.*")
