"""One-off shop sales at three grains: order line, order (`baskets`) and customer (`shoppers`).

A line counts as sold when it matches an order header and its SKU is in the lineage table. Order-level totals include
all lines of the order, so they can exceed the sum of its sold lines.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, when

from brewledger.functions.columns import alias_columns
from brewledger.functions.money import exact, money_sum
from brewledger.operators.frames import disable_broadcast
from brewledger.operators.hot_keys import find_hot_keys
from brewledger.operators.lineage import is_capsule
from brewledger.operators.staging import consolidate_lines

ORDER_HEADER_COLUMNS = (
    "order_id",
    "order_date",
    "order_month",
    "channel",
    "store_id",
    "is_identified_customer",
)


def consolidate_within_partitions(
    raw_lines: DataFrame, partitioned_lines: DataFrame
) -> list[DataFrame]:
    """Consolidate `partitioned_lines`, which is `raw_lines` partitioned by order, without another shuffle.

    Hot keys (orders with too many lines for one task) are read from `raw_lines` instead, so they are partially
    aggregated before the shuffle. They are returned as a second DataFrame so that the first keeps its partitioning.
    """
    if not (hot_order_ids := find_hot_keys(raw_lines, "order_id")):
        return [consolidate_lines(partitioned_lines)]
    is_hot_key = col("order_id").isin(hot_order_ids)
    splits = partitioned_lines.filter(
        ~is_hot_key | isnull("order_id")
    ), raw_lines.filter(is_hot_key)
    return list(map(consolidate_lines, splits))


def sold_lines(lines: DataFrame, orders: DataFrame, lineage: DataFrame) -> DataFrame:
    """Enrich consolidated lines with product attributes, the order header and order-level totals.

    After consolidation an order has at most one line per SKU, which bounds the window partition size. The SKU join is
    null-safe so that Spark does not push a not-null filter into the lines scan and can reuse the shuffle of `baskets`.
    """
    order_window = Window.partitionBy("order_id")
    order_totals = {
        "order_total_eur": F.sum(exact("line_amount_eur"))
        .over(order_window)
        .cast("double"),
        "order_units": F.sum("quantity").over(order_window),
        "order_line_count": count("*").over(order_window),
    }
    product_cols = [
        "canonical_sku",
        "version_number",
        "product_type",
        "flavor",
        is_capsule().alias("is_capsule"),
    ]
    products = lineage.filter(isnotnull("product_sku")).select(
        col("product_sku").alias("listed_sku"), *product_cols
    )
    order_lines = lines.withColumns(order_totals).join(
        disable_broadcast(orders), "order_id"
    )
    return order_lines.join(
        products, col("product_sku").eqNullSafe(col("listed_sku"))
    ).drop("listed_sku")


def baskets(lines: DataFrame, orders: DataFrame, lineage: DataFrame) -> DataFrame:
    """Return one row per order with at least one sold line. Lines are aggregated before the order header join."""
    is_sold = isnotnull("canonical_sku")
    order_totals = (
        lines.join(
            lineage.select("product_sku", "canonical_sku"), "product_sku", "left"
        )
        .groupBy("order_id")
        .agg(
            *alias_columns(
                order_total_eur=money_sum("line_amount_eur"),
                sold_lines=count_if(is_sold),
                sold_units=F.sum(when(is_sold, col("quantity"))),
                sold_eur=money_sum(when(is_sold, col("line_amount_eur"))),
            )
        )
    )
    return order_totals.filter(col("sold_lines") > 0).join(
        disable_broadcast(orders), "order_id"
    )


def baskets_from_mart(shop_lines: DataFrame) -> DataFrame:
    """Aggregate the order line mart into the same rows as `baskets`, with `customer_key` included."""
    return shop_lines.groupBy(
        *ORDER_HEADER_COLUMNS, "customer_key", "order_total_eur"
    ).agg(
        *alias_columns(
            sold_lines=count("*"),
            sold_units=F.sum("quantity"),
            sold_eur=money_sum("line_amount_eur"),
        )
    )


def shoppers(customer_baskets: DataFrame) -> DataFrame:
    """Aggregate shop orders to one row per customer, plus one null-key row for all unattributed sales."""
    return customer_baskets.groupBy("customer_key").agg(
        *alias_columns(
            shop_order_count=count("*"),
            shop_eur=money_sum("sold_eur"),
            shop_units=F.sum("sold_units"),
            spend_eur=money_sum("order_total_eur"),
            first_shop_date=F.min("order_date"),
            last_shop_date=F.max("order_date"),
        )
    )
