"""Streaming jobs for shop order totals and stockout alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from brewledger.functions.columns import alias_columns
from brewledger.functions.money import money_sum
from brewledger.operators import demand, marts, shop, staging, stockouts
from brewledger.operators.frames import union_all
from brewledger.plans.insights import Insights
from brewledger.plans.warehouse import Warehouse
from brewledger.settings import DEFAULT_SETTINGS, Settings
from brewledger.sources.keyed_table import ranges_of
from brewledger.streaming.feed import (
    FILES_PER_BATCH,
    StreamingJobStore,
    update_running_totals,
)

LINE_TOTALS_SCHEMA = "order_id string, product_sku string, raw_lines bigint, quantity bigint, unrounded_eur decimal(38,18)"
ORDER_TOTALS_SCHEMA = """order_id string, raw_lines bigint, order_line_count bigint, order_units bigint,
    order_total_eur double, order_date date, channel string"""
DAILY_DEMAND_SCHEMA = "flavor string, demand_date date, raw_lines bigint, shop_units bigint, shipped_units bigint"
ALERTS_SCHEMA = "flavor string, start_date date, end_date date, alert_date date, shipped_units bigint"


def stream_order_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain order totals from a stream of order lines, including voids and late-arriving lines.

    An order total is the sum of its rounded per-SKU totals, so the unrounded per-SKU totals are also persisted and
    used to recompute every order affected by a batch.
    """
    store = StreamingJobStore(
        spark, data_dir, output_dir, "order_totals", files_per_batch
    )
    lines_table = store.table("lines", LINE_TOTALS_SCHEMA, ["order_id", "product_sku"])
    orders_table = store.table("orders", ORDER_TOTALS_SCHEMA, ["order_id"])
    headers_df = Warehouse(spark, data_dir).shop_orders

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        update_running_totals(
            lines_table, staging.consolidate_lines(batch_df), batch_id
        )
        range_filter = ranges_of(batch_df, "order_id")
        affected_df = (
            lines_table.read()
            .filter(range_filter)
            .join(batch_df.select("order_id").distinct(), "order_id", "left_semi")
        )
        totals_df = affected_df.groupBy("order_id").agg(
            *alias_columns(
                raw_lines=F.sum("raw_lines"),
                order_line_count=count("*"),
                order_units=F.sum("quantity"),
                order_total_eur=money_sum(F.round("unrounded_eur", 2)),
            )
        )
        orders_table.merge(
            totals_df.join(headers_df.filter(range_filter), "order_id", "left"),
            batch_id,
        )

    store.catch_up(store.source("shop_order_lines"), process_batch)
    return orders_table.read()


def stream_stockout_alert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Alert when a flavor stops selling in the shop while subscriptions still ship it.

    Each batch increments the daily totals per flavor. Alerts are then fully recomputed from that small table, so a
    late-arriving line can shorten, split or retract an alert without leaving stale rows.
    """
    store = StreamingJobStore(
        spark, data_dir, output_dir, "stockout_alert", files_per_batch
    )
    demand_table = store.table("daily_demand", DAILY_DEMAND_SCHEMA, demand.DEMAND_GRAIN)
    alerts_table = store.table("alerts", ALERTS_SCHEMA, ["flavor", "start_date"])
    static_tables = Insights(spark, data_dir, settings)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        lines_df = staging.consolidate_lines(batch_df.filter(isnotnull("order_id")))
        sold_df = (
            shop.sold_lines(
                lines_df,
                static_tables.shop_orders.filter(ranges_of(batch_df, "order_id")),
                static_tables.lineage,
            )
            .filter("is_capsule")
            .groupBy("flavor", col("order_date").alias("demand_date"))
            .agg(
                *alias_columns(
                    raw_lines=F.sum("raw_lines"), shop_units=F.sum("quantity")
                )
            )
        )
        subscriptions_df = static_tables.subscriptions.filter(
            ranges_of(batch_df, "subscription_id")
        )
        shipped_df = demand.shipped_demand(
            marts.shipment_facts(batch_df, subscriptions_df, static_tables.lineage)
        )
        update_running_totals(
            demand_table,
            union_all([sold_df, shipped_df]).filter(isnotnull("flavor")),
            batch_id,
        )
        grid_df = demand.demand_grid(
            static_tables.flavor_days,
            demand_table.read().withColumnRenamed("raw_lines", "line_count"),
        )
        alerts_table.replace(stockouts.stockout_alerts(grid_df), batch_id)

    store.catch_up(
        union_all(
            [
                store.source("shop_order_lines"),
                staging.clean_shipments(store.source("shipments")),
            ]
        ),
        process_batch,
    )
    return alerts_table.read()
