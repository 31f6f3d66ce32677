"""Subscribers' shop orders by day of the delivery cycle, to measure whether they run out between deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)

from brewledger.functions.columns import alias_columns, global_window
from brewledger.functions.money import exact
from brewledger.operators.frames import estimate_partition_count, union_all
from brewledger.operators.joins import neighbour_join

# Deliveries are monthly. A longer gap indicates a pause or lapse, during which shop orders are not top-ups.
MAX_CYCLE_DAYS = 35


def delivery_days(shipments: DataFrame) -> DataFrame:
    """Return the distinct ship dates of each identified customer across all their subscriptions."""
    valid_shipments = shipments.select("customer_key", "ship_date").dropna()
    # Shuffle one array per customer, bounded by the number of calendar days. Exploding it keeps their dates contiguous.
    dates_by_customer = valid_shipments.groupBy("customer_key").agg(
        sort_array(collect_set("ship_date")).alias("days")
    )
    return dates_by_customer.select("customer_key", explode("days").alias("ship_date"))


def top_up_profile(
    baskets: DataFrame, deliveries: DataFrame, max_cycle_days: int = MAX_CYCLE_DAYS
) -> DataFrame:
    """Aggregate exposure (`subscriber_days`) and shop sales by `days_since_delivery`.

    A cycle runs from one of a customer's `deliveries` to the day before the next. Orders outside a cycle, or in one
    longer than `max_cycle_days`, are excluded. Cycles vary in length, so order counts are normalised by exposure. An
    `order_index` of 1 equals the overall order rate, and a rising index indicates that deliveries are too small.
    """
    orders = baskets.dropna(subset="customer_key").withColumnRenamed(
        "order_date", "day"
    )
    order_sales = orders.select("customer_key", "day", "sold_units", "sold_eur")
    joined = neighbour_join(
        order_sales, deliveries, "customer_key", "day", "ship_date", "ship_date"
    )
    cycle_length, elapsed_days = (
        datediff(date_col, "before.ship_date")
        for date_col in ("after.ship_date", "day")
    )
    sales_aggs = {
        "orders": count("*"),
        "units": F.sum("sold_units"),
        "revenue_eur": F.sum(exact("sold_eur")),
    }
    cycle_sales = (
        joined.filter(cycle_length <= max_cycle_days)
        .groupBy(*alias_columns(length=cycle_length, elapsed=elapsed_days))
        .agg(*alias_columns(**sales_aggs))
    )
    cycle_stats = union_all([cycle_sales, _cycle_counts(deliveries, max_cycle_days)])

    cycle_days = cycle_stats.withColumn(
        "days_since_delivery", explode(sequence(lit(0), col("length") - 1))
    )
    is_order_day = col("elapsed") == col("days_since_delivery")
    profile = cycle_days.groupBy("days_since_delivery").agg(
        F.sum("cycles").alias("subscriber_days"),
        *(
            zeroifnull(F.sum(when(is_order_day, col(name)))).alias(name)
            for name in sales_aggs
        ),
    )
    overall_rate = F.sum("orders").over(global_window()) / F.sum(
        "subscriber_days"
    ).over(global_window())
    order_index = try_divide(col("orders") / col("subscriber_days"), overall_rate)
    return profile.withColumns(
        {"revenue_eur": col("revenue_eur").cast("double"), "order_index": order_index}
    )


def _cycle_counts(deliveries: DataFrame, max_cycle_days: int) -> DataFrame:
    """Count `cycles` by `length`. A customer has at most one delivery a day, which bounds the window partition size."""
    valid_deliveries = deliveries.select("customer_key", "ship_date").dropna()
    partitioned = valid_deliveries.repartition(
        estimate_partition_count(deliveries), "customer_key"
    )
    next_ship_date = lead("ship_date").over(
        Window.partitionBy("customer_key").orderBy("ship_date")
    )
    cycle_lengths = partitioned.select(
        datediff(next_ship_date, "ship_date").alias("length")
    )
    return (
        cycle_lengths.filter(col("length").between(1, max_cycle_days))
        .groupBy("length")
        .agg(count("*").alias("cycles"))
    )
