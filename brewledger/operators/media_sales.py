"""Last-touch attribution of one-off sales to paid media."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, date_add, datediff, to_date, try_divide

from brewledger.functions.calendars import start_of_day
from brewledger.functions.columns import alias_columns
from brewledger.functions.dates import month_of
from brewledger.functions.money import money_sum
from brewledger.operators.frames import union_all
from brewledger.operators.joins import asof_join

LOOKBACK_DAYS = 30


def attribute_orders(
    baskets: DataFrame, paid_touches: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Attribute each order to the customer's latest paid touch on the order date or up to `lookback_days` before it.

    Orders have no time of day, so any same-day touch counts as earlier. Timestamp ties go to the highest touchpoint
    id, and one touch may match several orders. Orders with no customer or matching touch are kept, with nulls.
    """
    cutoff = start_of_day(date_add("order_date", 1)).alias("closing")
    orders = baskets.select(
        "order_id", "customer_key", "order_date", "sold_eur", cutoff
    )
    touches = paid_touches.select(
        "customer_key", "touchpoint_id", "channel", "touchpoint_at"
    )
    join_options = {"inclusive": False, "tolerance": timedelta(days=lookback_days + 1)}
    matched = asof_join(
        orders,
        touches,
        "customer_key",
        "closing",
        "touchpoint_at",
        "touchpoint_id",
        **join_options
    )
    return matched.drop("closing").withColumn(
        "lag_days", datediff("order_date", to_date("touchpoint_at"))
    )


def return_on_ad_spend(
    attributed_orders: DataFrame, paid_touches: DataFrame
) -> DataFrame:
    """Compute spend, attributed sales and ROAS per channel and touch month. Spend includes anonymous touches."""
    spend = paid_touches.select("channel", "touchpoint_at", "cost_eur")
    spend_and_sales = union_all(
        [spend, attributed_orders.dropna(subset="touchpoint_id")]
    )
    totals = spend_and_sales.groupBy(
        "channel", month_of("touchpoint_at").alias("month_start")
    ).agg(
        *alias_columns(
            paid_touches=count("cost_eur"),
            spend_eur=money_sum("cost_eur"),
            orders=count("order_id"),
            revenue_eur=money_sum("sold_eur"),
            mean_lag_days=avg("lag_days"),
        )
    )
    return totals.withColumn("return_on_spend", try_divide("revenue_eur", "spend_eur"))
