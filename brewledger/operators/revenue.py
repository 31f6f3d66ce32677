"""Revenue time series and the reconciliation checks that validate them."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    dayofmonth,
    isnotnull,
    last_day,
    lit,
    month,
    rint,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from brewledger.functions.columns import map_literals, alias_columns, global_window
from brewledger.functions.dates import Period, month_of, month_diff
from brewledger.functions.money import exact, money_sum
from brewledger.functions.numeric import pct
from brewledger.operators.frames import union_all
from brewledger.operators.series import moving_average, reindex_to_calendar

REVENUE_CHANNELS = ("subscription", "online", "store", "machine")
# Maps each dunning event type to the corresponding payment status.
DUNNING_STATUSES = {"payment_failed": "failed", "payment_retried_ok": "retried_success"}


def revenue_measures(panel: DataFrame) -> DataFrame:
    """Aggregate the panel's contracted, collected and recognised revenue by month."""
    return panel.groupBy("month_start").agg(
        *[
            money_sum(measure).alias(measure)
            for measure in ("contracted_mrr_eur", "collected_eur", "recognized_eur")
        ],
        *alias_columns(
            payments_collected=F.sum("payments_collected"),
            active_net=count_if("is_active_net"),
        ),
    )


def payment_gap(monthly_revenue: DataFrame) -> DataFrame:
    """Rank months by the ratio of collected to contracted revenue, and flag the lowest as the payment gap month.

    Missing payments reduce collected revenue but do not affect contracted revenue.
    """
    # Divide whole cents so the ratio is rounded only once and months with equal ratios tie exactly.
    cents = (rint(col(name) * 100) for name in ("collected_eur", "contracted_mrr_eur"))
    ratios = monthly_revenue.withColumns(
        {
            "collected_per_active": try_divide("collected_eur", "active_net"),
            "mrr_per_active": try_divide("contracted_mrr_eur", "active_net"),
            "payments_per_active": try_divide("payments_collected", "active_net"),
            "cash_ratio": try_divide(*cents),
        }
    )
    median = F.median("cash_ratio").over(global_window())
    rank_window = global_window().orderBy(asc_nulls_last("cash_ratio"), "month_start")
    rank = when(isnotnull("cash_ratio"), row_number().over(rank_window))
    return ratios.withColumns(
        {
            "median_ratio": median,
            "drop_pct": (1 - try_divide("cash_ratio", median)) * 100,
            "low_rank": rank,
            "is_payment_gap_month": rank.eqNullSafe(1),
        }
    )


def payment_gap_context(monthly_ratios: DataFrame, window_months: int = 2) -> DataFrame:
    """Return one row comparing the gap month with neighbouring months, where cash per subscriber should be the same.

    Also shows why payments per subscriber is a poor signal: it dips every February because the month is shorter.
    """
    is_gap = col("is_payment_gap_month")
    is_february = month("month_start") == 2
    months = monthly_ratios.withColumn(
        "gap_month", F.max(when(is_gap, col("month_start"))).over(global_window())
    )
    is_near_gap = F.abs(month_diff("month_start", "gap_month")) <= window_months

    def avg_if(column: str, condition: Column) -> Column:
        return avg(when(condition, col(column)))

    return months.agg(
        *alias_columns(
            gap_month=F.max("gap_month"),
            drop_pct=avg_if("drop_pct", is_gap),
            collected_per_active=avg_if("collected_per_active", is_gap),
            neighbors_collected_per_active=avg_if(
                "collected_per_active", is_near_gap & ~is_gap
            ),
            nearby_mrr_per_active=avg_if("mrr_per_active", is_near_gap),
            february_payments_per_active=avg_if("payments_per_active", is_february),
            other_payments_per_active=avg_if("payments_per_active", ~is_february),
        )
    )


def daily_shop_sales(baskets: DataFrame) -> DataFrame:
    """Aggregate shop sales by day and sales channel, at both line grain and order grain."""
    return baskets.groupBy("order_date", "channel").agg(
        *alias_columns(
            line_count=F.sum("sold_lines"),
            order_count=count("*"),
            line_sum_eur=money_sum("sold_eur"),
            order_sum_eur=money_sum("order_total_eur"),
            naive_sum_eur=money_sum(col("order_total_eur") * col("sold_lines")),
            mismatched_orders=count_if(col("sold_eur") != col("order_total_eur")),
        )
    )


def grain_check(shop_sales: DataFrame) -> DataFrame:
    """Return one row comparing line revenue, order revenue, and order totals overcounted once per line (fan-out)."""
    return shop_sales.agg(
        *[
            zeroifnull(F.sum(name)).alias(name)
            for name in ("line_count", "order_count")
        ],
        *[
            money_sum(name).alias(name)
            for name in ("line_sum_eur", "order_sum_eur", "naive_sum_eur")
        ],
        *alias_columns(
            inflation=try_divide(money_sum("naive_sum_eur"), money_sum("line_sum_eur")),
            mismatched_orders=zeroifnull(F.sum("mismatched_orders")),
        ),
    )


def revenue_by_channel(
    monthly_ratios: DataFrame,
    shop_sales: DataFrame,
    machine_orders: DataFrame,
    history: Period,
) -> DataFrame:
    """Compute monthly revenue for each of the four channels, and flag the payment gap month.

    Subscriptions use recognised revenue. Shop sales with an unknown channel are excluded.
    """
    sources = [
        monthly_ratios.select(
            "month_start",
            "is_payment_gap_month",
            *alias_columns(channel=lit("subscription"), eur="recognized_eur"),
        ),
        shop_sales.select(
            "channel",
            *alias_columns(month_start=month_of("order_date"), eur="line_sum_eur"),
        ),
        machine_orders.select(
            *alias_columns(
                month_start="order_month", channel=lit("machine"), eur="price_paid_eur"
            )
        ),
    ]
    totals = (
        union_all(sources)
        .groupBy("month_start")
        .agg(
            *[
                _channel_total(channel, "eur").alias(channel)
                for channel in REVENUE_CHANNELS
            ],
            bool_or("is_payment_gap_month").alias("is_gap"),
        )
    )
    month_total = sum(map(exact, REVENUE_CHANNELS)).cast("double")
    return (
        reindex_to_calendar(totals, "month_start", history.each_month())
        .withColumn("month_total_eur", month_total)
        .unpivot(
            ["month_start", "month_total_eur", "is_gap"],
            list(REVENUE_CHANNELS),
            "revenue_channel",
            "revenue_eur",
        )
        .select(
            "month_start",
            "revenue_channel",
            "revenue_eur",
            "month_total_eur",
            pct("revenue_eur", "month_total_eur").alias("share_pct"),
            col("is_gap").eqNullSafe(True).alias("is_payment_gap_month"),
        )
    )


def daily_series(
    subscriptions: DataFrame, shop_sales: DataFrame, demand: DataFrame, history: Period
) -> DataFrame:
    """Build six daily series for sign-ups, shop revenue and corrected capsule demand, with a 7-day moving average."""
    sources = [
        subscriptions.select(*alias_columns(series_date="start_date", signup=lit(1))),
        shop_sales.select(
            col("order_date").alias("series_date"), "channel", "line_sum_eur"
        ),
        demand.select(
            col("demand_date").alias("series_date"), "corrected_units", "shipped_units"
        ),
    ]
    series_aggs = {
        "signups": F.sum("signup"),
        "online_eur": _channel_total("online", "line_sum_eur"),
        "store_eur": _channel_total("store", "line_sum_eur"),
        "shop_eur": money_sum("line_sum_eur"),
        "shop_units": F.sum("corrected_units"),
        "shipped_units": F.sum("shipped_units"),
    }
    totals = (
        union_all(sources).groupBy("series_date").agg(*alias_columns(**series_aggs))
    )
    return (
        reindex_to_calendar(totals, "series_date", history.each_day())
        .unpivot("series_date", list(series_aggs), "series_name", "observed")
        .select("series_name", "series_date", "observed")
        .withColumn(
            "moving_avg", moving_average("observed", ["series_name"], "series_date")
        )
    )


def store_openings(
    baskets: DataFrame, stores: DataFrame, history: Period, margin_days: int = 30
) -> DataFrame:
    """Return stores whose first sale is over `margin_days` after `history` starts, with their official opening date."""
    first_sales = (
        baskets.filter(isnotnull("store_id"))
        .groupBy("store_id")
        .agg(F.min("order_date").alias("first"))
    )
    new_stores = first_sales.filter(
        col("first") > history.start + timedelta(days=margin_days)
    )
    return new_stores.join(stores, "store_id", "left").select(
        "store_id",
        col("first").alias("first_sale_date"),
        "city",
        "opening_date",
        datediff("first", "opening_date").alias("days_to_first_sale"),
    )


def dunning_reconciliation(
    events: DataFrame, payments: DataFrame, history: Period
) -> DataFrame:
    """Count dunning events with no matching payment per day, and flag days with events but no payments as feed gaps.

    Events and payments are unioned and aggregated by subscription, day and status instead of joined. Payments with
    other statuses get a null subscription ID, so partial aggregation reduces them to one row per day before the
    shuffle.
    """
    dunning_status = when(col("status").isin(*DUNNING_STATUSES.values()), col("status"))
    payment_records = payments.select(
        *alias_columns(
            check_date="payment_date",
            subscription_id=when(dunning_status.isNotNull(), col("subscription_id")),
            status=dunning_status,
            is_event=lit(False),
        )
    )
    dunning_events = events.filter(col("event_type").isin(*DUNNING_STATUSES)).select(
        "subscription_id",
        *alias_columns(
            check_date="event_date",
            status=map_literals("event_type", DUNNING_STATUSES),
            is_event=lit(True),
        ),
    )
    daily_counts = (
        payment_records.unionByName(dunning_events)
        .groupBy("check_date", "subscription_id", "status")
        .agg(
            *alias_columns(
                payments=count_if(~col("is_event")), events=count_if("is_event")
            )
        )
        .groupBy("check_date")
        .agg(
            *alias_columns(
                payment_count=F.sum("payments"),
                dunning_events=F.sum("events"),
                unmatched_events=F.sum(when(col("payments") == 0, col("events"))),
            )
        )
    )
    is_feed_gap = (col("dunning_events") > 0) & (col("payment_count") == 0)
    return reindex_to_calendar(
        daily_counts, "check_date", history.each_day()
    ).withColumn("is_feed_gap", is_feed_gap)


def daily_cash(payments: DataFrame) -> DataFrame:
    """Aggregate collected payments by day."""
    return (
        payments.filter("is_collected")
        .groupBy(col("payment_date").alias("cash_date"))
        .agg(
            *alias_columns(
                collected_eur=money_sum("amount_eur"), payments_collected=count("*")
            )
        )
    )


def cash_control(
    cash: DataFrame,
    monthly_mrr: DataFrame,
    history: Period,
    alert_threshold: float = 0.5,
) -> DataFrame:
    """Compare daily cash with the month's prorated `contracted_mrr_eur`, and flag ratios below `alert_threshold`."""
    expected = zeroifnull("contracted_mrr_eur") / dayofmonth(last_day("cash_date"))
    ratio = try_divide("collected_eur", expected)
    daily = reindex_to_calendar(cash, "cash_date", history.each_day()).withColumn(
        "month_start", month_of("cash_date")
    )
    return daily.join(
        monthly_mrr.select("month_start", "contracted_mrr_eur"), "month_start", "left"
    ).select(
        *cash.columns,
        *alias_columns(
            expected_eur=expected,
            cash_ratio=ratio,
            is_alert=(ratio < alert_threshold).eqNullSafe(True),
        ),
    )


def _channel_total(channel: str, amount_col: str) -> Column:
    return money_sum(when(col("channel") == channel, col(amount_col)))
