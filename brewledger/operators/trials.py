"""Attribution of subscriptions to machine orders with free trial capsules, which convert weeks after the order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lit,
    percentile,
    try_divide,
    when,
)

from brewledger.functions.columns import is_true, alias_columns
from brewledger.functions.money import money_mean
from brewledger.operators.frames import disable_broadcast
from brewledger.operators.identity import with_customer_key

TRIAL_WINDOW_DAYS = 120
LAG_QUANTILES = {"lag_min": 0.0, "lag_p10": 0.1, "lag_median": 0.5, "lag_p90": 0.9}


def is_tracked_trial() -> Column:
    """Return whether an order included trial capsules and was placed by an identified customer."""
    return col("bundled_capsules_trial") & isnotnull("customer_key")


def with_trial_outcome(
    orders: DataFrame, window_days: int = TRIAL_WINDOW_DAYS
) -> DataFrame:
    """Add trial outcome columns to orders that already have the customer's first subscription date and ID.

    Only the first subscription is considered. If it started on or before the order date, the customer was already a
    subscriber. If it started within `window_days` after the order date, the trial converted.
    """
    lag_days = when(
        is_tracked_trial(), datediff("first_subscription_date", "order_date")
    )
    is_converted = is_true(lag_days.between(1, window_days))
    return orders.withColumns(
        {
            "was_already_subscriber": is_true(lag_days <= 0),
            "is_trial_conversion": is_converted,
            "subscription_id": when(is_converted, col("first_subscription_id")),
            "subscription_start_date": when(
                is_converted, col("first_subscription_date")
            ),
            "lag_days": when(is_converted, lag_days),
        }
    )


def machine_trials(
    orders: DataFrame,
    customers: DataFrame,
    customer_subscriptions: DataFrame,
    window_days: int = TRIAL_WINDOW_DAYS,
) -> DataFrame:
    """Enrich machine orders with the customer key, the trial outcome and the result of a naive same-day match."""
    start_dates = customer_subscriptions.groupBy(
        "customer_key", col("start_date").alias("order_date")
    ).agg(lit(True).alias("matches_same_day"))
    customer_orders = with_customer_key(
        orders,
        customers,
        "order_id",
        "first_subscription_date",
        "first_subscription_id",
    )
    return (
        with_trial_outcome(customer_orders, window_days)
        .join(disable_broadcast(start_dates), ["customer_key", "order_date"], "left")
        .withColumn(
            "matches_same_day", is_tracked_trial() & is_true("matches_same_day")
        )
    )


def with_trial_flag(subscriptions: DataFrame, trials: DataFrame) -> DataFrame:
    """Add `from_trial` by `subscription_id`. Conversions are deduplicated, as several orders can share a subscription."""
    conversions = (
        trials.filter("is_trial_conversion")
        .groupBy("subscription_id")
        .agg(lit(True).alias("from_trial"))
    )
    return subscriptions.join(conversions, "subscription_id", "left").fillna(
        False, "from_trial"
    )


def trial_summary(trials: DataFrame) -> DataFrame:
    """Return one row with trial counts, conversion lag quantiles, and the precision and recall of a same-day match."""
    is_predicted = col("matches_same_day")
    is_converted = col("is_trial_conversion")
    true_positives = count_if(is_predicted & is_converted)
    return trials.agg(
        *alias_columns(
            order_count=count("*"),
            trial_orders=count_if("bundled_capsules_trial"),
            mean_price_eur=money_mean("price_paid_eur"),
            true_positives=true_positives,
            false_positives=count_if(is_predicted & ~is_converted),
            false_negatives=count_if(~is_predicted & is_converted),
            true_negatives=count_if(is_tracked_trial() & ~is_predicted & ~is_converted),
            same_day_precision=try_divide(true_positives, count_if(is_predicted)),
            same_day_recall=try_divide(true_positives, count_if(is_converted)),
        ),
        # An exact percentile keeps one counter per distinct value, and the trial window bounds the lag's cardinality.
        *[
            percentile("lag_days", quantile).alias(name)
            for name, quantile in LAG_QUANTILES.items()
        ],
    )
