"""Price inference and revenue recognition. Prices are derived from payments because no table holds the price list."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    sequence,
    when,
    zeroifnull,
)

from brewledger.functions.columns import map_literals, alias_columns
from brewledger.functions.money import (
    money_sum_rounded,
    exact,
    multiply_exact,
    round_to_double,
)
from brewledger.operators.frames import disable_broadcast
from brewledger.operators.joins import asof_join, lookup_join
from brewledger.operators.ranking import cumulative_value_counts, quantile_bounds
from brewledger.operators.subscriptions import PLAN_EVENTS

# Billing cycle length of each plan, in months.
PLAN_MONTHS = {"monthly": 1, "quarterly": 3, "annual": 12}
PRICE_KEY = ["tier", "plan_at_month"]
# Scaling by this factor makes every plan's monthly share of a payment an integer multiple of the amount.
PLAN_MONTHS_LCM = math.lcm(*PLAN_MONTHS.values())


def billed_payments(
    payments: DataFrame, spells: DataFrame, *extra_cols: str, in_place: bool = False
) -> DataFrame:
    """Return each payment with `extra_cols` and its month-end tier and plan, null outside the subscription lifetime."""
    month = col("payment_month")
    terms = spells.select(
        "subscription_id",
        "from_month",
        "to_month",
        "cohort_month",
        "had_welcome_discount",
        *PRICE_KEY
    )
    in_spell = month.between(col("from_month"), col("to_month"))
    billed = lookup_join(
        payments,
        disable_broadcast(terms),
        "subscription_id",
        where=in_spell,
        in_place=in_place,
    )
    is_welcome_price = col("had_welcome_discount") & (month == col("cohort_month"))
    payment_cols = ["subscription_id", month, "amount_eur", "is_collected"]
    return billed.select(
        *extra_cols,
        *payment_cols,
        *PRICE_KEY,
        is_welcome_price.alias("is_welcome_price")
    )


def with_plan_at_payment(payments: DataFrame, events: DataFrame) -> DataFrame:
    """As-of join each payment to the plan in effect on its payment date, along with that plan's effective date."""
    plans = events.filter(col("event_type").isin(*PLAN_EVENTS)).select(
        "subscription_id",
        "event_id",
        *alias_columns(plan_since="event_date", plan="new_plan")
    )
    return asof_join(
        payments, plans, "subscription_id", "payment_date", "plan_since", "event_id"
    ).select(
        "payment_id",
        "subscription_id",
        "payment_date",
        "amount_eur",
        "status",
        "plan",
        "plan_since",
    )


def infer_price_list(billed: DataFrame) -> DataFrame:
    """Infer tier and plan prices as the median collected amount, which is robust to credits. Exclude welcome prices."""
    full_price_payments = billed.filter(
        col("is_collected")
        & ~col("is_welcome_price")
        & col("plan_at_month").isin(*PLAN_MONTHS)
    )
    median = sum(map(exact, quantile_bounds("amount_eur", 0.5))) / 2
    plan_months = map_literals("plan_at_month", PLAN_MONTHS)
    amount_counts = cumulative_value_counts(
        full_price_payments, PRICE_KEY, "amount_eur"
    )
    return amount_counts.groupBy(*PRICE_KEY).agg(
        *alias_columns(
            plan_months=plan_months,
            payments_observed=F.sum("equal"),
            cycle_price_eur=round_to_double(median),
            monthly_price_eur=round_to_double(median / plan_months),
        )
    )


def allocate_monthly_revenue(billed: DataFrame, prices: DataFrame) -> DataFrame:
    """Explode each payment into one row per `month_start` it covers, with revenue scaled by `PLAN_MONTHS_LCM`.

    A collected payment is recognised straight-line over its billing cycle, or immediately if its tier and plan are not
    in the price list. A failed payment produces a single row with no revenue.
    """
    is_collected = col("is_collected")
    months_covered = coalesce(when(is_collected, col("plan_months")), lit(1))
    return (
        billed.join(prices.select(*PRICE_KEY, "plan_months"), PRICE_KEY, "left")
        .withColumn(
            "earned_parts",
            when(
                is_collected,
                multiply_exact("amount_eur", PLAN_MONTHS_LCM / months_covered),
            ),
        )
        .withColumn("offset", explode(sequence(lit(0), months_covered - 1)))
        .withColumn("month_start", add_months("payment_month", "offset"))
    )


def billing_aggregates() -> dict[str, Column]:
    """Return monthly aggregates for `allocate_monthly_revenue`: collected and failed payments, recognised revenue."""
    is_collected = col("is_collected")
    is_collected_this_month = is_collected & (col("offset") == 0)
    return {
        "collected_eur": money_sum_rounded(
            when(is_collected_this_month, col("amount_eur"))
        ),
        "payments_collected": count_if(is_collected_this_month),
        "failed_eur": money_sum_rounded(when(~is_collected, col("amount_eur"))),
        "payments_failed": count_if(~is_collected),
        "recognized_eur": round_to_double(F.sum("earned_parts") / PLAN_MONTHS_LCM),
    }


def recognize_revenue(billed: DataFrame, prices: DataFrame) -> DataFrame:
    """Build the full revenue schedule, including months after cancellation. Its total equals the cash collected."""
    allocations = allocate_monthly_revenue(
        billed.filter("is_collected"), prices
    ).withColumnRenamed("month_start", "revenue_month")
    return allocations.groupBy("subscription_id", "revenue_month").agg(
        *alias_columns(
            slices=count("*"),
            recognized_eur=(F.sum("earned_parts") / PLAN_MONTHS_LCM).cast("double"),
        )
    )


def with_revenue(
    state: DataFrame, prices: DataFrame, entries: DataFrame, aggs: Mapping[str, Column]
) -> DataFrame:
    """Add contracted revenue to the monthly state, and attach the monthly `aggs` of `entries` in a single join.

    The three revenue measures are not interchangeable. Contracted revenue is the list price, collected revenue is cash,
    and recognised revenue is cash allocated to the months it covers, excluding those after a subscription's last row.

    The subscription is the only equi-join key, so inputs already partitioned by it are not shuffled. Months are
    matched by a residual predicate within each subscription, where their number is bounded by the calendar.
    """
    group_keys = alias_columns(entry_id="subscription_id", entry_month="month_start")
    join_condition = (col("subscription_id") == col("entry_id")) & (
        datediff("month_start", "entry_month") == 0
    )
    price = zeroifnull("monthly_price_eur")
    mrr_cols = {
        "contracted_mrr_eur": when(col("is_active_net"), price).otherwise(0.0),
        "paused_mrr_eur": when(col("is_paused"), price).otherwise(0.0),
    }
    monthly_totals = entries.groupBy(*group_keys).agg(*alias_columns(**aggs))
    return (
        state.join(prices.select(*PRICE_KEY, "monthly_price_eur"), PRICE_KEY, "left")
        .withColumns(mrr_cols)
        .drop("monthly_price_eur")
        .join(disable_broadcast(monthly_totals), join_condition, "left")
        .drop("entry_id", "entry_month")
        .fillna(0, list(aggs))
    )
