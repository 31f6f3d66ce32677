"""Staging layer: casts and normalises each raw table once for all downstream models.

Date columns are cast to dates, as their time of day is meaningless. Dated facts get a month column, and rows re-sent
by a feed are deduplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    to_date,
    try_divide,
    when,
)

from brewledger.functions.columns import alias_columns
from brewledger.functions.dates import month_of
from brewledger.functions.money import multiply_exact, round_to_double
from brewledger.functions.text import (
    parse_influencer_campaign,
    normalize_marketing_channel,
    normalize_sales_channel,
    normalize_text,
)

INVOLUNTARY_REASON = "involuntary_payment_failure"
COLLECTED_STATUSES = ("success", "retried_success")
PAUSE_EVENTS = ("paused", "resumed")
PLAN_CHANGE_EVENTS = ("upgraded", "downgraded")
DUNNING_EVENTS = ("payment_failed", "payment_retried_ok")


def clean_customers(raw: DataFrame) -> DataFrame:
    """Clean sign-up records. Blank and null channels are normalised alike, but only nulls are flagged as unknown."""
    return raw.select(
        "customer_id",
        *_day_and_month("signup_date", "signup_month"),
        *alias_columns(
            acquisition_channel=normalize_marketing_channel("acquisition_channel"),
            has_unknown_acquisition_channel=isnull("acquisition_channel"),
            email_clean=normalize_text("email_raw"),
        ),
        "home_store_id",
        "email_raw",
    )


def clean_subscriptions(raw: DataFrame) -> DataFrame:
    """Clean the current snapshot of subscriptions. Plan history is only available in the event log."""
    return raw.select(
        "subscription_id",
        "customer_id",
        col("plan").alias("current_plan"),
        "tier",
        "status",
        *_day_and_month("start_date", "cohort_month"),
        *_day_and_month("cancel_date", "cancel_month"),
        "cancel_reason",
        "had_welcome_discount",
        "gifted",
        col("cancel_reason")
        .eqNullSafe(INVOLUNTARY_REASON)
        .alias("is_involuntary_churn"),
    )


def clean_events(raw: DataFrame) -> DataFrame:
    """Deduplicate subscription lifecycle events and classify them by `event_family`."""
    event_type = col("event_type")
    event_family = (
        when(event_type.isin(*PAUSE_EVENTS), "lifecycle_pause")
        .when(event_type.isin(*PLAN_CHANGE_EVENTS), "plan_change")
        .when(event_type.isin(*DUNNING_EVENTS), "dunning")
        .when(event_type == "cancelled", "churn")
        .otherwise("creation")
    )
    return _once(raw, "event_id").select(
        "event_id",
        "subscription_id",
        "event_type",
        event_family.alias("event_family"),
        *_day_and_month("event_date", "event_month"),
        "previous_plan",
        "new_plan",
    )


def clean_payments(raw: DataFrame) -> DataFrame:
    """Deduplicate payment attempts and flag those that were collected."""
    return _once(raw, "payment_id").select(
        "payment_id",
        "subscription_id",
        *_day_and_month("payment_date", "payment_month"),
        "status",
        *alias_columns(
            amount_eur="amount", is_collected=col("status").isin(*COLLECTED_STATUSES)
        ),
    )


def clean_shipments(raw: DataFrame) -> DataFrame:
    """Clean capsule shipments. The raw `cost` column is the shipment's value at list price."""
    return raw.select(
        "shipment_id",
        "subscription_id",
        *_day_and_month("ship_date", "ship_month"),
        "capsule_sku",
        "quantity",
        col("cost").alias("shipped_eur"),
        "on_time",
    )


def clean_shop_orders(raw: DataFrame) -> DataFrame:
    """Clean the order headers of one-off purchases, including anonymous orders."""
    return raw.select(*_order_header_columns())


def clean_machine_orders(raw: DataFrame) -> DataFrame:
    """Clean machine orders, including anonymous orders."""
    return raw.select(
        *_order_header_columns(),
        "machine_model_id",
        col("price_paid").alias("price_paid_eur"),
        "bundled_capsules_trial",
    )


def consolidate_lines(raw: DataFrame) -> DataFrame:
    """Aggregate to one line per order and SKU, with a quantity-weighted average unit price.

    Repeated lines are real sales, so they are summed rather than deduplicated. Voids subtract from the totals.
    """
    line_amount = multiply_exact("unit_price", "quantity")
    totals = raw.groupBy("order_id", "product_sku").agg(
        *alias_columns(
            quantity=F.sum("quantity"),
            unrounded_eur=F.sum(line_amount),
            raw_lines=count("*"),
        )
    )
    return totals.select(
        "order_id",
        "product_sku",
        concat("order_id", lit("::"), "product_sku").alias("order_line_id"),
        "quantity",
        *alias_columns(
            line_amount_eur=round_to_double("unrounded_eur"),
            unit_price_eur=round_to_double(
                try_divide("unrounded_eur", "quantity"), places=4
            ),
            was_consolidated=col("raw_lines") > 1,
        ),
        "raw_lines",
        "unrounded_eur",
    )


def clean_touchpoints(raw: DataFrame) -> DataFrame:
    """Deduplicate marketing touchpoints and parse the code and creator from influencer campaign IDs."""
    touchpoint_date = to_date("touchpoint_at")
    code, creator = parse_influencer_campaign("campaign_id")
    return _once(raw, "touchpoint_id").select(
        "touchpoint_id",
        "customer_id",
        "campaign_id",
        "touchpoint_at",
        "resolved_to_conversion",
        *alias_columns(
            is_identified_customer=isnotnull("customer_id"),
            channel=normalize_marketing_channel("channel"),
            touchpoint_date=touchpoint_date,
            touchpoint_month=month_of(touchpoint_date),
            cost_eur="cost",
            influencer_code=code,
            influencer_creator=creator,
        ),
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Clean the product catalogue of capsules and merchandise."""
    return raw.select(
        "product_sku",
        "product_type",
        "flavor",
        "replaced_by_sku",
        *alias_columns(
            launch_date=to_date("launch_date"),
            discontinue_date=to_date("discontinue_date"),
            list_price_eur="unit_price",
            is_discontinued=isnotnull("discontinue_date"),
            was_replaced=isnotnull("replaced_by_sku"),
        ),
    )


def clean_machines(raw: DataFrame) -> DataFrame:
    """Clean the catalogue of machine models."""
    return raw.select(
        "machine_model_id",
        *alias_columns(
            machine_name="name",
            launch_date=to_date("launch_date"),
            discontinue_date=to_date("discontinue_date"),
            list_price_eur="price",
        ),
    )


def clean_stores(raw: DataFrame) -> DataFrame:
    """Clean the stores table."""
    return raw.select("store_id", "city", to_date("opening_date").alias("opening_date"))


def _once(raw: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate re-sent rows. They are exact copies, so a streaming query only needs to keep `id_col` in state."""
    return raw.dropDuplicates([id_col]) if raw.isStreaming else raw.distinct()


def _day_and_month(date_col: str, month_alias: str) -> list[Column]:
    date = to_date(date_col)
    return [date.alias(date_col), month_of(date).alias(month_alias)]


def _order_header_columns() -> list[Column | str]:
    return [
        "order_id",
        "customer_id",
        *_day_and_month("order_date", "order_month"),
        "store_id",
        *alias_columns(
            channel=normalize_sales_channel("channel"),
            is_identified_customer=isnotnull("customer_id"),
        ),
    ]
