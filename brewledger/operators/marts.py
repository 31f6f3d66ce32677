"""Final joins that build the seven marts from the shared entities, and the published columns of each mart."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, datediff, when

from brewledger.functions.columns import alias_columns
from brewledger.functions.money import money_sum_rounded, exact, round_to_double
from brewledger.operators.frames import cross_join_summary, disable_broadcast
from brewledger.operators.joins import lookup_join


@dataclass(frozen=True)
class Mart:
    """A mart's primary key, published columns and optional month partition column."""

    key: tuple[str, ...]
    columns: list[str]
    month: str | None = None


MARTS = {
    "subscription_months": Mart(
        ("subscription_id", "month_start"),
        """subscription_id month_start cohort_month age customer_key acquisition_channel tier plan_at_month
        had_welcome_discount gifted is_active_eom is_paused is_active_net is_churn_month is_dunning_month
        is_upgrade_month is_downgrade_month is_voluntary_churn contracted_mrr_eur paused_mrr_eur collected_eur
        payments_collected failed_eur payments_failed recognized_eur shipment_count shipped_units shipped_eur
        late_shipments""".split(),
        "month_start",
    ),
    "subscription_dim": Mart(
        ("subscription_id",),
        """subscription_id customer_id customer_key acquisition_channel home_store_id current_plan tier status
        start_date cohort_month cancel_date cancel_reason had_welcome_discount gifted is_involuntary_churn
        is_right_censored observed_days""".split(),
    ),
    "shop_lines": Mart(
        ("order_id", "product_sku"),
        """order_id product_sku order_date order_month channel store_id store_city customer_key is_identified_customer
        canonical_sku version_number product_type flavor is_capsule quantity unit_price_eur line_amount_eur
        was_consolidated order_total_eur order_units order_line_count""".split(),
        "order_month",
    ),
    "shipment_facts": Mart(
        ("shipment_id",),
        """shipment_id subscription_id customer_key acquisition_channel tier gifted cohort_month ship_date ship_month
        capsule_sku canonical_sku flavor version_number was_relaunched quantity shipped_eur on_time""".split(),
        "ship_month",
    ),
    "machine_order_facts": Mart(
        ("order_id",),
        """order_id customer_key order_date order_month channel store_id store_city machine_model_id machine_name
        list_price_eur price_paid_eur discount_rate bundled_capsules_trial is_trial_conversion was_already_subscriber
        matches_same_day subscription_id lag_days""".split(),
        "order_month",
    ),
    "attribution_facts": Mart(
        ("touchpoint_id",),
        """touchpoint_id customer_key channel influencer_code influencer_creator touchpoint_at touchpoint_date
        journey_rank journey_size is_first_touch is_last_touch first_subscription_date is_pre_conversion
        resolved_to_conversion cost_eur creators_claiming claim_weight weighted_cost_eur linear_credit
        attribution_status""".split(),
        "touchpoint_month",
    ),
    "customer_360": Mart(
        ("customer_key",),
        """customer_key first_signup_date record_count acquisition_channel home_store_city subscription_count
        first_subscription_date has_active_subscription had_discount had_gift had_involuntary_churn collected_eur
        recognized_eur active_months paused_months machine_order_count machine_eur first_machine_date had_trial
        had_trial_conversion trial_lag_days shop_order_count shop_eur shop_units first_shop_date last_shop_date
        recency_days lifetime_revenue_eur""".split(),
    ),
}


def shipment_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions for shipments grouped by subscription and month."""
    return {
        "shipment_count": count("ship_month"),
        "shipped_units": F.sum("quantity"),
        "shipped_eur": money_sum_rounded("shipped_eur"),
        "late_shipments": count_if(~col("on_time")),
    }


def with_city(
    facts: DataFrame, stores: DataFrame, record_id_col: str, role: str = "store"
) -> DataFrame:
    """Add `<role>_city` by looking up the store in `<role>_id`. The city is null for a null or unknown store."""
    cities = stores.select(
        col("store_id").alias(f"{role}_id"), col("city").alias(f"{role}_city")
    )
    return lookup_join(facts, cities, f"{role}_id", spread_by=record_id_col)


def shipment_facts(
    shipments: DataFrame,
    subscriptions: DataFrame,
    lineage: DataFrame,
    in_place: bool = False,
) -> DataFrame:
    """Enrich shipments with subscription and product columns, dropping those that fail either lookup.

    Set `in_place` if the shipments are already partitioned by subscription without skew.
    """
    products = lineage.select(
        col("product_sku").alias("capsule_sku"),
        "canonical_sku",
        "flavor",
        "version_number",
        "was_relaunched",
    )
    matched = lookup_join(
        shipments,
        disable_broadcast(subscriptions),
        "subscription_id",
        how="inner",
        in_place=in_place,
    )
    return matched.join(products, "capsule_sku")


def machine_order_facts(
    trials: DataFrame, machines: DataFrame, stores: DataFrame
) -> DataFrame:
    """Enrich machine orders with model, store and discount rate. The rate is zero for loan units and unknown models."""
    list_price = col("list_price_eur")
    return (
        with_city(trials, stores, "order_id")
        .join(
            machines.select("machine_model_id", "machine_name", "list_price_eur"),
            "machine_model_id",
            "left",
        )
        .withColumn(
            "discount_rate",
            when(list_price > 0, 1 - col("price_paid_eur") / list_price).otherwise(0.0),
        )
    )


def customer_profiles(
    identity: DataFrame,
    subscriptions: DataFrame,
    panel: DataFrame,
    trials: DataFrame,
    shop_stats: DataFrame,
) -> DataFrame:
    """Build one row per customer with their subscription, machine and shop history.

    Each input is aggregated by `customer_key` before joining, so all joins share the same partitioning.
    Lifetime revenue is based on cash collected rather than recognised revenue.
    """
    subscription_stats = subscriptions.groupBy("customer_key").agg(
        *alias_columns(
            subscription_count=count("*"),
            first_subscription_date=F.min("start_date"),
            has_active_subscription=bool_or(col("status") == "active"),
            had_discount=bool_or("had_welcome_discount"),
            had_gift=bool_or("gifted"),
            had_involuntary_churn=bool_or("is_involuntary_churn"),
        )
    )
    billing_stats = panel.groupBy("customer_key").agg(
        *alias_columns(
            collected_eur=money_sum_rounded("collected_eur"),
            recognized_eur=money_sum_rounded("recognized_eur"),
            active_months=count_if("is_active_net"),
            paused_months=count_if("is_paused"),
        )
    )
    machine_stats = trials.groupBy("customer_key").agg(
        *alias_columns(
            machine_order_count=count("*"),
            machine_eur=money_sum_rounded("price_paid_eur"),
            first_machine_date=F.min("order_date"),
            had_trial=bool_or("bundled_capsules_trial"),
            had_trial_conversion=bool_or("is_trial_conversion"),
            trial_lag_days=F.min("lag_days"),
        )
    )
    profiles = identity.filter(col("customer_id") == col("customer_key")).select(
        "customer_key",
        "first_signup_date",
        "record_count",
        "acquisition_channel",
        "home_store_id",
    )
    for stats in (
        subscription_stats,
        billing_stats,
        machine_stats,
        shop_stats.drop("spend_eur"),
    ):
        profiles = profiles.join(disable_broadcast(stats), "customer_key", "left")
    measure_cols = [
        name for name, dtype in profiles.dtypes if dtype in ("bigint", "double")
    ]
    lifetime_revenue = round_to_double(
        exact("collected_eur") + exact("machine_eur") + exact("shop_eur")
    )
    return (
        cross_join_summary(
            profiles.fillna(0, measure_cols).fillna(False),
            shop_stats.agg(F.max("last_shop_date").alias("today")),
        )
        .withColumns(
            {
                "recency_days": datediff("today", "last_shop_date"),
                "lifetime_revenue_eur": lifetime_revenue,
            }
        )
        .drop("today")
    )
