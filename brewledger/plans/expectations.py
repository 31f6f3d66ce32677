"""Data quality checks for the raw tables and their downstream models."""

from brewledger.operators.billing import PLAN_MONTHS
from brewledger.operators.marts import MARTS
from brewledger.operators.quality import (
    AcceptedValues,
    Check,
    NotNull,
    References,
    Unique,
    primary_key_checks,
)
from brewledger.sources.raw import RAW_SCHEMAS, get_id_column

# Accepted values for each categorical column.
PLANS = tuple(PLAN_MONTHS)
TIERS = ("classic", "intense", "decaf", "explorer")
SUBSCRIPTION_STATUSES = ("active", "paused", "cancelled")
CANCEL_REASONS = ("price", "taste", "moved", "no_reason", "involuntary_payment_failure")
EVENT_TYPES = (
    "created",
    "paused",
    "resumed",
    "upgraded",
    "downgraded",
    "payment_failed",
    "payment_retried_ok",
    "cancelled",
)
PAYMENT_STATUSES = ("success", "failed", "retried_success")
PRODUCT_TYPES = ("capsule", "merch")
MARKETING_CHANNELS = (
    "paid_social",
    "influencer_code",
    "podcast_ads",
    "referral",
    "organic",
    "direct_unknown",
)
SALES_CHANNELS = ("online", "store")
MATCH_RULES = ("no_match", "exact_match", "normalized_match")
ATTRIBUTION_STATUSES = ("attributable", "ambiguous_shared_code", "unattributable")


def _foreign_key_checks(parent_table: str, *foreign_keys: str) -> list[Check]:
    """Build checks that each foreign key, given as `table.column`, references the ID of the raw `parent_table`."""
    return [
        References(*key.split("."), parent_table, get_id_column(parent_table))
        for key in foreign_keys
    ]


def _not_null_checks(table: str, columns: str) -> list[Check]:
    return [NotNull(table, column) for column in columns.split()]


SOURCE_CHECKS: list[Check] = [
    *[
        Unique(table, (get_id_column(table),))
        for table in RAW_SCHEMAS
        if table != "shop_order_lines"
    ],
    Unique("shop_order_lines", ("order_id", "product_sku")),
    *[NotNull(table, get_id_column(table)) for table in RAW_SCHEMAS],
    NotNull("customers", "email_raw"),
    *_foreign_key_checks(
        "customers",
        "subscriptions.customer_id",
        "shop_orders.customer_id",
        "machine_orders.customer_id",
        "marketing_touchpoints.customer_id",
    ),
    *_foreign_key_checks(
        "subscriptions",
        "subscription_events.subscription_id",
        "payments.subscription_id",
        "shipments.subscription_id",
    ),
    *_foreign_key_checks(
        "products",
        "shipments.capsule_sku",
        "shop_order_lines.product_sku",
        "products.replaced_by_sku",
    ),
    *_foreign_key_checks("stores", "customers.home_store_id", "shop_orders.store_id"),
    *_foreign_key_checks("shop_orders", "shop_order_lines.order_id"),
    *_foreign_key_checks("machines", "machine_orders.machine_model_id"),
    AcceptedValues("subscriptions", "plan", PLANS),
    AcceptedValues("subscriptions", "tier", TIERS),
    AcceptedValues("subscriptions", "status", SUBSCRIPTION_STATUSES),
    AcceptedValues("subscriptions", "cancel_reason", CANCEL_REASONS),
    AcceptedValues("subscription_events", "event_type", EVENT_TYPES),
    AcceptedValues("payments", "status", PAYMENT_STATUSES),
    AcceptedValues("products", "product_type", PRODUCT_TYPES),
    AcceptedValues("customers", "acquisition_channel", MARKETING_CHANNELS),
    AcceptedValues("marketing_touchpoints", "channel", MARKETING_CHANNELS),
]

_STAGED_UNIQUE_KEY_CHECKS = [
    Unique(
        table,
        ("order_line_id" if table == "shop_order_lines" else get_id_column(table),),
    )
    for table in RAW_SCHEMAS
]
_STAGED_ACCEPTED_VALUES_CHECKS = [
    *[check for check in SOURCE_CHECKS if isinstance(check, AcceptedValues)],
    *[
        AcceptedValues(table, "channel", (*SALES_CHANNELS, "unknown"))
        for table in ("shop_orders", "machine_orders")
    ],
]

# Checks use the raw column name for columns that staging only renames.
RAW_COLUMN_NAMES = {
    "subscriptions": {"current_plan": "plan"},
    "machines": {"list_price_eur": "price"},
}
STAGING_CHECKS: list[Check] = [
    *_STAGED_UNIQUE_KEY_CHECKS,
    *_STAGED_ACCEPTED_VALUES_CHECKS,
    *[check for check in SOURCE_CHECKS if isinstance(check, References)],
    *[
        NotNull(check.table, check.column)
        for check in _STAGED_UNIQUE_KEY_CHECKS + _STAGED_ACCEPTED_VALUES_CHECKS
        if check.column != "cancel_reason"
    ],
    *_not_null_checks("customers", "signup_date has_unknown_acquisition_channel"),
    *_not_null_checks("subscriptions", "customer_id is_involuntary_churn cohort_month"),
    *_not_null_checks("subscription_events", "subscription_id event_family"),
    *_not_null_checks("payments", "subscription_id is_collected"),
    *_not_null_checks("shipments", "subscription_id capsule_sku quantity"),
    *_not_null_checks("shop_orders", "is_identified_customer"),
    *_not_null_checks(
        "shop_order_lines", "order_id product_sku line_amount_eur was_consolidated"
    ),
    *_not_null_checks("machine_orders", "machine_model_id bundled_capsules_trial"),
    *_not_null_checks("marketing_touchpoints", "touchpoint_at"),
    *_not_null_checks("machines", "price"),
    *_not_null_checks("stores", "opening_date"),
]

# Maps the job name of each tested model to its `Warehouse` attribute.
TESTED_MODEL_ATTRIBUTES = {
    "resolve_identity": "matched_records",
    "sku_lineage": "lineage",
    "monthly_state": "state",
    "infer_price_list": "prices",
    "trial_conversions": "tracked_trials",
    "marketing_journeys": "placed_touches",
    **{mart: mart for mart in MARTS},
}

# Every customer key in a mart must exist in `customer_360`. A failure indicates a pipeline bug, not bad source data.
CUSTOMER_KEY_CHECKS: list[Check] = [
    References(mart, "customer_key", "customer_360", "customer_key")
    for mart in MARTS
    if mart != "customer_360"
]

MODEL_CHECKS: list[Check] = [
    *[
        check
        for name, mart in MARTS.items()
        for check in primary_key_checks(name, mart.key)
    ],
    *CUSTOMER_KEY_CHECKS,
    *primary_key_checks("resolve_identity", ("customer_id",)),
    *primary_key_checks("sku_lineage", ("product_sku",)),
    *primary_key_checks("infer_price_list", ("tier", "plan_at_month")),
    *primary_key_checks("monthly_state", ("subscription_id", "month_start")),
    *primary_key_checks("trial_conversions", ("order_id",)),
    *primary_key_checks("marketing_journeys", ("touchpoint_id",)),
    *_not_null_checks(
        "monthly_state", "plan_at_month age is_paused is_active_net is_dunning_month"
    ),
    *_not_null_checks(
        "trial_conversions", "customer_key is_trial_conversion was_already_subscriber"
    ),
    *_not_null_checks("marketing_journeys", "channel is_pre_conversion"),
    *_not_null_checks(
        "resolve_identity",
        "customer_key email_key match_rule is_duplicate_identity is_secondary_record",
    ),
    *_not_null_checks("sku_lineage", "canonical_sku version_number was_relaunched"),
    *_not_null_checks("infer_price_list", "monthly_price_eur"),
    *_not_null_checks(
        "subscription_months",
        "customer_key cohort_month age plan_at_month tier is_paused is_active_net",
    ),
    *_not_null_checks(
        "subscription_months",
        "is_dunning_month contracted_mrr_eur collected_eur recognized_eur",
    ),
    *_not_null_checks(
        "subscription_dim",
        "customer_key start_date cohort_month status tier had_welcome_discount gifted",
    ),
    *_not_null_checks(
        "subscription_dim", "is_involuntary_churn observed_days is_right_censored"
    ),
    *_not_null_checks(
        "shop_lines",
        "order_date channel canonical_sku quantity line_amount_eur order_total_eur",
    ),
    *_not_null_checks(
        "shipment_facts",
        "subscription_id customer_key ship_date capsule_sku canonical_sku quantity on_time",
    ),
    *_not_null_checks(
        "machine_order_facts",
        "order_date channel machine_model_id price_paid_eur list_price_eur discount_rate",
    ),
    *_not_null_checks(
        "machine_order_facts",
        "bundled_capsules_trial is_trial_conversion was_already_subscriber",
    ),
    *_not_null_checks(
        "attribution_facts",
        "channel touchpoint_at cost_eur weighted_cost_eur claim_weight attribution_status",
    ),
    *_not_null_checks(
        "customer_360",
        "first_signup_date record_count acquisition_channel lifetime_revenue_eur",
    ),
    *_foreign_key_checks(
        "customers", "resolve_identity.customer_key", "customer_360.customer_key"
    ),
    *_foreign_key_checks(
        "subscriptions",
        "monthly_state.subscription_id",
        "trial_conversions.subscription_id",
        "subscription_months.subscription_id",
        "shipment_facts.subscription_id",
        "machine_order_facts.subscription_id",
    ),
    *_foreign_key_checks(
        "products",
        "sku_lineage.canonical_sku",
        "shop_lines.product_sku",
        "shop_lines.canonical_sku",
        "shipment_facts.capsule_sku",
        "shipment_facts.canonical_sku",
    ),
    *_foreign_key_checks("shop_orders", "shop_lines.order_id"),
    *_foreign_key_checks("stores", "subscription_dim.home_store_id"),
    References("trial_conversions", "customer_key", "resolve_identity", "customer_key"),
    References(
        "marketing_journeys", "customer_key", "resolve_identity", "customer_key"
    ),
    AcceptedValues("resolve_identity", "match_rule", MATCH_RULES),
    AcceptedValues("monthly_state", "plan_at_month", PLANS),
    AcceptedValues("marketing_journeys", "channel", MARKETING_CHANNELS),
    AcceptedValues("subscription_months", "plan_at_month", PLANS),
    AcceptedValues("subscription_months", "tier", TIERS),
    AcceptedValues("subscription_dim", "status", SUBSCRIPTION_STATUSES),
    AcceptedValues("shop_lines", "channel", (*SALES_CHANNELS, "unknown")),
    AcceptedValues("machine_order_facts", "channel", SALES_CHANNELS),
    AcceptedValues("attribution_facts", "channel", MARKETING_CHANNELS),
    AcceptedValues("attribution_facts", "attribution_status", ATTRIBUTION_STATUSES),
    AcceptedValues("customer_360", "acquisition_channel", MARKETING_CHANNELS),
]
