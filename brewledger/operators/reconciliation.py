"""Reconciliation of raw table amounts against published revenue.

An *item* is a raw order line, a machine order, or one monthly allocation of a payment. Each is assigned the first
matching `outcome`, and only the two in `PUBLISHED_OUTCOMES` count towards revenue. An item's amount is stored as
`parts` / `parts_per_euro`, so that fractions such as a third of a payment stay exact.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    when,
    zeroifnull,
)

from brewledger.functions.columns import map_literals, alias_columns
from brewledger.functions.dates import Period
from brewledger.functions.money import exact, multiply_exact, money_sum
from brewledger.operators.billing import PLAN_MONTHS_LCM
from brewledger.operators.frames import cross_join_summary, disable_broadcast, union_all
from brewledger.operators.joins import lookup_join

PUBLISHED_OUTCOMES = ("anonymous", "identified")
ITEM_ID_COLUMNS = (
    "payment_id",
    "subscription_id",
    "order_id",
    "product_sku",
    "month_start",
)
SOURCE_TABLE_BY_CHANNEL = {
    "subscription": "payments",
    "online": "shop_order_lines",
    "store": "shop_order_lines",
    "machine": "machine_orders",
}
HALF_CENT = 0.005


def classify_unearned_payments(
    raw_payments: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return the `duplicate` and `not_collected` items. All duplicates of a payment are aggregated into one row."""
    amount_parts = multiply_exact("amount", lit(PLAN_MONTHS_LCM))
    duplicate_totals = raw_payments.groupBy("payment_id", "subscription_id").agg(
        *alias_columns(
            item_count=count("*") - 1,
            parts=exact(F.sum(amount_parts)) - F.min(amount_parts),
        )
    )
    duplicates = duplicate_totals.filter("item_count > 0").withColumn(
        "outcome", lit("duplicate")
    )
    uncollected = payments.filter("NOT is_collected").select(
        "payment_id",
        "subscription_id",
        *alias_columns(
            item_count=lit(1),
            parts=multiply_exact("amount_eur", lit(PLAN_MONTHS_LCM)),
            outcome=lit("not_collected"),
        ),
    )
    return _with_source_table(
        union_all([duplicates, uncollected]), "payments", PLAN_MONTHS_LCM
    )


def classify_payment_allocations(
    allocations: DataFrame,
    subscriptions: DataFrame,
    horizon: DataFrame,
    history: Period,
) -> DataFrame:
    """Classify collected `allocate_monthly_revenue` rows, which count only in elapsed months of their subscription."""
    lifetimes = subscriptions.select(
        "subscription_id", "cohort_month", "cancel_month", "customer_key"
    )
    month = col("month_start")
    exclusion_rules = {
        "unknown_subscription": isnull("cohort_month"),
        "outside_life": (month < col("cohort_month")) | (month > col("cancel_month")),
        "deferred": month > col("horizon_month"),
    }
    enriched = cross_join_summary(
        lookup_join(
            allocations.filter("is_collected"),
            disable_broadcast(lifetimes),
            "subscription_id",
        ),
        horizon,
    )
    return _with_source_table(
        _with_outcome(enriched, col("earned_parts"), exclusion_rules, history),
        "payments",
        PLAN_MONTHS_LCM,
    )


def classify_order_lines(
    raw_lines: DataFrame, orders: DataFrame, lineage: DataFrame, history: Period
) -> DataFrame:
    """Classify raw shop order lines, excluding those with an unknown order, product or sales channel from revenue."""
    headers = orders.select(
        "order_id", "channel", "customer_key", col("order_month").alias("month_start")
    )
    products = lineage.select("product_sku", "canonical_sku")
    enriched = lookup_join(
        lookup_join(raw_lines, disable_broadcast(headers), "order_id"),
        products,
        "product_sku",
    )
    exclusion_rules = {
        "unknown_order": isnull("month_start"),
        "unknown_product": isnull("canonical_sku"),
        "unknown_channel": col("channel") == "unknown",
    }
    return _with_source_table(
        _with_outcome(
            enriched, multiply_exact("unit_price", "quantity"), exclusion_rules, history
        ),
        "shop_order_lines",
    )


def classify_machine_sales(orders: DataFrame, history: Period) -> DataFrame:
    """Classify machine orders, which count towards revenue regardless of sales channel."""
    sales = orders.withColumnRenamed("order_month", "month_start")
    return _with_source_table(
        _with_outcome(sales, exact("price_paid_eur"), {}, history), "machine_orders"
    )


def filter_excluded_items(items: DataFrame) -> DataFrame:
    """Return the items excluded from published revenue, with their ids and amounts."""
    amount = (col("parts") / col("parts_per_euro")).cast("double").alias("amount_eur")
    return items.filter(~_is_published()).select(
        "table_name", *ITEM_ID_COLUMNS, "outcome", "item_count", amount
    )


def outcome_totals(items: DataFrame) -> DataFrame:
    """Sum `item_count` and the unrounded `amount_eur` per table and outcome."""
    amount = (F.sum("parts") / F.max("parts_per_euro")).cast("double")
    return items.groupBy("table_name", "outcome").agg(
        *alias_columns(item_count=F.sum("item_count"), amount_eur=amount)
    )


def reconcile_totals(
    outcomes: DataFrame,
    raw_tables: Mapping[str, DataFrame],
    revenue_by_channel: DataFrame,
) -> DataFrame:
    """Compare each table's raw total with its outcome totals, and its published items with published revenue.

    The marts round each row to the cent, so a table `is_balanced` if the resulting `rounding_eur` is at most half a
    cent per published item and its outcomes add up to the raw total.
    """
    amount_by_table = {
        "payments": exact("amount"),
        "shop_order_lines": multiply_exact("unit_price", "quantity"),
        "machine_orders": exact("price_paid"),
    }
    entries = union_all(
        [
            *(
                raw_tables[table].select(
                    *alias_columns(
                        table_name=lit(table), raw_eur=amount_by_table[table]
                    )
                )
                for table in amount_by_table
            ),
            outcomes,
            revenue_by_channel.select(
                map_literals("revenue_channel", SOURCE_TABLE_BY_CHANNEL).alias(
                    "table_name"
                ),
                "revenue_eur",
            ),
        ]
    )
    totals = entries.groupBy("table_name").agg(
        *alias_columns(
            raw_eur=money_sum("raw_eur"),
            accounted_eur=money_sum("amount_eur"),
            published_items=zeroifnull(F.sum(when(_is_published(), col("item_count")))),
            published_eur=money_sum(when(_is_published(), col("amount_eur"))),
            revenue_eur=money_sum("revenue_eur"),
        )
    )
    # Allow for floating-point error: the totals are doubles, with about 15 significant digits.
    tolerance = 1e-9 + 1e-14 * greatest(F.abs("raw_eur"), F.abs("published_eur"))
    rounding_diff = (exact("revenue_eur") - exact("published_eur")).cast("double")
    totals_match = F.abs(col("raw_eur") - col("accounted_eur")) <= HALF_CENT + tolerance
    is_within_rounding = (
        F.abs(rounding_diff) <= HALF_CENT * col("published_items") + tolerance
    )
    return totals.withColumns(
        {
            "rounding_eur": rounding_diff,
            "is_balanced": totals_match & is_within_rounding,
        }
    )


def _is_published() -> Column:
    return col("outcome").isin(*PUBLISHED_OUTCOMES)


def _with_outcome(
    df: DataFrame, parts: Column, exclusion_rules: Mapping[str, Column], history: Period
) -> DataFrame:
    """Assign each row its first matching outcome. Ids are set to null on published rows, which are the vast majority."""
    in_history = col("month_start").between(history.start.replace(day=1), history.end)
    rules = {
        **exclusion_rules,
        "outside_history": ~in_history,
        "anonymous": isnull("customer_key"),
    }
    outcome = coalesce(
        *(when(condition, name) for name, condition in rules.items()), lit("identified")
    )
    ids = {
        name: when(~_is_published(), col(name))
        for name in ITEM_ID_COLUMNS
        if name in df.columns
    }
    return df.withColumn("outcome", outcome).select(
        "outcome", *alias_columns(**ids, item_count=lit(1), parts=parts)
    )


def _with_source_table(
    items: DataFrame, table: str, parts_per_euro: int = 1
) -> DataFrame:
    return items.withColumns(
        {"table_name": lit(table), "parts_per_euro": lit(parts_per_euro)}
    )
