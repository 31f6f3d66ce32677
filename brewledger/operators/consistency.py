"""Cross-table business rules for temporal consistency and completeness, which column-level checks cannot cover.

A record passes if its parent is missing or the parent's boundary date is null. Child tables that share a parent are
unioned first, so each parent is joined only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, greatest, lit, when

from brewledger.functions.columns import alias_columns
from brewledger.operators.frames import union_all
from brewledger.operators.joins import lookup_join
from brewledger.operators.quality import Tables

# Record ID column and date column for each staged table.
RECORD_ID_AND_DATE_COLUMNS = {
    "subscriptions": ("subscription_id", "start_date"),
    "subscription_events": ("event_id", "event_date"),
    "payments": ("payment_id", "payment_date"),
    "shipments": ("shipment_id", "ship_date"),
    "shop_orders": ("order_id", "order_date"),
    "shop_order_lines": ("order_line_id", "order_date"),
    "machine_orders": ("order_id", "order_date"),
    "marketing_touchpoints": ("touchpoint_id", "touchpoint_date"),
}


def find_consistency_violations(staged: Tables) -> DataFrame:
    """Return one row per rule and violating record, with the number of days the record is out of range."""
    rules = (
        after_cancellation,
        outside_catalog_life,
        before_store_opening,
        wrong_side_of_signup,
        empty_orders,
    )
    return union_all(rule(staged) for rule in rules)


def after_cancellation(staged: Tables) -> DataFrame:
    """Find events, payments and shipments dated after their subscription was cancelled."""
    child_tables = {
        name: staged[name] for name in ("subscription_events", "payments", "shipments")
    }
    records = _join_parent(child_tables, staged["subscriptions"], "subscription_id")
    return _rule_violations(
        records, lit("after_cancellation"), datediff("day", "cancel_date")
    )


def outside_catalog_life(staged: Tables) -> DataFrame:
    """Find order lines and shipments dated before their SKU was launched or after it was discontinued."""
    child_tables = {
        "shop_order_lines": staged["shop_order_lines"].join(
            staged["shop_orders"], "order_id"
        ),
        "shipments": staged["shipments"].withColumnRenamed(
            "capsule_sku", "product_sku"
        ),
    }
    days_off = greatest(
        datediff("launch_date", "day"), datediff("day", "discontinue_date")
    )
    return _rule_violations(
        _join_parent(child_tables, staged["products"], "product_sku"),
        lit("outside_catalog_life"),
        days_off,
    )


def before_store_opening(staged: Tables) -> DataFrame:
    """Find shop and machine orders dated before their store opened."""
    child_tables = {name: staged[name] for name in ("shop_orders", "machine_orders")}
    records = _join_parent(child_tables, staged["stores"], "store_id")
    return _rule_violations(
        records, lit("before_store_opening"), datediff("opening_date", "day")
    )


def wrong_side_of_signup(staged: Tables) -> DataFrame:
    """Find touches dated after, and subscriptions starting before, the signup date of their own customer record."""
    child_tables = {
        name: staged[name] for name in ("marketing_touchpoints", "subscriptions")
    }
    is_touch = col("table_name") == "marketing_touchpoints"
    days_since_signup = datediff("day", "signup_date")
    return _rule_violations(
        _join_parent(child_tables, staged["customers"], "customer_id"),
        when(is_touch, "touch_after_signup").otherwise("subscription_before_signup"),
        when(is_touch, days_since_signup).otherwise(-days_since_signup),
    )


def empty_orders(staged: Tables) -> DataFrame:
    """Find shop orders with no order lines."""
    unmatched = staged["shop_orders"].join(
        staged["shop_order_lines"], "order_id", "left_anti"
    )
    return unmatched.select(
        *alias_columns(
            rule_name=lit("empty_order"),
            table_name=lit("shop_orders"),
            record_id="order_id",
        )
    )


def _join_parent(child_tables: Tables, parent: DataFrame, join_key: str) -> DataFrame:
    def to_common_schema(name: str) -> DataFrame:
        id_col, date_col = RECORD_ID_AND_DATE_COLUMNS[name]
        return child_tables[name].select(
            join_key,
            *alias_columns(table_name=lit(name), record_id=id_col, day=date_col)
        )

    return lookup_join(
        union_all(map(to_common_schema, child_tables)), parent, join_key, how="inner"
    )


def _rule_violations(
    records: DataFrame, rule_name: Column, days_off: Column
) -> DataFrame:
    return records.filter(days_off > 0).select(
        rule_name.alias("rule_name"),
        "table_name",
        "record_id",
        days_off.alias("days_off"),
    )
