"""Tests for revenue reconciliation and stocking rule backtests, using synthetic boundary cases."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pytest import approx

from brewledger.operators import demand, reconciliation, stocking
from brewledger.plans.revenue import revenue_reconciliation
from brewledger.sources.folders import VersionedOutput
from brewledger.sources.raw import read_raw
from tests.support import create_df, collect_sorted_tuples, write_raw


def make_subscription(
    subscription_id: str,
    customer_id: str,
    start_date: str,
    cancel_date: str | None = None,
) -> tuple:
    return (
        subscription_id,
        customer_id,
        "quarterly",
        "classic",
        start_date,
        "active",
        cancel_date,
        None,
        False,
        False,
    )


SUBSCRIPTIONS = [
    make_subscription("EARLY", "C", "2023-08-31"),
    make_subscription("ENDED", "GONE", "2024-01-15", "2024-02-01"),
    make_subscription("LATE", "C", "2024-05-31"),
]
TABLES = {
    "customers": [("C", "2023-01-01", None, None, None)],
    "subscriptions": SUBSCRIPTIONS,
    "subscription_events": [
        (row[0], row[0], "created", row[4], None, "quarterly") for row in SUBSCRIPTIONS
    ],
    "payments": [
        *((f"P-{row[0]}", row[0], row[4], 100.0, "success") for row in SUBSCRIPTIONS),
        *[("P-FAILED", "LATE", "2024-05-31", 7.0, "Success")] * 3,
        ("P-BEFORE", "LATE", "2024-04-30", 11.0, "retried_success"),
        ("P-LOST", "NOWHERE", "2024-04-30", -13.0, "success"),
    ],
    "products": [("A", "capsule", "a", "2020-01-01", None, None, 1.0)],
    "shop_orders": [
        ("FIRST", "C", "2023-09-01", "web", None),
        ("LAST", None, "2026-08-31T23:00", "store", None),
        ("AFTER", "C", "2026-09-01", "web", None),
        ("PHONE", "C", "2026-09-01", "phone", None),
    ],
    "shop_order_lines": [
        *[("FIRST", "A", 1, 0.502)] * 2,
        ("LAST", "A", -2, 1.5),
        ("AFTER", "A", 1, 4.0),
        ("PHONE", "A", 1, 5.0),
        ("PHONE", "?", 1, 6.0),
        ("NONE", "?", 1, 8.0),
    ],
    "machine_orders": [("M1", "C", "?", "2024-01-01", "phone", None, 99.0, False)],
}


@pytest.fixture(scope="module")
def reconciled(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("reconciled")
    return (
        revenue_reconciliation(spark, write_raw(root / "raw", TABLES), str(root)),
        root,
    )


def test_each_item_is_assigned_first_matching_outcome(reconciled):
    assert collect_sorted_tuples(reconciled[0]) == [
        ("machine_orders", "identified", 1, 99),
        ("payments", "anonymous", 2, approx(200 / 3)),
        ("payments", "deferred", 2, approx(200 / 3)),
        ("payments", "duplicate", 2, 14),
        ("payments", "identified", 3, 100),
        ("payments", "not_collected", 1, 7),
        ("payments", "outside_history", 1, approx(100 / 3)),
        ("payments", "outside_life", 2, approx(11 + 100 / 3)),
        ("payments", "unknown_subscription", 1, -13),
        ("shop_order_lines", "anonymous", 1, -3),
        ("shop_order_lines", "identified", 2, 1.004),
        ("shop_order_lines", "outside_history", 1, 4),
        ("shop_order_lines", "unknown_channel", 1, 5),
        ("shop_order_lines", "unknown_order", 1, 8),
        ("shop_order_lines", "unknown_product", 1, 6),
    ]


def test_publishes_excluded_items_and_rounding_differences(spark, reconciled):
    output_path = VersionedOutput(
        spark, f"{reconciled[1]}/revenue_reconciliation"
    ).current_path()
    excluded_df = spark.read.parquet(f"{output_path}/left_out")
    assert collect_sorted_tuples(excluded_df.agg(F.sum("item_count"))) == [(13,)]
    assert collect_sorted_tuples(
        excluded_df.filter("outcome = 'outside_life'"),
        "payment_id",
        "month_start",
        "amount_eur",
    ) == [
        ("P-BEFORE", "2024-04-01", 11),
        ("P-ENDED", "2024-03-01", approx(100 / 3)),
    ]
    assert collect_sorted_tuples(
        spark.read.json(f"{output_path}/balances"),
        "table_name",
        "raw_eur",
        "rounding_eur",
    ) == [
        ("machine_orders", 99, 0),
        ("payments", 319, approx(5 * (33.33 - 100 / 3))),
        ("shop_order_lines", 21.004, -0.004),
    ]


def test_table_is_unbalanced_if_items_are_missing_or_difference_exceeds_rounding(
    spark, reconciled
):
    outcomes_df, root = reconciled
    raw_tables = {table: read_raw(spark, f"{root}/raw", table) for table in TABLES}
    revenue_rows = [
        ("subscription", 166.65),
        ("online", 1.0),
        ("store", -3.0),
        ("machine", 99.01),
    ]
    revenue_df = create_df(
        spark, "revenue_channel string, revenue_eur double", revenue_rows
    )
    balances_df = reconciliation.reconcile_totals(
        outcomes_df.filter("outcome != 'duplicate'"), raw_tables, revenue_df
    )
    assert collect_sorted_tuples(balances_df.filter("is_balanced"), "table_name") == [
        ("shop_order_lines",)
    ]


def test_shortage_starts_when_cumulative_demand_exceeds_stock_and_ends_when_returns_restore_it(
    spark,
):
    units = {1: [2], 2: [10], 3: [6, 1e-7, 1, -2, 7], 4: [-30], 5: [-1], 6: [0]}
    rows = [
        ("a", date(2024, month, day), 0, x - 1, 1)
        for month in units
        for day, x in enumerate(units[month], 1)
    ]
    schema = "flavor string, demand_date date, shop_units bigint, corrected_units double, shipped_units bigint"
    daily_df = create_df(spark, schema, rows)
    backtest_df = stocking.backtest_stock(
        daily_df, demand.monthly_demand(daily_df, "seasonal_"), lookback_months=2
    )
    assert collect_sorted_tuples(backtest_df.drop("flavor", "demand_units")) == [
        ("2024-03-01", "mean", 6, 2, "2024-03-03", approx(6), 0, approx(50)),
        (
            "2024-03-01",
            "peak",
            10,
            1,
            "2024-03-05",
            approx(2),
            0,
            approx(100 * 10 / 12),
        ),
        ("2024-04-01", "mean", approx(11), 0, None, 0, approx(41), None),
        ("2024-04-01", "peak", approx(12), 0, None, 0, approx(42), None),
        ("2024-05-01", "mean", 0, 0, None, 0, 1, None),
        ("2024-05-01", "peak", approx(12), 0, None, 0, approx(13), None),
        ("2024-06-01", "mean", 0, 0, None, 0, 0, None),
        ("2024-06-01", "peak", 0, 0, None, 0, 0, None),
    ]
