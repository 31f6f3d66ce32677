"""Tests for shop orders by day of the delivery cycle, using synthetic records at the cycle boundaries."""

import pytest

from brewledger.plans.demand import top_up_orders
from tests.support import collect_sorted_tuples, write_raw

# A2 is a duplicate of customer A, whose cycles last 35, 36 and 2 days. B's lasts 3 days, and X has no customer record.
DELIVERIES = {
    "A": ["2024-01-01", "2024-02-05", "2024-03-12"],
    "A2": ["2024-01-01", "2024-03-14"],
    "B": ["2024-01-01", "2024-01-04"],
    "X": ["2024-01-01", "2024-01-04"],
}
# Orders keyed by their amount in EUR.
ORDERS = {
    1: ("A", "2023-12-31"),
    2: ("A2", "2024-01-01"),
    4: ("A", "2024-02-04"),
    8: ("A", "2024-02-05"),
    16: ("A", "2024-03-13"),
    32: ("A", "2024-03-14"),
    64: ("B", "2024-01-02"),
    128: ("X", "2024-01-02"),
    256: (None, "2024-01-02"),
}


def test_orders_are_normalized_by_exposure_days_between_deliveries(spark, tmp_path):
    subscription_fields = (
        "monthly",
        "classic",
        "2024-01-01",
        "active",
        None,
        None,
        False,
        False,
    )
    tables = {
        "customers": [
            (customer_id, "2023-12-01", None, None, f"{customer_id[0]}@x.example")
            for customer_id in ("A", "A2", "B")
        ],
        "products": [("POD", "capsule", "mild", "2020-01-01", None, None, 1.0)],
        "subscriptions": [
            (customer_id, customer_id, *subscription_fields)
            for customer_id in DELIVERIES
        ],
        "shipments": [
            (customer_id + day, customer_id, day, "POD", 1, 1.0, True)
            for customer_id in DELIVERIES
            for day in DELIVERIES[customer_id]
        ],
        "shop_orders": [
            (f"O{amount_eur}", *order, "web", None)
            for amount_eur, order in ORDERS.items()
        ],
        "shop_order_lines": [
            (f"O{amount_eur}", "POD", 2, amount_eur / 2) for amount_eur in ORDERS
        ],
    }
    profile_rows = collect_sorted_tuples(
        top_up_orders(spark, write_raw(tmp_path, tables))
    )
    assert [row[:2] for row in profile_rows] == list(enumerate([3, 3, 2] + [1] * 32))
    assert [row for row in profile_rows if any(row[2:])] == [
        pytest.approx((0, 3, 1, 2, 2, 10 / 3)),
        pytest.approx((1, 3, 2, 4, 80, 20 / 3)),
        pytest.approx((34, 1, 1, 2, 4, 10)),
    ]
