"""Tests for paid media sales attribution, using synthetic records at both boundaries of the lookback window."""

from brewledger.plans.marketing import paid_media_sales
from tests.support import collect_sorted_tuples, write_raw

# Order amount in EUR by customer ID. Each customer orders once, on 2024-03-31. A2 is a duplicate record of A.
BUYERS = {"A2": 1, "B": 2, "C": 4, "D": 8, "E": 16, None: 32}
TOUCHPOINTS = [
    ("T1", "A", "podcast_ads", 2, "2024-03-01"),
    ("T2", "B", "podcast_ads", 5, "2024-02-29 23:59:59.999999"),
    ("T3", "C", "podcast_ads", 2, "2024-03-30"),
    *[("T4", "C", "Paid Social", 1, "2024-03-31 23:59:59.999999")] * 2,
    ("T5", "D", "paid_social", 7, "2024-04-01"),
    ("T6", "E", "podcast_ads", 4, "2024-03-21 12:00"),
    ("T7", "E", "paid_social", 1, "2024-03-21 12:00"),
    ("T8", "E", "organic", 0, "2024-03-30"),
    ("T9", None, "paid_social", 3, "2024-03-30"),
]


def test_order_is_attributed_to_customers_last_paid_touch_in_lookback_window(
    spark, tmp_path
):
    tables = {
        "customers": [
            (customer_id, "2024-01-01", None, None, f"{customer_id[0]}@x.example")
            for customer_id in ["A", *BUYERS]
            if customer_id
        ],
        "products": [("MUG", "merch", None, "2020-01-01", None, None, 1.0)],
        "shop_orders": [
            (f"O{amount}", customer_id, "2024-03-31", "web", None)
            for customer_id, amount in BUYERS.items()
        ],
        "shop_order_lines": [
            (f"O{amount}", "MUG", amount, 1.0) for amount in BUYERS.values()
        ],
        "marketing_touchpoints": [
            (*fields, None, cost, ts, False) for *fields, cost, ts in TOUCHPOINTS
        ],
    }
    assert collect_sorted_tuples(
        paid_media_sales(spark, write_raw(tmp_path, tables))
    ) == [
        ("paid_social", "2024-03-01", 3, 5, 2, 20, 5, 4),
        ("paid_social", "2024-04-01", 1, 7, 0, 0, None, 0),
        ("podcast_ads", "2024-02-01", 1, 5, 0, 0, None, 0),
        ("podcast_ads", "2024-03-01", 3, 8, 1, 1, 30, 0.125),
    ]
