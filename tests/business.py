"""Synthetic business data that is small and regular enough to compute every expected value by hand.

Sixty paid subscriptions start on 2025-11-10 on the monthly plan at 30 euros. The history ends in August 2026, at a
subscription age of 9 months. S00 to S29 have the welcome discount.

    S00-S05  cancel at age 1, S00 to S02 due to failed payments            S40-S43  pause from age 3 until age 5
    S30-S32  cancel at age 2                                               S50      is quarterly at ages 3 to 5,
    G0-G4    are gifts and end at age 3                                             and cancels at age 8

The month-end counts of active paid subscriptions are therefore 60, 54, 51, 51, 51, 51, 51, 51, 50 and 50. The June 2026
payments for S06 to S29 are missing.
"""

from datetime import date, timedelta

MONTHS = ["2025-11", "2025-12", *(f"2026-{month:02}" for month in range(1, 9))]
LAST_AGE_BY_SUBSCRIPTION = {
    **dict.fromkeys(range(6), 1),
    **dict.fromkeys(range(30, 33), 2),
    50: 8,
}
SHOP_DAYS = [date(2026, 5, 4) + timedelta(day) for day in range(120)]
STOCKOUT_DAYS = SHOP_DAYS[50:62]


def build_business_tables() -> dict[str, list[tuple]]:
    channels = {
        f"C{n:02}": "referral" if n < 30 else "influencer_code" for n in range(60)
    } | {"SHOPPER": "organic"}
    gift_subscriptions = [
        (
            f"G{n}",
            "C59",
            "monthly",
            "gift",
            "2025-11-10",
            "cancelled",
            "2026-02-05",
            "moved",
            False,
            True,
        )
        for n in range(5)
    ]
    return {
        "customers": [
            (name, "2025-11-10", channel, None, f"{name}@x.example")
            for name, channel in channels.items()
        ],
        "subscriptions": [*map(_make_subscription, range(60)), *gift_subscriptions],
        "subscription_events": [
            (f"E{i:03}", *event) for i, event in enumerate(_make_events())
        ],
        "payments": [payment for n in range(60) for payment in _make_payments(n)],
        "marketing_touchpoints": [
            (f"T{i:03}", *touchpoint)
            for i, touchpoint in enumerate(_make_touchpoints())
        ],
        "products": [
            (flavor, "capsule", flavor, SHOP_DAYS[0].isoformat(), None, None, 2.0)
            for flavor in "AB"
        ],
        "stores": [("NORTH", "Northtown", "2020-01-01")],
        "shop_orders": [
            (f"{day}/{n}", "SHOPPER", str(day), "store", "NORTH")
            for day in SHOP_DAYS
            for n in range(2)
        ],
        "shop_order_lines": [
            (f"{day}/{n}", flavor, 3, 2.0)
            for day in SHOP_DAYS
            for n in range(2)
            for flavor in ("B" if day in STOCKOUT_DAYS else "AB")
        ],
    }


def _make_subscription(n: int) -> tuple:
    reason = "involuntary_payment_failure" if n < 3 else "price"
    status_fields = (
        ("cancelled", f"{MONTHS[LAST_AGE_BY_SUBSCRIPTION[n]]}-05", reason)
        if n in LAST_AGE_BY_SUBSCRIPTION
        else ("active", None, None)
    )
    return (
        f"S{n:02}",
        f"C{n:02}",
        "monthly",
        "classic",
        "2025-11-10",
        *status_fields,
        n < 30,
        False,
    )


def _make_events() -> list[tuple]:
    return [
        *((f"S{n:02}", "created", "2025-11-10", None, "monthly") for n in range(60)),
        *((f"S{n}", "paused", "2026-02-01", None, None) for n in range(40, 44)),
        *((f"S{n}", "resumed", "2026-04-01", None, None) for n in range(40, 44)),
        ("S50", "upgraded", "2026-02-01", "monthly", "quarterly"),
        ("S50", "downgraded", "2026-05-01", "quarterly", "monthly"),
    ]


def _make_payments(n: int) -> list[tuple]:
    amount_by_age = dict.fromkeys(range(LAST_AGE_BY_SUBSCRIPTION.get(n, 10)), 30.0)
    if n < 30:
        amount_by_age |= {0: 15.0, 7: None}
    if 40 <= n < 44:
        amount_by_age |= {3: None, 4: None}
    if n == 50:
        amount_by_age |= {3: 72.0, 4: None, 5: None}
    return [
        (f"P{n}/{age}", f"S{n:02}", f"{MONTHS[age]}-10", eur, "success")
        for age, eur in amount_by_age.items()
        if eur
    ]


def _make_touchpoints() -> list[tuple]:
    """Build referrals (C00-C39, 10 euros each), later influencer touchpoints (C30-C49, 5 each) and 100 unattributed euros."""
    return [
        *(
            (f"C{n:02}", "referral", None, 10.0, "2025-11-01T10:00", True)
            for n in range(40)
        ),
        *(
            (
                f"C{n}",
                "influencer_code",
                "INFL-CODE-MADEUP",
                5.0,
                "2025-11-10T23:59",
                True,
            )
            for n in range(30, 50)
        ),
        *[(None, "referral", None, 5.0, "2025-11-02T10:00", False)] * 20,
    ]
