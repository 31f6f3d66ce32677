"""Generate small raw tables dominated by edge cases. All names, addresses and amounts are synthetic.

Covers orphaned foreign keys, unexpected categories, half-cent and negative amounts, events before a subscription starts
or after it is cancelled, dates outside the history window, ties, duplicate rows and cyclic SKU replacements.
"""

import random
from datetime import datetime, timedelta

Tables = dict[str, list[tuple]]

HISTORY_START = datetime(2023, 9, 1)
HISTORY_DAYS = 1096

EMAILS = [
    None,
    "",
    "  ",
    "no-at-sign",
    "@",
    "+@x",
    "a@b@c",
    "A@B",
    "ÑU@NB.example",
    " ñ.u+x@nimbus.example ",
]
MARKETING_CHANNELS = [
    "Paid-Social",
    " paid social ",
    "referral",
    "ORGANIC",
    "influencer_code",
    'tv, "late"',
    "",
    None,
]
SALES_CHANNELS = [" Online", "web", "STORE", "retail ", "phone", "", None]
CAMPAIGNS = [
    None,
    "",
    "SPRING",
    "INFL-",
    "INFL-A",
    "INFL-A-X",
    "INFL-A-Y",
    "INFL-A-Z-EXTRA",
    "INFL--X",
    "infl-A-X",
]
PLANS = ["monthly", "monthly", "quarterly", "annual", "weekly", None]
EVENT_TYPES = "created paused resumed upgraded downgraded payment_failed payment_retried_ok cancelled Paused".split()
AMOUNTS = [1.005, 2.675, 10.0, 10.01, 29.99, 100.0, 0.0, -0.125, 0.3333]
# Each store's first sale day, as an offset from HISTORY_START. S9 is not in the stores table.
FIRST_SALE_DAY_BY_STORE = {"S1": -20, "S2": 380, "S3": 20, "S9": 60, None: -20}

# SKU, product type, flavor, launch day, discontinue day, replacement SKU and list price.
CATALOG = [
    ("K1", "capsule", "dark", -50, 299, "K0", 4.0),
    ("K0", "capsule", "dark", 300, 619, "K7", 4.4),
    ("K7", "capsule", "dark", 640, None, None, 0.0),
    ("M2", "capsule", "mild, é", -50, 499, "M3", 4.0),
    ("M1", "capsule", "mild, é", -50, 499, "M3", 0.0),
    ("M3", "capsule", "mild, é", 1092, None, "GONE", 4.5),
    ("P1", "capsule", "plain", -50, None, None, 3.0),
    ("P2", "capsule", "nutty", -50, None, None, 3.0),
    ("W1", "capsule", "seasonal_winter", 90, 180, None, 5.0),
    ("N1", "capsule", "never_sold", 10, None, None, 5.0),
    ("N2", "capsule", None, 10, None, None, 5.0),
    ("G1", "merch", "plain", -50, None, "G2", 9.0),
    ("G2", "merch", None, -50, None, "G3", 9.0),
    ("G3", "Capsule", "mug", -50, None, "G2", 9.0),
    ("Y1", "capsule", "circular", -50, None, "Y2", 1.0),
    ("Y2", "capsule", "circular", -50, None, "Y1", 1.0),
    ("Z1", "capsule", "plain", -50, None, "Z1", 1.0),
]
SOLD_SKUS = [sku for sku, *_ in CATALOG if sku != "N1"] + ["UNLISTED"]
NUTTY_STOCKOUT_DAYS = range(700, 740)


class RandomValueGenerator(random.Random):
    """Random value helpers shared by the table generators."""

    def at(self, day: int | None) -> datetime | None:
        return (
            None
            if day is None
            else HISTORY_START
            + timedelta(days=day, hours=self.choice([0, 0, 0, 13, 23]))
        )

    def any_day(self) -> int:
        return self.randrange(-20, HISTORY_DAYS + 20)

    def customer(self) -> str | None:
        return self.choice([None, "C0", *[f"C{self.randrange(520)}"] * 5])

    def outlet(self, day: int = HISTORY_DAYS) -> tuple[str | None, str | None]:
        return self.choice(SALES_CHANNELS), self.choice(
            [
                store
                for store, first_day in FIRST_SALE_DAY_BY_STORE.items()
                if first_day <= day
            ]
        )

    def resent(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.sample(rows, len(rows) // 10) + rows[:1] * 50
        return self.sample(rows, len(rows))


def generate_edge_case_tables(seed: int = 7) -> Tables:
    """Generate rows for all twelve raw tables."""
    rng = RandomValueGenerator(seed)
    return (
        _generate_catalog_tables(rng)
        | _generate_customer_tables(rng)
        | _generate_subscription_tables(rng)
        | _generate_sales_tables(rng)
    )


def _generate_catalog_tables(rng: RandomValueGenerator) -> Tables:
    to_ts = rng.at
    return {
        "products": [
            (*product[:3], to_ts(product[3]), to_ts(product[4]), *product[5:])
            for product in CATALOG
        ],
        "machines": [
            ("A", 'The "A", large', to_ts(0), None, 80.0),
            ("LOAN", "Loan unit", to_ts(0), to_ts(9), 0.0),
        ],
        "stores": [
            ("S1", "Ñuria, Old Quay", to_ts(-500)),
            ("S2", "Lakeside", to_ts(400)),
            ("S3", "Lakeside", to_ts(2000)),
        ],
    }


def _generate_customer_tables(rng: RandomValueGenerator) -> Tables:
    choice, to_ts = rng.choice, rng.at
    customers, touchpoints = [], []
    for i in range(500):
        email = (
            choice(EMAILS)
            if i % 9 == 0
            else f"u.{i % 450}@{choice(['postbox', 'PostboxMail'])}.example"
        )
        signup_date = to_ts(choice([0, 0, 30, rng.any_day()]))
        customers.append(
            (
                f"C{i}",
                signup_date,
                choice(MARKETING_CHANNELS),
                choice(list(FIRST_SALE_DAY_BY_STORE)),
                email,
            )
        )
    for i, channel in enumerate(rng.choices(MARKETING_CHANNELS, k=4000)):
        cost = 0.0 if channel == "ORGANIC" else choice(AMOUNTS)
        touchpoint_at = to_ts(
            choice(
                [-30, -15, 3, 3, 3, 5, 39, 372, 505, 600, 860, 889, 1003, 1004, 1100]
            )
        )
        touchpoints.append(
            (
                f"T{i}",
                rng.customer(),
                channel,
                choice(CAMPAIGNS),
                cost,
                touchpoint_at,
                rng.random() < 0.3,
            )
        )
    # Customers whose journeys start late enough to fall in the holdout set.
    for i in range(10):
        customers.append((f"L{i}", to_ts(900), None, None, None))
        touchpoints.append(
            (
                f"L{i}",
                f"L{i}",
                choice(["referral", "billboard"]),
                None,
                1.0,
                to_ts(890),
                False,
            )
        )
    return {"customers": customers, "marketing_touchpoints": rng.resent(touchpoints)}


def _generate_subscription_tables(rng: RandomValueGenerator) -> Tables:
    choice, to_ts = rng.choice, rng.at
    start_days = {
        f"B{i}": choice([-15, 5, 40, 70, 100, 130, 160, 400, 890, 1010])
        for i in range(900)
    }

    def sample_subscription_day() -> tuple[str, int]:
        subscription_id = f"B{rng.randrange(930)}"
        return subscription_id, start_days.get(subscription_id, 0) + choice(
            [-40, 0, 0, 31, 31, 65, rng.randrange(120)]
        )

    subscriptions = []
    events = []
    payments = []
    shipments = []
    for subscription_id, start_day in start_days.items():
        plan_fields = (
            choice(PLANS[:-1]),
            choice(["classic", "decaf"] * 20 + [f"odd{rng.randrange(9)}"]),
            to_ts(start_day),
        )
        status = choice(["active", "paused", "cancelled", "Cancelled"])
        cancel_date = to_ts(
            choice(
                [
                    None,
                    None,
                    start_day - 40,
                    start_day - 1,
                    start_day + 45,
                    start_day + rng.randrange(200),
                ]
            )
        )
        cancel_reason = choice([None, "", "price", "involuntary_payment_failure"])
        promo_flags = rng.random() < 0.5, rng.random() < 0.1
        subscriptions.append(
            (
                subscription_id,
                f"C{rng.randrange(200, 520)}",
                *plan_fields,
                status,
                cancel_date,
                cancel_reason,
                *promo_flags,
            )
        )
        if rng.random() < 0.9:
            events.append(
                (
                    f"E{subscription_id}",
                    subscription_id,
                    "created",
                    to_ts(start_day),
                    None,
                    choice(PLANS),
                )
            )
    for i in range(2500):
        subscription_id, day = sample_subscription_day()
        events.append(
            (
                f"E{i}",
                subscription_id,
                choice(EVENT_TYPES),
                to_ts(day),
                choice(PLANS),
                choice(PLANS),
            )
        )
        subscription_id, day = choice(
            [(subscription_id, day), sample_subscription_day()]
        )
        status = choice(["success", "success", "retried_success", "failed", "Success"])
        payments.append((f"P{i}", subscription_id, to_ts(day), choice(AMOUNTS), status))
        subscription_id, day = sample_subscription_day()
        shipment_fields = (
            choice(SOLD_SKUS),
            choice([-1, 0, 3, 5]),
            choice(AMOUNTS),
            rng.random() < 0.9,
        )
        shipments.append(
            (
                f"D{i}",
                subscription_id,
                to_ts(choice([day, rng.any_day()])),
                *shipment_fields,
            )
        )
    return {
        "subscriptions": subscriptions,
        "subscription_events": rng.resent(events),
        "payments": rng.resent(payments),
        "shipments": shipments,
    }


def _generate_sales_tables(rng: RandomValueGenerator) -> Tables:
    choice, to_ts = rng.choice, rng.at
    order_days = {f"O{i}": rng.any_day() for i in range(3000)}
    order_lines = [
        (order_id, sku, choice([-2, 0, 1, 1, 2, 2, 3]), choice(AMOUNTS))
        for order_id, day in [*order_days.items(), ("O-UNKNOWN", 0)]
        for sku in rng.choices(SOLD_SKUS + ["P1", "P2"] * 6, k=choice([0, 1, 3, 6]))
        if not (sku == "P2" and day in NUTTY_STOCKOUT_DAYS)
    ]
    machine_orders = []
    for i in range(600):
        model_id, day = choice(["A", "LOAN", "?"]), choice(
            [-116, -115, -16, -15, 4, 5, 39, rng.any_day()]
        )
        purchase_fields = choice(AMOUNTS), rng.random() < 0.7
        machine_orders.append(
            (
                f"O{i}",
                rng.customer(),
                model_id,
                to_ts(day),
                *rng.outlet(),
                *purchase_fields,
            )
        )
    return {
        "shop_orders": [
            (order_id, rng.customer(), to_ts(day), *rng.outlet(day))
            for order_id, day in order_days.items()
        ],
        "shop_order_lines": rng.resent(order_lines),
        "machine_orders": machine_orders,
    }
