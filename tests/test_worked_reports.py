"""Test reports against hand-calculated results, using small synthetic datasets that cover boundary conditions."""

import math

import pytest
from pytest import approx

from brewledger.catalog import get_jobs
from brewledger.operators import demand, economics, retention
from brewledger.session import concurrently
from tests.business import build_business_tables
from tests.support import create_df, collect_sorted_tuples, write_raw


def make_subscription(
    subscription_id: str,
    customer_id: str,
    start_date: str,
    cancel_date: str | None = None,
    gifted: bool = False,
) -> tuple:
    return (
        subscription_id,
        customer_id,
        "monthly",
        "classic",
        start_date,
        "cancelled" if cancel_date else "active",
        cancel_date,
        None,
        False,
        gifted,
    )


def make_influencer_claim(
    touchpoint_id: str,
    customer_id: str | None,
    creator: str,
    cost: float,
    timestamp: str,
) -> tuple:
    return (
        touchpoint_id,
        customer_id,
        "influencer_code",
        f"INFL-X-{creator}",
        cost,
        timestamp,
        False,
    )


# A and A2 are duplicate records of one customer. Flavour x is unlisted on 2026-08-21 only, and "?" is an unknown product.
SHOP_TABLES = {
    "customers": [
        ("A", "2023-09-01", "organic", None, "a@x.example"),
        ("A2", "2024-01-01", "Referral", None, "A@x.example"),
        *(
            (
                customer_id,
                "2024-01-01",
                "organic" if customer_id == "D" else "referral",
                None,
                None,
            )
            for customer_id in "BCD"
        ),
    ],
    "products": [
        ("X", "capsule", "x", "2026-08-01", "2026-08-20", "X2", 2.0),
        ("X2", "capsule", "x", "2026-08-22", None, None, 2.0),
        ("MUG", "merch", None, "2020-01-01", None, None, 10.0),
    ],
    "stores": [
        ("OLD", "Oldtown", "2020-01-01"),
        ("NEW", "Newtown", "2023-10-05T09:00"),
    ],
    "shop_orders": [
        ("O0", None, "2023-09-05", "store", "NEW"),
        ("O1", "A", "2023-10-01T23:00", "store", "OLD"),
        ("O2", None, "2023-10-02", "boutique", "NEW"),
        ("O3", "GONE", "2024-01-01", "phone", "POPUP"),
        ("O4", "B", "2026-07-02T23:00", "web", None),
        ("O5", "A2", "2026-07-03", "web", None),
        ("O6", "D", "2026-08-06", "web", None),
        ("O7", "D", "2026-08-11", "web", None),
        ("O8", None, "2026-08-21", "web", None),
    ],
    "shop_order_lines": [
        *(
            (order_id, "MUG", units, 10.0)
            for order_id, units in {
                "O1": 1,
                "O2": 2,
                "O3": -1,
                "O4": 1,
                "O6": 1,
            }.items()
        ),
        *(
            (order_id, "X", units, 2.0)
            for order_id, units in {"O6": 3, "O7": 2, "O8": 1}.items()
        ),
        *(("O0", "?", 1, 99.0), ("O4", "?", 1, 5.0), ("O5", "MUG", 1, 0.0)),
    ],
    "subscriptions": [
        make_subscription("SA", "A2", "2026-08-31"),
        make_subscription("SB", "B", "2026-07-02", "2026-07-20", gifted=True),
        make_subscription("SG", "GONE", "2024-08-01"),
    ],
    "shipments": [
        ("H1", "SA", "2026-08-31T10:00", "X2", 2, 4.005, True),
        ("H2", "SG", "2024-08-31", "X", 2, 4.0, False),
        ("H3", "sa", "2026-08-31", "X", 9, 9.0, True),
        ("H4", "SA", "2026-08-31", "?", 9, 9.0, True),
        ("H5", "SB", "2026-08-01", "MUG", 1, 10.0, True),
    ],
    "payments": [("P1", "SA", "2026-08-31", 30.0, "success")],
    "machine_orders": [("M1", "B", "?", "2025-01-01", "web", None, 100.0, False)],
}
# The customer journey cutoff is 2026-05-31 (inclusive), and the last month of data is 2026-08.
MARKETING_TABLES = {
    "customers": [
        (customer_id, "2025-01-01", None, None, None) for customer_id in "PQRLN"
    ],
    "subscriptions": [
        make_subscription("SP", "P", "2025-08-31"),
        make_subscription("SQ", "Q", "2025-09-01"),
        make_subscription("SR", "R", "2025-07-01", "2026-07-31"),
        make_subscription("SL", "L", "2026-06-01"),
    ],
    "payments": [
        *(
            (payment_date, "SP", payment_date, 30.0, "success")
            for payment_date in ("2025-08-31", "2026-07-31", "2026-08-01")
        ),
        ("R", "SR", "2025-07-01", 20.0, "success"),
    ],
    "marketing_touchpoints": [
        make_influencer_claim("T1", "P", "ann", 6, "2025-08-31T09:00"),
        make_influencer_claim("T2", "P", "bob", 6, "2025-08-31T23:59"),
        make_influencer_claim("T3", "Q", "ann", 4, "2025-09-01T23:59"),
        make_influencer_claim("T4", "Q", "bob", 4, "2025-09-02"),
        make_influencer_claim("T5", "R", "ann", 5, "2025-06-01"),
        make_influencer_claim("T6", None, "bob", 5, "2026-05-31T23:59"),
        make_influencer_claim("T7", None, "bob", 7, "2026-06-01"),
        make_influencer_claim("T8", "L", "ann", 9, "2026-01-01"),
        ("T9", "N", "organic", None, 0, "2026-01-01", False),
        ("T0", None, None, None, 3, "2026-01-01", False),
    ],
    "machine_orders": [
        ("NEXT DAY", "P", "?", "2025-08-30", None, None, 100.0, True),
        ("DAY 120", "Q", "?", "2025-05-04", None, None, 100.0, True),
        ("DAY 121", "Q", "?", "2025-05-03", None, None, 100.0, True),
        ("SAME DAY", "R", "?", "2025-07-01", None, None, 100.0, True),
        ("ANONYMOUS", None, "?", "2025-07-01", None, None, 100.0, True),
        ("NO TRIAL", "L", "?", "2026-05-01", None, None, 40.0, False),
    ],
}
REPORT_CASES = [
    (
        SHOP_TABLES,
        "shipment_facts store_openings grain_check rfm_coverage catalog_coverage zero_runs",
    ),
    (SHOP_TABLES, "rf_matrix rfm_segments rfm_summary customer_value segment_outcomes"),
    (
        MARKETING_TABLES,
        "touch_summary shared_code_inflation attribution_gap creator_audit trial_summary",
    ),
    (
        build_business_tables(),
        "population_summary pause_rates treatment_ltv_cost retention_tail retention_spread",
    ),
    (build_business_tables(), "payment_gap_context credit_by_model"),
]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return a function that collects the selected columns (all by default) of a job's output as sorted tuples."""
    results = {}
    for tables, job_names in REPORT_CASES:
        data_dir = write_raw(tmp_path_factory.mktemp("worked"), tables)
        arrow_tables = concurrently(
            spark,
            lambda job_name: get_jobs()[job_name](spark, data_dir).toArrow(),
            job_names.split(),
        )
        results |= zip(job_names.split(), arrow_tables)
    return lambda job_name, *columns: collect_sorted_tuples(
        spark.createDataFrame(results[job_name]), *columns
    )


def test_store_openings_require_first_valid_sale_over_30_days_after_history_start(
    report,
):
    assert report("store_openings") == [
        ("NEW", "2023-10-02", "Newtown", "2023-10-05", -3),
        ("POPUP", "2024-01-01", None, None, None),
    ]


def test_order_totals_include_unknown_products_and_repeat_per_line(report):
    assert report("grain_check") == [(9, 8, 52, 52 + 5, 57 + 16, 73 / 52, 1)]


def test_rfm_coverage_counts_unmatched_customer_as_identified(report):
    group_totals = [
        ("online", False, 1, 2),
        ("online", True, 4, 30),
        ("store", False, 1, 20),
        ("store", True, 1, 10),
    ]
    expected = [
        (*row, 100 * row[2] / 8, 100 * row[3] / 52)
        for row in [*group_totals, ("unknown", True, 1, -10)]
    ]
    assert report("rfm_coverage") == list(map(approx, expected))


def test_catalog_coverage_includes_unlisted_sales_and_limits_dispersion_to_last_two_years(
    report,
):
    variance = (3**2 + 2**2 + 1**2 + 2**2 - 8**2 / 730) / 729
    assert report("catalog_coverage") == [
        approx(("x", 30, 3, 27, 6, 4, 60, variance / (8 / 730)))
    ]


def test_zero_sales_runs_require_five_days_and_end_when_flavor_is_delisted(report):
    assert report("zero_runs") == [
        ("x", "2026-08-01", "2026-08-05", 5, 0, 3),
        ("x", "2026-08-12", "2026-08-20", 9, 2 / 30, 2),
        ("x", "2026-08-22", "2026-08-31", 10, 3 / 30, 1),
    ]


def test_rfm_assigns_three_customers_to_distinct_cells_and_segments(report):
    populated_cells = {(1, 2): (1, 15), (2, 5): (1, 10), (4, 5): (1, 20)}
    expected_cells = [
        (r, f, *populated_cells.get((r, f), (None, None)))
        for r in range(1, 6)
        for f in range(1, 6)
    ]
    assert report("rf_matrix") == expected_cells
    metric_columns = "median_recency_days subscriber_pct active_subscriber_pct machine_buyer_pct mean_lifetime_eur"
    assert report("rfm_segments", "segment", *metric_columns.split()) == [
        ("at_risk", 59, 100, 100, 0, 30 + 10),
        ("champions", 20, 0, 0, 0, 20),
        ("lost", 60, 100, 0, 100, 100 + 10),
    ]
    assert report("rfm_summary")[-1] == approx(
        ("spend_eur", 3, 15, 5, 10, 12.5, 15, 17.5, 20)
    )


def test_customer_value_groups_by_first_channel_and_includes_non_buyers(report):
    spread_pct = approx(100 * (55 / 30 - 1))
    assert report("customer_value") == [
        ("organic", 2, 50, 30, 15, 15, 0, spread_pct),
        ("referral", 2, 50, 55, 0, 5, 50, spread_pct),
    ]


def test_follow_up_window_starts_day_after_segmentation(report):
    assert report("segment_outcomes") == [
        ("at_risk", 1, 1, 100, 0, 1, 1, 100),
        ("loyal", 1, 0, 0, 0, 0, 0, None),
    ]


def test_touchpoint_totals_reconcile_by_channel_and_status(report):
    assert report("touch_summary") == [
        ("channel", "direct_unknown", 1, 1, 0, 3, 3, 3),
        ("channel", "influencer_code", 8, 2, 4, 46, 40, 46 / 8),
        ("channel", "organic", 1, 0, 1, 0, 0, 0),
        ("status", "ambiguous_shared_code", 2, 0, 1, 12, 6, 6),
        ("status", "attributable", 5, 0, 4, 22, 22, 4.4),
        ("status", "unattributable", 3, 3, 0, 15, 15, 5),
    ]


def test_shared_code_requires_same_day_claims(report):
    assert report("shared_code_inflation") == [
        approx(("X", creator, 3, 1, 15, 12, 3, 10, 2)) for creator in ("ann", "bob")
    ]


def test_loaded_cac_includes_orphan_touchpoints_through_cutoff(report):
    assert report("attribution_gap") == [
        ("direct_unknown", 1, 1, 100, 0, 3, 3, True, None, None, None),
        approx(
            (
                "influencer_code",
                6,
                1,
                100 / 6,
                19,
                5,
                24,
                True,
                19 / 3,
                24 / 3,
                100 * 5 / 19,
            )
        ),
        ("organic", 1, 0, 0, 0, 0, 0, False, None, None, None),
    ]


def test_creator_audit_evaluates_subscribers_with_full_year_of_history(report):
    assert report("creator_audit") == [
        ("ann", 3, 12, 3, 2, 1, 50, (60 + 20) / 2),
        ("bob", 3, 12, 1, 1, 1, 100, 60),
    ]


def test_trial_conversion_window_spans_days_1_to_120(report):
    assert report("trial_summary") == [
        approx((6, 5, 90, 0, 1, 2, 1, 0, 0, 1, 12.9, 60.5, 108.1))
    ]


def test_observation_period_ends_at_cancellation_or_end_of_history(report):
    assert report("population_summary") == [
        approx(("discounted", 30, 6, 24, (6 * 25 + 24 * 294) / 30, 100 * 30 / 65)),
        approx(("gifted", 5, 5, 0, 87, 100 * 5 / 65)),
        approx(("plain", 30, 4, 26, (3 * 56 + 237 + 26 * 294) / 30, 100 * 30 / 65)),
    ]


def test_pause_rates_by_age_exclude_gifts_and_churn_months(report):
    monthly_gross = 51 * 30 - 6
    total_gross = 520 * 30 - 3 * 6
    assert [row for row in report("pause_rates") if row[3]] == [
        approx(("age", 3, 51, 4, 4, 400 / 51, 120, 12_000 / monthly_gross)),
        approx(("age", 4, 51, 4, 4, 400 / 51, 120, 12_000 / monthly_gross)),
        approx(
            ("calendar_month", 2, 51 + 5, 4, 4, 400 / 56, 120, 12_000 / monthly_gross)
        ),
        approx(("calendar_month", 3, 51, 4, 4, 400 / 51, 120, 12_000 / monthly_gross)),
        approx(("overall", 0, 520 + 10, 8, 4, 800 / 530, 240, 24_000 / total_gross)),
    ]


def test_discount_ltv_cost_uses_gap_between_projected_retention_curves(report):
    def project_lifetime_months(curve: list[float], tail_hazard: float) -> float:
        return sum(curve) + sum(
            curve[-1] * (1 - tail_hazard) ** age for age in range(1, 27)
        )

    discounted_months = project_lifetime_months([1, *[24 / 30] * 9], 0.001)
    control_months = project_lifetime_months(
        [1, 1, *[27 / 30] * 6, *[26 / 30] * 2], 1 / 27 / 6
    )
    # Of 520 active months, 30 are at half price, 24 unpaid, 8 paused and 3 on the quarterly plan.
    arpu = (520 * 30 - 30 * 15 - 24 * 30 - 8 * 30 - 3 * 6) / 520
    gap_months = control_months - discounted_months
    assert report("treatment_ltv_cost") == [
        approx(
            (
                discounted_months,
                control_months,
                gap_months,
                arpu,
                30,
                gap_months * arpu,
                30 * gap_months * arpu,
            )
        )
    ]


def test_retention_tail_hazard_and_range_by_age(report):
    changes_pp = [None, -10, -5, 0, 0, 0, 0, 0, -100 / 60, 0]
    expected = [
        approx((age, 1, change_pp, 1 / 51 / 6))
        for age, change_pp in enumerate(changes_pp)
    ]
    assert (
        report("retention_tail", "age", "cohort_count", "change_pp", "tail_hazard")
        == expected
    )
    assert report("retention_spread")[:3] == [
        (0, 2, "influencer_code", "influencer_code", 0),
        approx((1, 2, "influencer_code", "referral", 20)),
        approx((2, 2, "influencer_code", "referral", 10)),
    ]


def test_retention_curve_rises_when_low_retention_cohort_is_censored_and_excludes_cohorts_under_ten(
    spark,
):
    cohorts = {"2024-01-01": [10, 9, 9], "2024-02-01": [10, 1], "2024-03-01": [9, 9, 0]}
    rows = [
        (month, age, retained)
        for month, counts in cohorts.items()
        for age, retained in enumerate(counts)
    ]
    curve_df = retention.retention_curve(
        create_df(spark, "cohort_month date, age int, retained bigint", rows)
    )
    assert collect_sorted_tuples(
        curve_df, "age", "cohort_count", "retention", "is_rising", "tail_hazard"
    ) == [
        approx((*row, (0.5 - 0.8) / 2))
        for row in [(0, 2, 1, False), (1, 2, 0.5, False), (2, 1, 0.9, True)]
    ]


def test_payment_gap_month_is_compared_with_two_months_before_and_after(report):
    neighbor_mean = (50 * 30 / 51 + 3 * 30) / 4
    columns = "gap_month drop_pct collected_per_active neighbors_collected_per_active february_payments_per_active"
    expected = ("2026-06-01", 100 * 24 / 51, 27 * 30 / 51, neighbor_mean, 1)
    assert report("payment_gap_context", *columns.split()) == [approx(expected)]


def test_attribution_credit_differs_most_between_first_and_last_touch(report):
    assert report("credit_by_model") == [
        approx(("influencer_code", 20, 20, 40, 30, 100 / 3, 20)),
        approx(("referral", 20, 80, 60, 70, 200 / 3, 20)),
    ]


def test_ltv_drivers_decompose_gap_for_priced_channels_only(spark):
    rows = [
        ("b", True, 10, 40),
        ("a", True, 40, 10),
        ("c", True, 5, 20),
        ("free", False, 99, 99),
        ("nil", True, 0, 1),
    ]
    channels_df = create_df(
        spark,
        "channel string, is_priced boolean, arpu_eur double, expected_months double",
        rows,
    )
    channels_df = channels_df.selectExpr(
        "*", "arpu_eur * expected_months AS ltv_projected_eur"
    )
    assert collect_sorted_tuples(economics.ltv_drivers(channels_df)) == [
        approx(("arpu_eur", 7, "a", "c", math.log(8), 150)),
        approx(("expected_months", 3, "a", "c", math.log(1 / 2), -50)),
        approx(("ltv_projected_eur", 3, "a", "c", math.log(4), 100)),
    ]
    assert (
        collect_sorted_tuples(
            economics.ltv_drivers(channels_df.filter("channel < 'c'")), "gap_share_pct"
        )
        == [(None,)] * 3
    )
    assert (
        collect_sorted_tuples(
            economics.ltv_drivers(channels_df.filter("channel > 'c'"))
        )
        == []
    )


def test_ltv_ranking_gives_ties_same_rank_and_leaves_nulls_unranked(spark):
    rows = [("a", 300, None), ("b", 300, 10), ("c", 200, 20)]
    ltv_df = create_df(
        spark, "channel string, ltv_projected_eur double, ltv_mature_eur double", rows
    )
    ranks = collect_sorted_tuples(
        retention.ltv_ranking(ltv_df, ["channel"]),
        "channel",
        "projected_rank",
        "mature_rank",
        "spread_pct",
    )
    assert ranks == [("a", 1, None, 50), ("b", 1, 2, 50), ("c", 3, 1, 50)]


def test_stockout_months_require_correction_above_five_basis_points(spark):
    rows = [
        ("2024-01-01", 5000, 5004.9),
        ("2024-01-01", 5000, 5000),
        ("2024-02-01", 10_000, 10_005.1),
    ]
    months_df = demand.stockout_months(
        create_df(spark, "month_start date, units_observed bigint, units double", rows)
    )
    assert collect_sorted_tuples(months_df, "month_start", "correction_pct") == [
        ("2024-02-01", approx(0.051))
    ]
