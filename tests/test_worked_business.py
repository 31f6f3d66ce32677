"""Tests that check analyses of the `tests.business` dataset against hand-calculated values."""

import pytest
from pytest import approx

from brewledger.catalog import get_jobs
from brewledger.operators import (
    attribution,
    lifecycle,
    recurring,
    retention,
    treatment,
    trials,
)
from brewledger.operators.retention import exclude_gifts
from brewledger.plans.insights import ECONOMICS_AND_SHOP_MODELS, Insights
from brewledger.session import concurrently
from brewledger.sources.folders import VersionedOutput
from tests.business import build_business_tables
from tests.support import collect_records, collect_sorted_tuples, write_raw

ACTIVE_COUNTS = [60, 54, 51, 51, 51, 51, 51, 51, 50, 50]
PAUSED_AGES, QUARTERLY_AGES = (3, 4), (3, 4, 5)
GROSS_MRR = [
    30 * active - 6 * (age in QUARTERLY_AGES)
    for age, active in enumerate(ACTIVE_COUNTS)
]
BILLABLE_MRR = [
    gross - 4 * 30 * (age in PAUSED_AGES) for age, gross in enumerate(GROSS_MRR)
]
SIDE_OUTPUT_JOBS = (
    "journey_paths",
    "rfm_scores",
    "subscriber_analysis",
    "churn_model",
    "pause_spells",
)


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    return write_raw(tmp_path_factory.mktemp("business"), build_business_tables())


@pytest.fixture(scope="module")
def business(spark, tables) -> Insights:
    return Insights(spark, tables, keep=ECONOMICS_AND_SHOP_MODELS)


@pytest.fixture(scope="module")
def published(spark, tables, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("published"))
    concurrently(
        spark,
        lambda job_name: get_jobs()[job_name](spark, tables, output_dir),
        SIDE_OUTPUT_JOBS,
    )
    return lambda name, subdir="": spark.read.json(
        f"{VersionedOutput(spark, f'{output_dir}/{name}').current_path()}/{subdir}"
    )


def test_compares_retention_with_and_without_pauses_gifts_and_discount(business):
    curves_df = retention.compare_retention(
        trials.with_trial_flag(business.panel, business.machine_trials)
    )
    assert collect_sorted_tuples(
        curves_df.filter("age = 3"),
        "comparison",
        "retention_a",
        "retention_b",
        "gap_pp",
    ) == [
        approx(("discount", 24 / 30, 27 / 30, -10)),
        approx(("gift", 0, 51 / 60, -85)),
        ("machine", None, 51 / 60, None),
        approx(("pauses", 47 / 60, 51 / 60, -400 / 60)),
    ]


def test_revenue_retention_splits_into_plan_mix_and_pauses(business):
    curves_df = retention.revenue_retention(exclude_gifts(business.panel))
    assert collect_sorted_tuples(
        curves_df, "age", "logo_pct", "gross_pct", "billable_pct", "pause_share_pct"
    ) == [
        approx(
            (
                age,
                ACTIVE_COUNTS[age] / 0.6,
                GROSS_MRR[age] / 18,
                BILLABLE_MRR[age] / 18,
                100 * 240 / 258,
            )
        )
        for age in range(10)
    ]


def test_survival_outlook_extrapolates_curve_from_cutoff(business):
    outlook_df = retention.survival_outlook(
        exclude_gifts(business.spine), business.settings.survival_cutoff
    )
    survival_ratio = (1 - (6 / 60 + 3 / 54 + 0) / 3) ** 6
    assert (
        collect_sorted_tuples(outlook_df.drop("subscription_id"))
        == [approx((3, 0.85, 0.85 * survival_ratio, survival_ratio))] * 51
    )


def test_discount_pulls_churn_forward_and_halves_first_month_revenue(business):
    effect_df = treatment.effect_by_age(exclude_gifts(business.panel)).filter("age < 3")
    assert collect_sorted_tuples(
        effect_df,
        "age",
        "treated_hazard",
        "control_hazard",
        "excess_churn",
        "recognized_gap_pct",
    ) == [
        (0, 0, 0, 0, -50),
        (1, 6 / 24, 0, 6, 0),
        (2, 0, 3 / 27, -3, 0),
    ]
    assert collect_sorted_tuples(effect_df, "spike_pct") == [(100 * (6 - 3) / 30,)] * 3


def test_plan_transitions_and_post_downgrade_hazard(business):
    assert collect_sorted_tuples(lifecycle.plan_transitions(business.panel)) == [
        ("downgrade", "quarterly", "monthly", 1, 1, 24, 30, 3, 1),
        ("upgrade", "monthly", "quarterly", 1, 1, 30, 24, 1, 3),
    ]
    assert collect_sorted_tuples(
        lifecycle.post_event_hazard(exclude_gifts(business.state))
    ) == [
        ("after_downgrade", 6, 2, 1, 0.5),
        ("never_downgraded", 6, 3 * 50, 0, 0),
    ]


def test_mrr_bridge_assigns_each_change_to_one_movement_type(business):
    bridge_rows = collect_records(
        recurring.mrr_bridge(business.panel).orderBy("month_start")
    )
    assert [row["closing_mrr_eur"] for row in bridge_rows] == BILLABLE_MRR
    assert [row["opening_mrr_eur"] for row in bridge_rows] == [0, *BILLABLE_MRR[:-1]]
    assert [
        {
            movement: row[movement]
            for movement in recurring.MRR_MOVEMENTS
            if row[movement]
        }
        for row in bridge_rows
    ] == [
        *({"new_eur": 1800}, {"churned_eur": -180}, {"churned_eur": -90}),
        *({"paused_eur": -120, "contraction_eur": -6}, {}, {"resumed_eur": 120}),
        *({"expansion_eur": 6}, {}, {"churned_eur": -30}, {}),
    ]
    monthly_plan_months = sum(ACTIVE_COUNTS) - 3
    expected_by_plan = [
        approx(
            (
                "monthly",
                monthly_plan_months,
                60,
                30 * (monthly_plan_months - 8) / monthly_plan_months,
            )
        ),
        ("quarterly", 3, 1, 24),
    ]
    assert (
        collect_sorted_tuples(recurring.mrr_by_plan(business.panel)) == expected_by_plan
    )


def test_payment_gap_month_has_lower_cash_ratio_than_discount_month(business):
    lowest_months_df = business.payment_gap.filter("low_rank <= 2")
    assert collect_sorted_tuples(
        lowest_months_df,
        "low_rank",
        "month_start",
        "cash_ratio",
        "median_ratio",
        "is_payment_gap_month",
    ) == [
        (1, "2026-06-01", 27 / 51, 1, True),
        (2, "2025-11-01", 0.75, 1, False),
    ]


def test_attribution_credits_touchpoint_on_subscription_start_date(business):
    assert collect_sorted_tuples(
        attribution.heuristic_credit(business.channel_totals),
        "channel",
        "model",
        "credit_pct",
    ) == [
        *(
            ("influencer_code", "first_touch", 20),
            ("influencer_code", "last_touch", 40),
        ),
        *(("influencer_code", "linear", 30), ("referral", "first_touch", 80)),
        *(("referral", "last_touch", 60), ("referral", "linear", 70)),
    ]


def compute_lifetime_value(
    active_counts: list[int], revenue: float, tail_hazard: float
) -> float:
    projected_counts = [
        *active_counts,
        *(active_counts[-1] * (1 - tail_hazard) ** month for month in range(1, 27)),
    ]
    return revenue / sum(active_counts) * sum(projected_counts) / active_counts[0]


def test_blended_economics_and_opportunity_sizes(business):
    referral_ltv = compute_lifetime_value(
        [30, *[24] * 9], 30 * 15 + 24 * 8 * 30, tail_hazard=0.001
    )
    influencer_ltv = compute_lifetime_value(
        [30, 30, *[27] * 6, 26, 26], (274 - 8) * 30 - 18, tail_hazard=1 / 27 / 6
    )
    # Removal effects are 40 of 50 conversions for referral and 20 for influencer, so credit is split 2:1.
    blended_ltv = (2 * referral_ltv + influencer_ltv) / 3
    payback_months = 500 / (50 * 2 / 3) / (6210 / 246)
    marketing_intensity_pct = 100 * 600 / (6210 + 7962 + 6 * (480 - 24))
    assert collect_sorted_tuples(business.blended_economics) == [
        approx(
            (
                60,
                50,
                100 / 6,
                25,
                10,
                10,
                0,
                blended_ltv,
                blended_ltv / 10,
                payback_months,
                "referral",
                True,
                marketing_intensity_pct,
            )
        )
    ]
    opportunity_sizes = dict(
        collect_sorted_tuples(business.opportunity_sizes, "figure_id", "figure_value")
    )
    expected = {
        "involuntary_value_year": blended_ltv,
        "stockout_value_year": 12 * 12 / 3,
        "recoverable_value_year": blended_ltv + 48,
        "champions_not_subscribed": 0,
        "referral_extra_cost": (15 - 10) * 50 * 2 / 3,
        "influencer_ltv_gap": 0,
    }
    assert {
        figure_id: opportunity_sizes[figure_id] for figure_id in expected
    } == approx(expected)


def test_detects_store_level_stockout(spark, tables):
    stockouts_df = get_jobs()["store_stockouts"](spark, tables).drop("p_adjusted")
    assert collect_sorted_tuples(stockouts_df) == [
        ("NORTH", "A", "2026-06-23", "2026-07-04", 90, 24, 72, True)
    ]


def test_jobs_publish_side_outputs(published):
    assert collect_sorted_tuples(
        published("path_lengths"), "path_length", "paths", "mean_path_length"
    ) == [(1, 40, 1.2), (2, 10, 1.2)]
    assert collect_sorted_tuples(
        published("pause_outcomes"), "outcome", "spells", "mean_pause_days"
    ) == [("resumed", 4, 59)]
    assert collect_sorted_tuples(
        published("rfm_bands"), "measure", "score", "people", "lowest"
    ) == [
        ("order_count", 5, 1, 240),
        ("recency_days", 1, 1, 0),
        ("spend_eur", 5, 1, 6 * (480 - 24)),
    ]
    assert collect_sorted_tuples(
        published("churn_model_quality"), "examples", "positives"
    ) == [(sum(ACTIVE_COUNTS[3:9]), 1)]
    largest_gap_months = {
        month
        for month, in collect_sorted_tuples(
            published("subscriber_analysis", "pause_gaps"), "month_start"
        )
    }
    assert (
        len(largest_gap_months) == 6
        and {"2026-02-01", "2026-03-01"} <= largest_gap_months
    )
