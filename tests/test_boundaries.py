"""Tests for date boundary conditions, using synthetic records on both sides of each cutoff."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, count, count_if, year
from pytest import approx

from brewledger import Period
from brewledger.catalog import get_jobs
from brewledger.operators import creators, markov, relaunch, retention, series
from brewledger.operators.quality import DataCheckError
from brewledger.session import concurrently
from brewledger.settings import DEFAULT_SETTINGS
from brewledger.sources.folders import VersionedOutput
from tests.support import create_df, collect_sorted_tuples, write_raw


def parse_event_log(*events: str) -> list[tuple]:
    """Parse "subscription type day" strings into event rows with sequential IDs."""
    return [
        (f"E{index:02}", *event.split(), None, None)
        for index, event in enumerate(events)
    ]


def make_subscription(
    subscription_id: str, start_date: str, cancel_date: str | None = None
) -> tuple:
    return (
        subscription_id,
        "C",
        "monthly",
        "classic",
        start_date,
        "active",
        cancel_date,
        None,
        False,
        False,
    )


def test_failed_payment_is_resolved_by_next_retry_or_cancellation(spark, tmp_path):
    events = parse_event_log(
        *(
            "A payment_failed 2024-01-01",
            "A payment_failed 2024-01-02",
            "A payment_retried_ok 2024-01-16",
        ),
        *(
            "B payment_retried_ok 2024-01-31",
            "B payment_failed 2024-01-31",
            "B cancelled 2024-01-31",
        ),
        *(
            "C payment_failed 2024-02-01",
            "C payment_failed 2024-02-02",
            "A paused 2024-02-15",
        ),
    )
    data_dir = write_raw(tmp_path, {"subscription_events": events + events[:1]})
    assert collect_sorted_tuples(get_jobs()["payment_recovery"](spark, data_dir)) == [
        ("2024-01-01", 3, 2, 1, 0, 14.5, 3, 1, approx(100 / 3)),
        ("2024-02-01", 2, 0, 0, 2, None, 1, 0, 0),
    ]


def test_pause_ends_on_resume_or_cancellation_or_stays_open(spark, tmp_path):
    events = parse_event_log(
        *(
            "A resumed 2024-01-02",
            "A paused 2024-01-03",
            "A paused 2024-01-04",
            "A resumed 2024-01-08",
        ),
        *(
            "A paused 2024-02-01",
            "A resumed 2024-03-02",
            "B paused 2024-03-01",
            "B resumed 2024-03-01",
        ),
        *("C paused 2024-03-05", "UNKNOWN paused 2024-03-10"),
    )
    subscriptions = [
        make_subscription(
            subscription_id,
            "2024-01-01",
            None if subscription_id == "C" else "2024-03-01",
        )
        for subscription_id in "ABC"
    ]
    data_dir = write_raw(
        tmp_path, {"subscription_events": events, "subscriptions": subscriptions}
    )
    assert collect_sorted_tuples(get_jobs()["pause_spells"](spark, data_dir)) == [
        ("A", 1, "2024-01-03", "2024-01-08", "resumed", 5),
        ("A", 2, "2024-02-01", "2024-03-01", "cancelled", 29),
        ("B", 1, "2024-03-01", "2024-03-01", "resumed", 0),
        ("C", 1, "2024-03-05", None, "open", 5),
    ]


def test_tracking_outage_includes_first_and_last_day(spark, tmp_path):
    resolved_by_time = {
        "01-14T23:59": True,
        "01-15T00:00": False,
        "03-01": True,
        "06-30T23:59": False,
        "07-01T00:00": True,
    }
    touchpoints = [
        (ts, None, " Paid-Social", None, 1.0, f"2025-{ts}", is_resolved)
        for ts, is_resolved in resolved_by_time.items()
    ]
    loss_df = get_jobs()["tracking_loss"](
        spark,
        write_raw(tmp_path, {"marketing_touchpoints": touchpoints + touchpoints[1:2]}),
    )
    rates_df = loss_df.select(
        "channel", "inside_pct", "outside_pct", "change_pct", "control_change_pct"
    ).distinct()
    assert collect_sorted_tuples(rates_df) == [
        ("paid_social", approx(100 / 3), 100, approx(-200 / 3), None)
    ]


@pytest.mark.parametrize("distance, placebos", [(120, 2), (119, 1)])
def test_placebo_dates_are_at_least_one_window_from_relaunch(spark, distance, placebos):
    switch_date = date(2025, 1, 1)
    rows = [
        ("f", switch_date, switch_date + timedelta(day), 20 if day >= 0 else 10, 50)
        for day in range(-300, 300)
    ]
    schema = "flavor string, switch_date date, demand_date date, treated bigint, control bigint"
    placebo_period = Period(
        switch_date + timedelta(distance), switch_date + timedelta(distance + 14)
    )
    result_df = relaunch.placebo_test(create_df(spark, schema, rows), placebo_period)
    assert collect_sorted_tuples(result_df) == [
        ("f", approx(math.log(2)), placebos, 0, 0)
    ]


def test_seasonal_index_of_december_peak_is_ratio_to_yearly_mean(spark):
    rows = [
        ("f", date(2020 + n // 12, n % 12 + 1, 1), 130.0 if n % 12 == 11 else 10.0)
        for n in range(41)
    ]
    monthly_df = create_df(spark, "flavor string, month_start date, units double", rows)
    index_df = series.seasonal_index(monthly_df, ["flavor"], "units")
    assert collect_sorted_tuples(index_df.filter("month_of_year >= 11")) == [
        ("f", 11, 0.5, -1),
        ("f", 12, 6.5, approx(math.log2(6.5))),
    ]


def test_year_on_year_uses_annual_totals_for_flows_and_last_month_for_stocks(spark):
    values = {
        "2023-08": 1000.0,
        "2024-08": 100.0,
        "2024-09": 1.0,
        "2025-08": 4.0,
        "2025-09": 2.0,
        "2026-08": 6.0,
    }
    rows = [
        (metric, "total", f"{month}-01", value)
        for metric in ("flow", "stock")
        for month, value in values.items()
    ]
    monthly_df = create_df(
        spark, "metric string, segment string, month_start date, observed double", rows
    )
    assert collect_sorted_tuples(
        series.year_on_year(monthly_df, DEFAULT_SETTINGS.history, stocks=["stock"])
    ) == [
        ("flow", "total", 8, 5, 113, approx(60)),
        ("stock", "total", 6, 4, None, 50),
    ]


def test_retention_is_linearly_interpolated_for_missing_ages(spark):
    rows = [
        ("2024-01-01", age, n < active_count)
        for age, active_count in ((0, 10), (3, 4), (5, 4))
        for n in range(10)
    ]
    curve_df = retention.interpolate_retention(
        create_df(spark, "cohort_month date, age int, is_active_eom boolean", rows)
    )
    assert collect_sorted_tuples(
        curve_df, "age", "is_interpolated", "cohort_count", "retention", "hazard"
    ) == [
        (0, False, 1, 1, None),
        *(
            (1, True, 0, approx(0.8), approx(1 / 5)),
            (2, True, 0, approx(0.6), approx(1 / 4)),
        ),
        *(
            (3, False, 1, 0.4, approx(1 / 3)),
            (4, True, 0, 0.4, 0),
            (5, False, 1, 0.4, 0),
        ),
    ]


def test_first_year_outcomes_require_twelve_month_old_cohort(spark):
    lifetimes = {
        "STAYS": ("2024-01-01", 99),
        "LEAVES": ("2024-01-01", 12),
        "AT_ONCE": ("2024-01-01", 0),
    }
    lifetimes["YOUNG"] = ("2024-02-01", 99)
    rows = [
        (name, month, age, age < churn_age, False, 2.0)
        for name, (month, churn_age) in lifetimes.items()
        for age in range(13)
    ]
    schema = "subscription_id string, cohort_month date, age int, is_active_eom boolean, gifted boolean"
    panel_df = create_df(spark, f"{schema}, recognized_eur double", rows)
    outcomes_df = creators.first_year_outcomes(
        panel_df, create_df(spark, "horizon_month date", [("2025-01-01",)])
    )
    assert collect_sorted_tuples(outcomes_df.drop("has_started")) == [
        ("LEAVES", False, 24),
        ("STAYS", True, 24),
    ]


def test_incorrect_splice_of_rare_channel_fails_attribution_check(
    spark, tmp_path, monkeypatch
):
    def make_touchpoint(index: int, customer_id: str, channel: str) -> tuple:
        return f"T{index}", customer_id, channel, None, 1.0, "2024-01-01", False

    tables = {
        "customers": [
            (customer_id, "2024-01-01", None, None, None) for customer_id in "CD"
        ],
        "subscriptions": [make_subscription("S", "2024-02-01")],
        "marketing_touchpoints": [
            make_touchpoint(0, "D", "rare"),
            *(make_touchpoint(index, "C", "common") for index in range(1, 9)),
        ],
    }
    original_bridges = markov.bridges
    monkeypatch.setattr(
        markov,
        "bridges",
        lambda steps_df: original_bridges(steps_df).filter(col("spliced") != "rare"),
    )
    with pytest.raises(DataCheckError, match="Splicing.*rare"):
        get_jobs()["markov_credit"](spark, write_raw(tmp_path, tables))


def test_side_outputs_requiring_long_history_are_consistent_with_job_results(
    spark, folders, tmp_path
):
    def read_published(name: str, subdir: str = ""):
        return spark.read.json(
            f"{VersionedOutput(spark, str(tmp_path / name)).current_path()}/{subdir}"
        )

    job_names = ("relaunch_price_change", "subscriber_analysis", "conversion_model")
    prices_df, monthly_df, scored_df = concurrently(
        spark,
        lambda job: get_jobs()[job](spark, folders["awkward"], tmp_path),
        job_names,
    )
    assert (
        set(collect_sorted_tuples(read_published("relaunch_handover"), "product_sku"))
        >= set(collect_sorted_tuples(prices_df, "product_sku"))
        > set()
    )
    years = set(collect_sorted_tuples(monthly_df.select(year("month_start"))))
    assert (
        years
        >= set(
            collect_sorted_tuples(
                read_published("subscriber_analysis", "subscriber_noise"), "year"
            )
        )
        > set()
    )
    counts_df = scored_df.agg(count("*"), count_if("is_converter"))
    assert collect_sorted_tuples(
        read_published("conversion_model_quality"), "examples", "positives"
    ) == collect_sorted_tuples(counts_df)
