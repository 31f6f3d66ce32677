"""Tests for the analytical methods, using cases small enough to verify by hand."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id, to_date

from brewledger.operators import (
    economics,
    markov,
    relaunch,
    retention,
    rfm,
    stockouts,
    treatment,
)
from brewledger.sources.scratch import stored
from tests.support import create_df, collect_records, collect_sorted_tuples

START_DATE = date(2024, 1, 1)
DEMAND_GRID_SCHEMA = "flavor string, demand_date date, is_alive boolean, line_count bigint, shop_units bigint"
COHORT_COUNTS_SCHEMA = "cohort_month date, age int, retained bigint"
RELAUNCH_DAYS_SCHEMA = (
    "flavor string, switch_date date, demand_date date, treated bigint, control bigint"
)


def create_grid_with_zero_sales(spark, zero_sales_days):
    line_counts = [0 if 50 <= day < 50 + zero_sales_days else 2 for day in range(120)]
    lines = {"quiet": line_counts, "rest": [20] * 120}
    rows = [
        (name, START_DATE + timedelta(day), True, n, 3 * n)
        for name in lines
        for day, n in enumerate(lines[name])
    ]
    return create_df(spark, DEMAND_GRID_SCHEMA, rows)


def create_cohorts_df(spark, *sizes_by_age):
    rows = [
        (date(2024, 1 + n, 1), age, size)
        for n, sizes in enumerate(sizes_by_age)
        for age, size in enumerate(sizes)
    ]
    return create_df(spark, COHORT_COUNTS_SCHEMA, rows)


def create_journey_steps_df(spark, paths):
    """Build journey steps from paths such as ("AAB", True), with three touchpoints per day."""
    rows = [
        (
            f"P{customer_index}",
            f"T{position:03}",
            channel,
            f"{START_DATE + timedelta(position // 3)}T12:00",
            converted,
        )
        for customer_index, (path, converted) in enumerate(paths)
        for position, channel in enumerate(path)
    ]
    schema = "customer_key string, touchpoint_id string, channel string, touchpoint_at timestamp_ntz"
    steps_df = create_df(spark, f"{schema}, is_converter boolean", rows[::-1])
    return steps_df.withColumn("touchpoint_date", to_date("touchpoint_at"))


@pytest.mark.parametrize("silent_days, is_stockout", [(10, True), (9, False)])
def test_zero_sales_run_is_stockout_only_if_loss_is_material(
    spark, silent_days, is_stockout
):
    (run,) = collect_records(
        stockouts.detect_stockouts(create_grid_with_zero_sales(spark, silent_days))
    )
    assert (run["reference_days"], run["expected_lines"], run["is_stockout"]) == (
        90,
        2 * silent_days,
        is_stockout,
    )
    assert run["p_adjusted"] == pytest.approx(math.exp(-2 * silent_days), abs=0)


def test_imputation_restores_baseline_demand(spark):
    grid_df = create_grid_with_zero_sales(spark, 12)
    imputed_df = stockouts.impute_demand(
        grid_df, stockouts.detect_stockouts(grid_df)
    ).where("flavor = 'quiet'")
    assert [
        units for (units,) in collect_sorted_tuples(imputed_df, "corrected_units")
    ] == pytest.approx([6] * 120)


def test_detections_match_ground_truth_on_flavor_and_start_date(spark):
    detections_df = stockouts.detect_stockouts(create_grid_with_zero_sales(spark, 12))

    def score(start_date):
        truth_df = create_df(
            spark,
            "flavor string, start_date date, lines_real bigint",
            [("quiet", start_date, 20)],
        )
        scores_df = stockouts.score_detections(detections_df, truth_df)
        return collect_sorted_tuples(
            scores_df, "outcome", "error_pct"
        ), *collect_sorted_tuples(stockouts.detection_summary(scores_df))

    assert score("2024-02-20") == (
        [("hit", pytest.approx(20))],
        pytest.approx((1, 1, 1, 0, 0, 20, 24, 20)),
    )
    assert score("2024-02-21") == (
        [("false_positive", None), ("miss", None)],
        (1, 1, 0, 1, 1, 20, 0, -100),
    )


def test_bootstrap_interval_matches_numpy_resampling_regardless_of_partitioning(spark):
    rng = np.random.default_rng(4)
    demand = np.c_[rng.negative_binomial(3, 0.1, 240), rng.poisson(200, 240)]
    rows = [
        ("f", START_DATE, START_DATE + timedelta(day - 120), *map(int, pair))
        for day, pair in enumerate(demand)
    ]
    daily_df = create_df(spark, RELAUNCH_DAYS_SCHEMA, rows)
    (interval,) = collect_records(relaunch.block_bootstrap(daily_df))
    assert collect_records(relaunch.block_bootstrap(daily_df.repartition(5))) == [
        interval
    ]
    weekly_totals = [
        period[:119].reshape(17, 7, 2).sum(axis=1)
        for period in (demand[:120], demand[120:])
    ]
    pre, post = (
        blocks[rng.integers(17, size=(100_000, 17))].sum(axis=1)
        for blocks in weekly_totals
    )
    low, high = np.percentile(np.log(post / pre) @ [1, -1], [2.5, 97.5])
    assert interval["valid_draws"] == 2000
    assert [interval["log_low"], interval["log_high"]] == pytest.approx(
        [low, high], abs=0.06 * (high - low)
    )


def test_bootstrap_has_no_valid_draws_without_full_week_after_switch(spark):
    rows = [
        ("f", START_DATE, START_DATE + timedelta(day), 1, 1) for day in range(-30, 6)
    ]
    result_df = relaunch.block_bootstrap(create_df(spark, RELAUNCH_DAYS_SCHEMA, rows))
    assert collect_sorted_tuples(result_df, "effect_pct", "valid_draws", "log_low") == [
        (0.0, 0, None)
    ]


def test_retention_curve_includes_cohorts_only_at_observed_ages(spark):
    curve_df = retention.retention_curve(
        create_cohorts_df(spark, [10, 8, 6], [20, 10], [9, 9, 9, 9])
    )
    assert collect_sorted_tuples(
        curve_df, "age", "cohort_count", "retention", "hazard", "tail_hazard"
    ) == [
        (0, 2, 1.0, None, 0.2),
        (1, 2, 0.6, 0.4, 0.2),
        (2, 1, 0.6, 0.0, 0.2),
    ]


def test_retention_projection_is_non_increasing_and_matches_horizon_length(spark):
    curve_df = retention.retention_curve(create_cohorts_df(spark, [10, 9, 9], [10, 1]))

    def project(horizon):
        return collect_sorted_tuples(
            retention.project_retention(curve_df, horizon=horizon),
            "age",
            "retention",
            "is_extrapolated",
        )

    expected = [
        (0, 1.0, False),
        (1, 0.5, False),
        (2, 0.5, False),
        (3, 0.375, True),
        (4, 0.28125, True),
    ]
    assert (project(5), project(2)) == (expected, expected[:2])


def test_tied_values_get_same_rfm_score(spark):
    rows = [
        (f"P{n}", value, value, float(value))
        for n, value in enumerate([1, 1, 1, 1, 2, 2, 3, 4, 5, 9])
    ]
    metrics_df = create_df(
        spark,
        "customer_key string, recency_days int, order_count bigint, spend_eur double",
        rows,
    )
    codes = [
        code
        for _, code in collect_sorted_tuples(
            rfm.rfm_scores(metrics_df, rfm.score_bands(metrics_df)),
            "customer_key",
            "rfm_code",
        )
    ]
    assert codes == ["422"] * 4 + ["333"] * 2 + ["244"] * 2 + ["155"] * 2


def test_chi_squared_with_and_without_continuity_correction(spark):
    cell_counts = {
        ("a", "x", True): 20,
        ("a", "y", False): 10,
        ("b", "z", True): 10,
        ("b", "z", False): 20,
    }
    rows = [
        (*cell, "same", None)
        for cell, count in cell_counts.items()
        for _ in range(count)
    ]
    subscriptions_df = create_df(
        spark,
        "two string, three string, treated boolean, one string, none string",
        rows,
    )
    covariates = {name: name for name in ("one", "two", "three", "none")}
    balance_df = treatment.covariate_balance(subscriptions_df, covariates, "treated")
    assert collect_sorted_tuples(
        balance_df, "covariate", "dof", "chi2", "p_value", "max_treated_pct"
    ) == [
        ("one", 0, 0.0, 1.0, 50.0),
        ("three", 2, pytest.approx(100 / 3), pytest.approx(math.exp(-50 / 3)), 100.0),
        (
            "two",
            1,
            pytest.approx(5.4),
            pytest.approx(math.erfc(math.sqrt(2.7))),
            pytest.approx(200 / 3),
        ),
    ]


@pytest.mark.parametrize(
    "true_start, expected", [(50, (20, 25, -20)), (51, (20, None, None))]
)
def test_lost_sales_error_requires_ground_truth_with_same_start_date(
    spark, true_start, expected
):
    grid_df = create_grid_with_zero_sales(spark, 10).withColumns(
        {"shop_eur": lit(1.0), "shipped_units": lit(1)}
    )
    runs_df = stored(stockouts.detect_stockouts(grid_df))
    truth_rows = [("quiet", START_DATE + timedelta(true_start), 25)]
    truth_df = create_df(
        spark, "flavor string, start_date date, lines_real bigint", truth_rows
    )
    lost_sales_df = stockouts.with_ground_truth(
        stockouts.lost_sales(grid_df, runs_df), runs_df, truth_df
    )
    assert collect_sorted_tuples(
        lost_sales_df, "lines_estimated", "lines_real", "error_pct"
    ) == [pytest.approx(expected)]


def test_removal_effects(spark):
    transitions_df = markov.count_transitions(
        create_journey_steps_df(
            spark, [("AB", True), ("A", False), ("B", True), ("B", False)]
        )
    )
    assert collect_sorted_tuples(
        markov.markov_credit(transitions_df),
        "channel",
        "base_probability",
        "removal_effect",
        "credit_pct",
    ) == [
        ("A", pytest.approx(0.5), pytest.approx(1 / 3), pytest.approx(25)),
        ("B", pytest.approx(0.5), pytest.approx(1), pytest.approx(75)),
    ]


def test_non_converting_channel_has_exactly_zero_removal_effect(spark):
    paths = [
        ("ABCAB", True),
        ("CBA", False),
        ("BCC", True),
        ("AZZ", False),
        ("Z", False),
    ]
    credit_df = markov.markov_credit(
        markov.count_transitions(create_journey_steps_df(spark, paths))
    )
    assert collect_sorted_tuples(
        credit_df.where("channel = 'Z'"), "removal_effect", "credit_pct"
    ) == [(0, 0)]


def reference_conversion_probability(
    paths: list[tuple], num_steps: int, removed_channel: object = None
) -> float:
    """Compute the conversion probability by raising the full transition matrix to the power `num_steps`."""
    transitions = Counter(
        edge
        for path, converted in paths
        for edge in pairwise(["(start)", *path, converted])
    )
    state_index = {
        state: index
        for index, state in enumerate(
            {True, False, *(source for source, _ in transitions)}
        )
    }
    matrix = np.zeros((len(state_index), len(state_index)))
    for (source, target), count in [
        *transitions.items(),
        ((True, True), 1),
        ((False, False), 1),
    ]:
        matrix[
            state_index[source],
            state_index[False if source == removed_channel else target],
        ] += count
    return np.linalg.matrix_power(
        matrix / matrix.sum(axis=1, keepdims=True), num_steps
    )[state_index["(start)"], state_index[True]]


def test_spliced_chains_match_chains_built_from_paths_without_the_channel(spark):
    paths = [
        ("ABBBBCB", True),
        ("BB", True),
        ("B", False),
        ("C", False),
        ("ACACA", False),
    ]
    spliced_paths = {
        channel: [(path.replace(channel, ""), converted) for path, converted in paths]
        for channel in "ABC"
    }

    def count_edges(journeys: list[tuple]) -> Counter:
        end_states = {True: "(conversion)", False: "(null)"}
        return Counter(
            edge
            for path, converted in journeys
            for edge in pairwise(["(start)", *path, end_states[converted]])
        )

    added_edges = [
        (channel, *edge, n)
        for channel in "ABC"
        for edge, n in (
            count_edges(spliced_paths[channel]) - count_edges(paths)
        ).items()
    ]
    steps_df = create_journey_steps_df(spark, paths)
    assert collect_sorted_tuples(
        markov.bridges(steps_df).groupBy("spliced", *markov.EDGE_KEY).sum()
    ) == sorted(added_edges)
    chains_df = markov.evaluate_spliced_chains(
        steps_df, markov.count_transitions(steps_df), steps=3
    )
    expected = {
        channel: reference_conversion_probability(journeys, 3)
        for channel, journeys in spliced_paths.items()
    }
    assert dict(
        collect_sorted_tuples(chains_df, "spliced", "base_probability")
    ) == pytest.approx(expected)


def test_attribution_of_two_thousand_channels_is_distributed_across_partitions(spark):
    rng = random.Random(5)
    channels = [f"c{index}" for index in range(2000)]
    paths = [
        ([first, *rng.choices(channels, k=rng.randrange(4))], rng.random() < 0.3)
        for first in channels * 3
    ]
    steps_df = create_journey_steps_df(spark, paths)
    transitions_df = stored(markov.count_transitions(steps_df))
    chains_pdf = (
        markov.evaluate_chains(transitions_df)
        .withColumn("partition", spark_partition_id())
        .toPandas()
    )
    assert (
        sorted(chains_pdf.channel) == sorted(channels)
        and chains_pdf.base_probability.nunique() == 1
    )
    assert chains_pdf.partition.nunique() >= min(
        4, spark.sparkContext.defaultParallelism
    )
    removed_probabilities = chains_pdf.set_index("channel").removed_probability
    assert removed_probabilities["c7"] == pytest.approx(
        reference_conversion_probability(paths, 128, "c7"), rel=1e-9
    )
    spliced_pdf = markov.evaluate_spliced_chains(steps_df, transitions_df).toPandas()
    assert spliced_pdf.base_probability.tolist() == pytest.approx(
        [np.mean([converted for _, converted in paths])] * 2000
    )


def test_conversion_rate_check_distinguishes_unconverged_from_incorrect_chain(spark):
    unconverged_df = markov.evaluate_chains(
        markov.count_transitions(create_journey_steps_df(spark, [("A" * 900, True)]))
    )
    assert collect_records(unconverged_df)[0]["base_probability"] == pytest.approx(
        1 - (899 / 900) ** 499
    )
    assert markov.find_conversion_rate_mismatches(unconverged_df).isEmpty()
    assert not markov.find_conversion_rate_mismatches(
        unconverged_df.withColumn("unsettled", lit(0.0))
    ).isEmpty()


def test_channel_verdict_requires_both_cac_and_ltv(spark):
    costs = [("ads", 10.0), ("tv", 10.0), ("radio", 5.0), ("organic", None)]
    attribution_df = create_df(
        spark,
        "channel string, model string, conversions double, cac_eur double, cac_loaded_eur double",
        [(channel, "markov", 1.0, cac, cac) for channel, cac in costs],
    )
    ltv_df = create_df(
        spark,
        "acquisition_channel string, subscription_count bigint, arpu_eur double, expected_months double, "
        "ltv_projected_eur double, ltv_mature_eur double",
        [
            (channel, 1, 20.0, 15.0, 300.0, None)
            for channel in ("ads", "tv", "organic", "walk_in")
        ],
    )
    channels_df = economics.cac_ltv(attribution_df, ltv_df)
    result_columns = [
        "verdict",
        "payback_months",
        "breakeven_margin_pct",
        "is_cheapest",
        "is_best",
    ]
    assert collect_sorted_tuples(channels_df, "channel", *result_columns) == [
        ("ads", "scale", 0.5, 10.0, False, True),
        ("organic", None, None, None, False, False),
        ("radio", None, None, None, True, False),
        ("tv", "scale", 0.5, 10.0, False, False),
        ("walk_in", None, None, None, False, False),
    ]
    ranks = collect_sorted_tuples(
        economics.scenario_table(channels_df).where("is_reference"),
        "channel",
        "ratio_rank",
    )
    assert ranks == [("ads", 1), ("radio", None), ("tv", 1)]
