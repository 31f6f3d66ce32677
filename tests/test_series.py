"""Tests for time series resampling, STL/MSTL decomposition, and the reports derived from them."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from brewledger.operators import decomposition
from brewledger.operators.series import regular_series
from tests import brute_force
from tests.support import create_df, collect_sorted_tuples

MONTHLY_WINDOWS = (7, 23, 13)


def create_series_df(spark, **series):
    rows = [
        (name, t, value)
        for name, values in series.items()
        for t, value in enumerate(values)
    ]
    return create_df(spark, "name string, t int, observed double", rows[::-1])


def group_by_name(components_df):
    components_pdf = components_df.toArrow().to_pandas().sort_values("t")
    return dict(list(components_pdf.groupby("name")))


def reference_monthly_components(values):
    observed = np.asarray(values, dtype=float)
    trend, seasonal = brute_force.stl(observed, 12, MONTHLY_WINDOWS, degree=0)
    return trend, seasonal, observed - trend - seasonal


@pytest.mark.parametrize(
    "frequency, alias",
    {
        "hour": "h",
        "day": "D",
        "business_day": "B",
        "week": "W",
        "month": "MS",
        "quarter": "QS",
        "year": "YS",
    }.items(),
)
def test_time_buckets_match_pandas_resample(spark, frequency, alias):
    rows = [
        ("1969-12-26T23:59", 1.0),
        ("1969-12-28T23:30", 2.0),
        ("1970-01-05", 4.0),
        ("1970-04-01T07:10", 8.0),
    ]
    facts_df = create_df(spark, "at timestamp_ntz, x double", [*rows, (None, 16.0)])
    series_df = regular_series(facts_df, "at", {"x": F.sum("x")}, [frequency])
    expected = pd.Series({pd.Timestamp(ts): x for ts, x in rows}).resample(alias).sum()
    assert collect_sorted_tuples(series_df, "bucket_at", "x") == [
        (ts.isoformat(), x) for ts, x in expected.items()
    ]


def test_gaps_can_be_left_null(spark):
    facts_df = create_df(
        spark,
        "day date, x string",
        [("2024-01-31", "1.5"), ("2024-03-01", "2"), ("2024-03-02", "n/a")],
    )
    series_df = regular_series(
        facts_df, "day", {"x": avg(col("x").try_cast("double"))}, fill=None
    )
    assert [x for _, x in collect_sorted_tuples(series_df, "bucket_at", "x")] == [
        1.5,
        None,
        2.0,
    ]


def test_stl_recovers_known_trend_and_seasonality_despite_outlier(spark):
    months = np.arange(72)
    trend = 100 + 2.0 * months
    seasonal = 10 * np.sin(2 * np.pi * months / 12)
    observed = (
        trend
        + seasonal
        + np.random.default_rng(1).normal(0, 0.1, 72)
        + 500 * (months == 40)
    )
    components = group_by_name(
        decomposition.stl(create_series_df(spark, x=observed), ["name"], "t", 12)
    )["x"]
    np.testing.assert_allclose(components.trend, trend, atol=0.4)
    np.testing.assert_allclose(components.seasonal, seasonal, atol=0.4)
    assert components.residual.iloc[40] == pytest.approx(500, abs=1)


def test_stl_matches_reference_on_mixed_length_series(spark):
    rng = np.random.default_rng(2)
    series = {
        f"s{n}": rng.gamma(2, 50, length)
        for n, length in enumerate([24, 25, 36, 36, 47, 100])
    }
    fitted = group_by_name(
        decomposition.stl(create_series_df(spark, **series), ["name"], "t", 12)
    )
    for name, observed in series.items():
        actual = fitted[name][["trend", "seasonal", "residual"]].to_numpy().T
        np.testing.assert_allclose(
            actual, reference_monthly_components(observed), atol=1e-7
        )


def test_strength_is_null_for_short_or_incomplete_series_and_zero_for_constant_series(
    spark,
):
    series_df = create_series_df(
        spark, short=[1.0] * 23, holed=[1.0, None] * 15, flat=[0.1] * 30
    )
    strengths_df = decomposition.component_strength(
        decomposition.stl(series_df, ["name"], "t", 12), ["name"]
    )
    assert collect_sorted_tuples(strengths_df) == [
        ("flat", 30, 0.0, 0.0),
        ("holed", 30, None, None),
        ("short", 23, None, None),
    ]


def test_mstl_matches_reference_and_skips_periods_too_long_for_series(spark):
    observed = np.random.default_rng(3).gamma(5, 10, 100)
    series_df = create_series_df(spark, long=observed, short=observed[:40])
    fitted = group_by_name(decomposition.mstl(series_df, ["name"], "t", [30, 7, 7]))
    trend, seasonals = brute_force.mstl(observed, {7: (11, 13, 9), 30: (15, 51, 31)})
    actual = fitted["long"][["trend", "seasonal_7", "seasonal_30"]].to_numpy().T
    np.testing.assert_allclose(actual, [trend, seasonals[7], seasonals[30]], atol=1e-6)
    assert fitted["short"].seasonal_30.isna().all()
    np.testing.assert_allclose(
        fitted["short"].trend,
        brute_force.stl(observed[:40], 7, (7, 15, 9), degree=0)[0],
    )


def test_non_robust_mstl_matches_reference(spark):
    observed = np.random.default_rng(3).gamma(5, 10, 100)
    fitted = group_by_name(
        decomposition.mstl(
            create_series_df(spark, x=observed), ["name"], "t", [7, 30], robust=False
        )
    )["x"]
    trend, seasonals = brute_force.mstl(
        observed, {7: (11, 13, 9), 30: (15, 51, 31)}, robust=False
    )
    np.testing.assert_allclose(
        fitted[["trend", "seasonal_7", "seasonal_30"]].T,
        [trend, *seasonals.values()],
        atol=1e-8,
    )


@pytest.mark.parametrize(
    "options",
    [{"period": 1}, {"period": None}, {"seasonal_window": 5}, {"seasonal_window": 8}],
)
def test_stl_rejects_invalid_parameters(spark, options):
    with pytest.raises(ValueError):
        decomposition.stl(
            create_series_df(spark, x=[1.0]), ["name"], "t", **{"period": 12} | options
        )


def test_daily_components_sum_to_observed_and_match_weekday_profile(results):
    sort_cols = ["series_name", "series_date"]
    daily = results.of("mstl_decomposition").to_pandas().sort_values(sort_cols)
    np.testing.assert_allclose(
        daily.observed,
        results.of("daily_series").to_pandas().sort_values(sort_cols).observed,
    )
    np.testing.assert_allclose(
        daily.trend + daily.weekly + daily.annual + daily.residual,
        daily.observed,
        atol=1e-8,
    )
    np.testing.assert_allclose(daily.trend + daily.residual, daily.adjusted, atol=1e-8)
    profiles = (
        results.of("weekday_profile")
        .to_pandas()
        .sort_values("weekday_number")
        .groupby("series_name")
    )
    for name, series in daily.groupby("series_name"):
        means = series.groupby(pd.to_datetime(series.series_date).dt.weekday)[
            ["observed", "weekly"]
        ].mean()
        profile = profiles.get_group(name)
        np.testing.assert_allclose(
            profile[["mean_observed", "weekly_effect"]], means, atol=1e-6
        )
        np.testing.assert_allclose(
            profile.weekend_ratio, means.observed[5:].mean() / means.observed[:5].mean()
        )
        np.testing.assert_allclose(
            profile.weekly_effect_pct,
            100 * means.weekly / series.observed.mean(),
            atol=1e-6,
        )


def test_revenue_and_demand_strength_and_seasonal_profile_match_reference(results):
    revenue = (
        results.of("revenue_analysis")
        .to_pandas()
        .pivot(index="month_start", columns="revenue_channel")
    )
    demand = (
        results.of("demand_analysis")
        .to_pandas()
        .pivot(index="month_start", columns="flavor", values="units")
    )
    series = {
        ("revenue", channel): values for channel, values in revenue.revenue_eur.items()
    }
    series |= {
        ("revenue", "total"): revenue.revenue_eur.sum(axis=1),
        ("demand", "total"): demand.sum(axis=1),
    }
    for flavor, values in demand.items():
        series["flavor_demand", flavor] = values[
            values.gt(0).cummax() & values.gt(0)[::-1].cummax()
        ].where(values > 0)
    strengths = (
        results.of("component_strength").to_pandas().set_index(["metric", "segment"])
    )
    profiles = dict(
        list(results.of("seasonal_profile").to_pandas().groupby(["metric", "segment"]))
    )
    assert set(strengths.index) == {*series, ("subscribers", "total")}
    for key, values in series.items():
        assert strengths.month_count[key] == len(values)
        if len(values) < 24 or values.isna().any():
            assert np.isnan(strengths.trend_strength[key]) and key not in profiles
            continue
        trend, seasonal, residual = reference_monthly_components(values)
        expected = [
            np.clip(1 - residual.var() / (component + residual).var(), 0, 1)
            for component in (trend, seasonal)
        ]
        np.testing.assert_allclose(
            strengths.loc[key, ["trend_strength", "seasonal_strength"]],
            expected,
            atol=1e-7,
        )
        effects = pd.DataFrame(
            {"season": seasonal, "pct": 100 * seasonal / trend},
            [day.month for day in values.index],
        )
        profile = profiles[key].sort_values("month_of_year")
        np.testing.assert_allclose(
            profile.mean_effect, effects.season.groupby(level=0).mean(), atol=1e-6
        )
        np.testing.assert_allclose(
            profile.median_effect_pct,
            effects.pct.tail(24).groupby(level=0).median(),
            atol=1e-6,
        )
