"""Tests for annual seasonality in hourly series: accuracy, memory usage and the decomposition job."""

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest

from brewledger.functions.dates import Period
from brewledger.operators import loess
from brewledger.operators.quality import DataCheckError
from brewledger.plans.timeseries import hourly_decomposition
from brewledger.settings import DEFAULT_SETTINGS
from tests import brute_force
from tests.support import measure_peak_memory, write_raw

HOURS = pd.date_range("2023-09-01", "2026-08-31 23:00", freq="h")
TREND = np.linspace(4, 6, len(HOURS))
DAILY_SEASONALITY = np.where(HOURS.hour < 12, -1.0, 1.0)
ANNUAL_SEASONALITY = 2 * np.sin(2 * np.pi * np.arange(len(HOURS)) / 8766)


@pytest.mark.parametrize("window, tolerance", [(43, 1e-9), (8767, 2e-3), (14611, 2e-3)])
def test_loess_on_long_series_matches_pointwise_fit(window, tolerance):
    rng = np.random.default_rng(0)
    values = rng.poisson(TREND + ANNUAL_SEASONALITY).astype(float)
    weights = rng.random(len(HOURS))
    indices = [
        0,
        1,
        100,
        *rng.integers(len(HOURS), size=40),
        len(HOURS) - 2,
        len(HOURS) - 1,
    ]
    smoothed = loess.LoessSmoother(len(HOURS), window, 1)(values[None], weights[None])[
        0
    ]
    expected = [brute_force.loess_at(values, weights, i, window, 1) for i in indices]
    np.testing.assert_allclose(smoothed[indices], expected, atol=tolerance)


def test_interpolated_decomposition_is_within_tolerance_of_exact_fit(monkeypatch):
    indices = np.arange(2200)
    counts = np.random.default_rng(1).poisson(
        10 + 3 * np.sin(indices / 24 * 2 * np.pi) + 4 * np.cos(indices / 167)
    )

    def fit_components() -> np.ndarray:
        trend, seasonals = loess.decompose(
            counts[None].astype(float), {24: 11, 1050: 15}, 1, robust=False
        )
        return np.vstack([trend, *seasonals.values()])

    interpolated = fit_components()
    monkeypatch.setattr(loess, "WIDEST_EXACT_WINDOW", len(indices))
    assert 0 < np.abs(interpolated - fit_components()).max() < 0.001 * counts.mean()


@pytest.mark.parametrize("years", [3, 12])
def test_peak_memory_stays_bounded_for_long_series(years):
    observed = np.random.default_rng(2).random((1, years * 8766))
    _, peak_bytes = measure_peak_memory(
        loess.decompose, observed, {24: 11, 8766: 15}, 1, False
    )
    assert peak_bytes < 200e6


def test_hourly_decomposition_recovers_known_seasonality_and_handles_single_touchpoint_channel(
    spark, tmp_path
):
    # Carry rounding errors forward from hour to hour so they don't introduce a low-frequency artifact.
    counts = np.diff(
        np.cumsum(TREND + DAILY_SEASONALITY + ANNUAL_SEASONALITY).round(), prepend=0
    ).astype(int)
    touchpoints = [
        (f"T{n}", None, "busy", None, 0, ts, False)
        for n, ts in enumerate(HOURS.repeat(counts).to_pydatetime())
    ]
    touchpoints += [
        touchpoints[0],
        ("lone", None, "rare", None, 0, "2024-09-08 00:30", False),
    ]
    components = (
        hourly_decomposition(
            spark, write_raw(tmp_path, {"marketing_touchpoints": touchpoints})
        )
        .toArrow()
        .to_pandas()
    )
    fits = dict(
        list(components.sort_values("bucket_at").groupby(["channel", "is_robust"]))
    )
    assert len(fits) == 4 and all(
        fit.bucket_at.tolist() == HOURS.tolist() for fit in fits.values()
    )
    assert np.isfinite(components.loc[:, "observed":]).all(axis=None)
    np.testing.assert_allclose(
        components.trend + components.daily + components.annual + components.residual,
        components.observed,
        atol=1e-9,
    )
    np.testing.assert_allclose(
        components.trend + components.residual, components.adjusted, atol=1e-9
    )
    for busy_fit in (fits["busy", False], fits["busy", True]):
        assert busy_fit.observed.tolist() == counts.tolist()
        np.testing.assert_allclose(busy_fit.trend, TREND, atol=0.05)
        assert np.abs(busy_fit.daily - DAILY_SEASONALITY).mean() < 0.15
        # With only three cycles, the annual component also absorbs some of the hourly noise.
        np.testing.assert_allclose(
            (busy_fit.annual - ANNUAL_SEASONALITY)
            .to_numpy()
            .reshape(-1, 192)
            .mean(axis=1),
            0,
            atol=0.1,
        )


def test_hourly_decomposition_rejects_history_under_two_years(spark, tmp_path):
    data_dir = write_raw(
        tmp_path,
        {
            "marketing_touchpoints": [
                ("T1", None, "organic", None, 0, "2024-01-01", False)
            ]
        },
    )
    with pytest.raises(DataCheckError, match="two cycles"):
        hourly_decomposition(
            spark,
            data_dir,
            replace(
                DEFAULT_SETTINGS, history=Period(date(2024, 1, 1), date(2024, 12, 31))
            ),
        )
