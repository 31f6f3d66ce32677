"""Naive reference implementations of the numerical methods, used to test the optimized versions."""

import math

import numpy as np
import pandas as pd


def loess_at(
    values: np.ndarray,
    robust_weights: np.ndarray,
    position: int,
    window: int,
    degree: int,
) -> float | None:
    """Evaluate a LOESS fit (weighted least squares over the nearest points) at a single position."""
    indices = np.arange(len(values))
    distance = np.abs(indices - position)
    bandwidth = np.sort(distance)[:window].max() + max(window - len(values), 0) // 2
    weights = _compute_kernel_weights(distance / bandwidth, 3) * robust_weights
    if weights.sum() <= 0:
        return None
    weights /= weights.sum()
    center = weights @ indices
    variance = weights @ (indices - center) ** 2
    if degree == 1 and math.sqrt(variance) > 0.001 * (len(values) - 1):
        weights = weights * (1 + (position - center) * (indices - center) / variance)
    return weights @ values


def stl(
    observed: np.ndarray,
    period: int,
    windows: tuple[int, int, int],
    degree: int,
    robust: bool = True,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute an STL decomposition point by point. `windows` holds the seasonal, trend and low-pass window sizes."""
    seasonal_window, trend_window, low_pass_window = windows
    trend = np.zeros(len(observed))
    robust_weights = np.ones(len(observed))
    for _ in range(16 if robust else 1):
        for _ in range(2 if robust else 5):
            cycle = np.empty(len(observed) + 2 * period)
            for phase in range(period):
                subseries, weights = (observed - trend)[phase::period], robust_weights[
                    phase::period
                ]
                smoothed = _loess_smooth(subseries, weights, seasonal_window, degree)
                left_fit, right_fit = (
                    loess_at(subseries, weights, i, seasonal_window, degree)
                    for i in (-1, len(subseries))
                )
                cycle[phase::period] = [
                    _coalesce(left_fit, smoothed[0]),
                    *smoothed,
                    _coalesce(right_fit, smoothed[-1]),
                ]
            low_pass = cycle
            for window_size in (period, period, 3):
                low_pass = np.convolve(
                    low_pass, np.ones(window_size) / window_size, "valid"
                )
            seasonal = cycle[period:-period] - _loess_smooth(
                low_pass, np.ones(len(low_pass)), low_pass_window, 1
            )
            trend = _loess_smooth(observed - seasonal, robust_weights, trend_window, 1)
        abs_residuals = np.abs(observed - trend - seasonal)
        robust_weights = (
            _compute_kernel_weights(abs_residuals / (6 * np.median(abs_residuals)), 2)
            if np.median(abs_residuals) > 0
            else np.ones(len(observed))
        )
    return trend, seasonal


def mstl(
    observed: np.ndarray, windows: dict[int, tuple[int, int, int]], robust: bool = True
) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Compute an MSTL decomposition in two passes, fitting each seasonal component after subtracting the others."""
    seasonals = {period: np.zeros(len(observed)) for period in windows}
    for period in [*windows] * 2:
        other_seasonals = sum(
            seasonal
            for other_period, seasonal in seasonals.items()
            if other_period != period
        )
        trend, seasonals[period] = stl(
            observed - other_seasonals, period, windows[period], degree=1, robust=robust
        )
    return trend, seasonals


def roc_area(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    margins = scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    return (np.sign(margins).mean() + 1) / 2


def log_loss(labels: pd.Series, probabilities: pd.Series | float) -> float:
    """Compute the mean negative log-likelihood."""
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def _compute_kernel_weights(ratio: np.ndarray, power: int) -> np.ndarray:
    return np.select(
        [ratio <= 0.001, ratio > 0.999], [1.0, 0.0], (1 - ratio**power) ** power
    )


def _loess_smooth(
    values: np.ndarray, robust_weights: np.ndarray, window: int, degree: int
) -> np.ndarray:
    return np.array(
        [
            _coalesce(loess_at(values, robust_weights, i, window, degree), value)
            for i, value in enumerate(values)
        ]
    )


def _coalesce(value: float | None, fallback: float) -> float:
    return fallback if value is None else value
