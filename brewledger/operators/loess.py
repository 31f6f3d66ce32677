"""NumPy implementation of seasonal-trend decomposition using loess (STL), run inside Spark tasks.

Follows Cleveland, Cleveland, McRae and Terpenning (1990) and, for multiple seasonalities, Bandara, Hyndman and Bergmeir
(2021). Every function takes a matrix with one equal-length series per row, so a task fits all its series with a few
matrix products. The module is shipped to the executors with the task, so NumPy must remain its only dependency.
"""

import math
from functools import cache

import numpy as np

# Scaled distances and residuals get weight 1 up to the first threshold, and weight 0 above the second.
FULL_WEIGHT_THRESHOLD = 0.001
ZERO_WEIGHT_THRESHOLD = 0.999
# A local slope is fitted only if the spread of its points exceeds this fraction of the series length.
MIN_SPREAD = 0.001
ROBUST_SCALE = 6
BLOCK_SIZE = 128
# Wider windows are fitted only at evenly spaced anchors (`ANCHORS_PER_WINDOW`) and linearly interpolated in between.
WIDEST_EXACT_WINDOW = 1024
ANCHORS_PER_WINDOW, BLOCK_ANCHORS = 64, 16


def kernel_weights(ratio: np.ndarray, power: int) -> np.ndarray:
    """Return tricube weights for a power of 3, or bisquare weights for a power of 2."""
    weights = (1 - np.minimum(ratio, 1) ** power) ** power
    return np.where(
        ratio <= FULL_WEIGHT_THRESHOLD,
        1.0,
        np.where(ratio > ZERO_WEIGHT_THRESHOLD, 0.0, weights),
    )


class LoessSmoother:
    """Loess smoother for series of a fixed length. With `extend`, it also extrapolates one point beyond each end.

    Interior blocks of points share one cached kernel, so memory scales with the window rather than the series length.
    """

    def __init__(
        self, length: int, window: int, degree: int, extend: bool = False
    ) -> None:
        self.length = length
        self.degree = degree
        self.extend = extend
        span = min(window, length)
        self.targets = np.arange(-1, length + 1) if extend else np.arange(length)
        block_size = BLOCK_SIZE
        if span > WIDEST_EXACT_WINDOW and not extend:
            self.targets = np.r_[
                0 : length - 1 : span // ANCHORS_PER_WINDOW, length - 1
            ]
            block_size = BLOCK_ANCHORS

        @cache
        def build_kernels(
            positions: tuple[int, ...], bandwidths: tuple[int, ...], width: int
        ) -> list[np.ndarray]:
            offset = np.arange(width)[:, None] - positions
            kernel = kernel_weights(np.abs(offset) / bandwidths, 3)
            return [kernel * offset**power for power in range(2 * degree + 1)]

        self.blocks = []
        for block in np.array_split(
            self.targets, math.ceil(len(self.targets) / block_size)
        ):
            left = np.clip(block - window // 2, 0, length - span)
            bandwidth = (
                np.maximum(block - left, left + span - 1 - block) + (window - span) // 2
            )
            start, stop = left[0], left[-1] + span
            self.blocks.append(
                (
                    slice(start, stop),
                    build_kernels(tuple(block - start), tuple(bandwidth), stop - start),
                )
            )

    def __call__(self, values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        weighted = values * weights
        weight_sum = self._moment(weights, 0)
        has_weight = weight_sum > 0
        weight_sum = np.where(has_weight, weight_sum, 1.0)
        fit = self._moment(weighted, 0) / weight_sum
        if self.degree:
            mean_offset = self._moment(weights, 1) / weight_sum
            variance = self._moment(weights, 2) / weight_sum - mean_offset**2
            covariance = self._moment(weighted, 1) / weight_sum - mean_offset * fit
            has_spread = variance > (MIN_SPREAD * (self.length - 1)) ** 2
            fit -= mean_offset * covariance / np.where(has_spread, variance, np.inf)
        if not self.extend:
            return self._between_anchors(
                np.where(has_weight, fit, values[:, self.targets])
            )
        interior = np.where(has_weight[:, 1:-1], fit[:, 1:-1], values)
        return np.where(
            has_weight, fit, np.hstack([interior[:, :1], interior, interior[:, -1:]])
        )

    def _between_anchors(self, fit: np.ndarray) -> np.ndarray:
        if len(self.targets) == self.length:
            return fit
        return np.stack(
            [
                np.interp(np.arange(self.length), self.targets, anchor_values)
                for anchor_values in fit
            ]
        )

    def _moment(self, values: np.ndarray, power: int) -> np.ndarray:
        return np.hstack(
            [
                values[:, block_slice] @ kernels[power]
                for block_slice, kernels in self.blocks
            ]
        )


class StlFitter:
    """STL decomposition for series of a fixed length and period."""

    def __init__(
        self, length: int, period: int, window: int, degree: int, robust: bool
    ) -> None:
        self.length, self.period = length, period
        self.inner_passes, self.reweightings = (2, 15) if robust else (5, 0)
        self.trend = LoessSmoother(
            length, _round_up_to_odd(math.ceil(1.5 * period / (1 - 1.5 / window))), 1
        )
        self.low_pass = LoessSmoother(length, _round_up_to_odd(period + 1), 1)
        # If the last cycle is incomplete, the first phases have one more observation than the others.
        cycles, remainder = divmod(length, period)
        self.phases = [
            (
                phases[:, None] + period * np.arange(count + 2),
                LoessSmoother(count, window, degree, extend=True),
            )
            for phases, count in (
                (np.arange(remainder), cycles + 1),
                (np.arange(remainder, period), cycles),
            )
            if len(phases)
        ]

    def __call__(self, observed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the trend and seasonal components."""
        trend = np.zeros_like(observed)
        seasonal = np.zeros_like(observed)
        for outer_pass in range(self.reweightings + 1):
            weights = (
                _robustness_weights(observed - trend - seasonal)
                if outer_pass
                else np.ones_like(observed)
            )
            for _ in range(self.inner_passes):
                seasonal = self._season(observed - trend, weights)
                trend = self.trend(observed - seasonal, weights)
        return trend, seasonal

    def _season(self, detrended: np.ndarray, weights: np.ndarray) -> np.ndarray:
        cycle = np.empty((len(detrended), self.length + 2 * self.period))
        for indices, smoother in self.phases:
            subseries, subseries_weights = (
                matrix[:, indices[:, :-2]].reshape(-1, smoother.length)
                for matrix in (detrended, weights)
            )
            cycle[:, indices] = smoother(subseries, subseries_weights).reshape(
                -1, *indices.shape
            )
        moving_avg = _moving_mean(
            _moving_mean(_moving_mean(cycle, self.period), self.period), 3
        )
        return cycle[:, self.period : -self.period] - self.low_pass(
            moving_avg, np.ones((1, self.length))
        )


def decompose(
    observed: np.ndarray, windows: dict[int, int], degree: int, robust: bool
) -> tuple[np.ndarray, dict]:
    """Return the trend and a seasonal component per period in `windows`. Multiple periods are fitted twice, shortest first."""
    fitters = {
        period: StlFitter(observed.shape[1], period, windows[period], degree, robust)
        for period in sorted(windows)
    }
    # Centring on the median does not change the fit, but gives a constant series exact zeros instead of rounding noise.
    median = np.median(observed, axis=1, keepdims=True)
    adjusted = observed - median
    seasonals = {period: np.zeros_like(observed) for period in fitters}
    for _ in range(min(len(fitters), 2)):
        for period, fitter in fitters.items():
            adjusted = adjusted + seasonals[period]
            trend, seasonals[period] = fitter(adjusted)
            adjusted = adjusted - seasonals[period]
    return trend + median, seasonals


def _round_up_to_odd(number: int) -> int:
    return number + 1 - number % 2


def _moving_mean(values: np.ndarray, points: int) -> np.ndarray:
    prefix_sums = np.hstack([np.zeros((len(values), 1)), values.cumsum(axis=1)])
    return (prefix_sums[:, points:] - prefix_sums[:, :-points]) / points


def _robustness_weights(residual: np.ndarray) -> np.ndarray:
    abs_residual = np.abs(residual)
    scale = ROBUST_SCALE * np.median(abs_residual, axis=1, keepdims=True)
    return kernel_weights(abs_residual / np.where(scale > 0, scale, np.inf), 2)
