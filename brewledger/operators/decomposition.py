"""Seasonal-trend decomposition (STL and MSTL) of grouped time series, and statistics derived from the components."""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    median,
    month,
    pandas_udf,
    row_number,
    size,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    var_samp,
    weekday,
    when,
    year,
    zeroifnull,
)
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from brewledger.functions.calendars import SEASONAL_PERIODS
from brewledger.functions.columns import is_true, alias_columns
from brewledger.functions.numeric import clip, pct
from brewledger.operators import loess
from brewledger.operators.calendars import InferredCalendars
from brewledger.operators.frames import repartition_across_cores
from brewledger.operators.series import is_in_last_n
from brewledger.sources.scratch import stored

cloudpickle.register_pickle_by_value(loess)

STL_WINDOW = 7
STL_DEGREE = 0
# Each task fits series of equal length together, in batches limited to roughly this many points.
MAX_POINTS_PER_BATCH = 1 << 20


def stl(
    series: DataFrame,
    by: Sequence[str],
    time: str,
    period: int | DataFrame | None = None,
    seasonal_window: int = STL_WINDOW,
    seasonal_degree: int = STL_DEGREE,
    robust: bool = True,
) -> DataFrame:
    """Decompose the `observed` values of gap-free series into `trend`, `seasonal` and `residual` using STL.

    If `period` is omitted, each series uses the shortest seasonal period of its calendar, e.g. 7 for daily data and 26
    for fortnightly. Calendars are inferred from `time`, unless `period` is the result of `InferredCalendars.seasons()`
    or `summary()`. That DataFrame's `periods` column may hold custom periods, in ascending order.

    A series keeps its rows but gets null components if it contains a null, has fewer than two full periods, or has an
    inferred calendar that is non-seasonal or that it does not match exactly. The seasonal smoother is locally constant
    by default, because a linear fit through three cycles is almost exact and makes the robustness weights degenerate.
    """
    periods = [period] if isinstance(period, int) else period
    config = _DecompositionConfig(
        True, seasonal_window, seasonal_degree, seasonal_degree, robust
    )
    return _decompose(series, by, time, periods, config)


def mstl(
    series: DataFrame,
    by: Sequence[str],
    time: str,
    periods: Sequence[int] | DataFrame | None = None,
    seasonal_degree: int = 1,
    robust: bool = True,
) -> DataFrame:
    """Decompose like `stl`, but with multiple seasonalities and one `seasonal_<period>` column per period.

    With inferred periods, there is a column for each period in `SEASONAL_PERIODS` and for any other period fitted to
    at least one series. A seasonal component is null if the series lacks that period or has fewer than two full cycles
    of it. If only one period remains, it is fitted as in `stl`. Memory use is linear in series length, even for long
    periods such as the 8,766 hours in a year.
    """
    return _decompose(
        series,
        by,
        time,
        periods,
        _DecompositionConfig(False, STL_WINDOW, STL_DEGREE, seasonal_degree, robust),
    )


def component_strength(components: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each series' `points` count and its trend and seasonal strengths relative to the residual (0 to 1)."""

    def strength(component: str) -> Column:
        variance = var_samp(col(component) + col("residual"))
        return when(variance == 0, 0.0).otherwise(
            clip(1 - try_divide(var_samp("residual"), variance), 0.0, 1.0)
        )

    component_cols = [
        column
        for column in components.columns
        if column == "trend" or column.startswith("seasonal")
    ]
    return components.groupBy(*by).agg(
        count("*").cast("int").alias("points"),
        *[strength(name).alias(f"{name}_strength") for name in component_cols],
    )


def seasonal_profile(
    components: DataFrame, by: Sequence[str], recent_months: int = 24
) -> DataFrame:
    """Compute each calendar month's seasonal effect: the mean in original units and the recent median as % of trend."""
    recent_pct = when(
        is_in_last_n(recent_months, by, "month_start"), pct("seasonal", "trend")
    )
    return (
        components.where(isnotnull("trend"))
        .withColumn("recent_pct", recent_pct)
        .groupBy(*by, month("month_start").alias("month_of_year"))
        .agg(
            *alias_columns(
                years_observed=count("*").cast("int"),
                mean_effect=avg("seasonal"),
                median_effect_pct=median("recent_pct"),
            )
        )
    )


def weekday_profile(
    components: DataFrame, by: Sequence[str], time: str, weekly_col: str
) -> DataFrame:
    """Average `observed` and `weekly_col` by day of week (Monday = 0), and compute the weekend-to-weekday ratio."""
    weekday_stats = components.groupBy(*by, weekday(time).alias("weekday_number")).agg(
        *alias_columns(
            days=count("*"),
            total=F.sum("observed"),
            mean_observed=avg("observed"),
            weekly_effect=avg(weekly_col),
        )
    )
    series_window = Window.partitionBy(*by)
    is_weekend = col("weekday_number") >= 5
    mean = col("mean_observed")
    weekend_mean, weekday_mean = (
        avg(when(mask, mean)).over(series_window) for mask in (is_weekend, ~is_weekend)
    )
    return weekday_stats.select(
        *by,
        "weekday_number",
        "mean_observed",
        try_divide(weekend_mean, weekday_mean).alias("weekend_ratio"),
        "weekly_effect",
        pct(
            "weekly_effect",
            F.sum("total").over(series_window) / F.sum("days").over(series_window),
        ).alias("weekly_effect_pct"),
    )


def with_outlier_flags(
    components: DataFrame, by: Sequence[str], time: str, warmup: int = 12, k: float = 2
) -> DataFrame:
    """Flag points whose residual, relative to the trend, is more than `k` standard deviations from zero.

    The first `warmup` points are skipped, because the low trend of an early-stage business inflates relative residuals.
    """
    series_window = Window.partitionBy(*by)
    relative_residual = when(
        row_number().over(series_window.orderBy(time)) > warmup,
        try_divide("residual", "trend"),
    )
    stddev = stddev_samp("relative_residual").over(series_window)
    is_outlier = is_true(F.abs("relative_residual") > stddev * k)
    return components.withColumn("relative_residual", relative_residual).withColumns(
        {
            "is_outlier": is_outlier,
            "outlier_sigmas": when(is_outlier, try_divide("relative_residual", stddev)),
        }
    )


def residual_spread_by_year(
    components: DataFrame, by: Sequence[str], time: str
) -> DataFrame:
    """Compute the residual standard deviation per year, to check whether noise grows with the series level."""
    return components.groupBy(*by, year(time).alias("year")).agg(
        stddev_samp("residual").alias("residual_sd")
    )


class _DecompositionConfig(NamedTuple):
    """STL and MSTL settings.

    `is_single` restricts the fit to the shortest period. `lone_window` and `lone_degree` configure the seasonal
    smoother when one period is fitted; `degree` applies when several are.
    """

    is_single: bool
    lone_window: int
    lone_degree: int
    degree: int
    robust: bool


def _decompose(
    series: DataFrame,
    by: Sequence[str],
    time: str,
    periods: Sequence[int] | DataFrame | None,
    config: _DecompositionConfig,
) -> DataFrame:
    """Collect each series into one row of arrays, fit the rows in batches with a pandas UDF, and explode the result."""
    if (
        config.lone_window < 7
        or config.lone_window % 2 == 0
        or config.degree not in (0, 1)
    ):
        raise ValueError(
            "A seasonal window must be odd and at least 7, and its degree 0 or 1"
        )
    if periods is None:
        if not isinstance(
            series.schema[time].dataType, DateType | TimestampNTZType | TimestampType
        ):
            raise ValueError(
                f"A period can be inferred only from days or instants; give one for {time}"
            )
        series = stored(series.select(*by, time, "observed"))
        periods = InferredCalendars(series, by, time).seasons()
    points = sort_array(
        collect_list(struct(time, col("observed").cast("double").alias("observed")))
    )
    series_arrays = series.groupBy(*by).agg(
        points[time].alias(time), points["observed"].alias("observed")
    )
    if isinstance(periods, DataFrame):
        gap_free = periods.where("missing_points = 0 AND stray_points = 0")
        series_arrays, periods = _with_inferred_periods(
            series_arrays, by, time, gap_free
        ), ([] if config.is_single else _collect_seasonal_periods(gap_free))
    elif (periods := sorted(set(periods))) and periods[0] >= 2:
        series_arrays = series_arrays.withColumn("_periods", lit(periods))
    else:
        raise ValueError(f"Seasonal periods must be at least 2, not {periods}")
    seasonal_cols = (
        ["seasonal"]
        if config.is_single
        else [f"seasonal_{period}" for period in periods]
    )
    fit_result = _make_batch_fitter(seasonal_cols, *config)("observed", "_periods")
    fitted = (
        (repartition_across_cores(series_arrays) if by else series_arrays)
        .withColumn("_fit", fit_result)
        .select("*", "_fit.*")
    )
    adjusted = col("observed") - sum(zeroifnull(name) for name in seasonal_cols)
    return fitted.select(
        *by, inline(arrays_zip(time, "observed", "trend", *seasonal_cols))
    ).withColumns(
        {
            "residual": adjusted - col("trend"),
            "adjusted": when(isnotnull("trend"), adjusted),
        }
    )


def _collect_seasonal_periods(calendars: DataFrame) -> list[int]:
    """Return the periods that get a column: those in `SEASONAL_PERIODS` and any with two full cycles in some series."""
    candidates = calendars.select("point_count", explode("periods").alias("period"))
    valid_periods = (
        candidates.where("period >= 2 AND point_count >= 2 * period")
        .select("period")
        .distinct()
    )
    return sorted(set().union(*SEASONAL_PERIODS.values(), *valid_periods.collect()))


def _with_inferred_periods(
    series_arrays: DataFrame, by: Sequence[str], time: str, gap_free: DataFrame
) -> DataFrame:
    """Add `_periods` to each series that has exactly one row per calendar step; it is null for the rest."""
    join_key = struct(lit(0), *by).alias("_series")
    joined = series_arrays.select("*", join_key).join(
        gap_free.select(
            join_key, *alias_columns(_points="point_count", _periods="periods")
        ),
        "_series",
        "left",
    )
    return joined.withColumn(
        "_periods", when(col("_points") == size(time), col("_periods"))
    )


def _make_batch_fitter(
    seasonal_cols: Sequence[str],
    is_single: bool,
    stl_window: int,
    stl_degree: int,
    mstl_degree: int,
    robust: bool,
) -> Callable[[str, str], Column]:
    output_cols = ["trend", *seasonal_cols]

    def fit_components(
        observed: np.ndarray, periods: Sequence[int]
    ) -> dict[str, np.ndarray]:
        if len(periods) == 1:
            trend, seasonals = loess.decompose(
                observed, {periods[0]: stl_window}, stl_degree, robust
            )
        else:
            windows = {
                period: STL_WINDOW + 4 * i for i, period in enumerate(periods, start=1)
            }
            trend, seasonals = loess.decompose(observed, windows, mstl_degree, robust)
        fitted_cols = (
            seasonal_cols
            if is_single
            else [f"seasonal_{period}" for period in seasonals]
        )
        return {"trend": trend} | dict(zip(fitted_cols, seasonals.values()))

    @pandas_udf(", ".join(f"{name} array<double>" for name in output_cols))
    def fit(batch: pd.Series, candidate_periods: pd.Series) -> pd.DataFrame:
        row_groups = defaultdict(list)
        for row, (values, periods) in enumerate(zip(batch, candidate_periods)):
            if periods is not None and np.isfinite(values).all():
                if valid_periods := tuple(
                    int(period) for period in periods if 2 <= period <= len(values) / 2
                ):
                    row_groups[
                        len(values), valid_periods[:1] if is_single else valid_periods
                    ].append(row)
        # Unfitted components stay empty; `arrays_zip` pads them with nulls later.
        columns = {name: [np.empty(0)] * len(batch) for name in output_cols}
        for (length, valid_periods), rows in row_groups.items():
            for chunk in np.array_split(
                rows,
                min(len(rows), math.ceil(len(rows) * length / MAX_POINTS_PER_BATCH)),
            ):
                for name, matrix in fit_components(
                    np.stack(batch.iloc[chunk].tolist()), valid_periods
                ).items():
                    for row, values in zip(chunk, matrix):
                        columns[name][row] = values
        return pd.DataFrame(columns)

    return fit
