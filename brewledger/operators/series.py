"""Regular time series in long format. One DataFrame holds any number of series, identified by the `by` columns.

A series has at most one row per calendar bucket, so per-series windows stay bounded regardless of fact table size.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    hour,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    log2,
    make_date,
    make_dt_interval,
    median,
    months_between,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
    year,
)

from brewledger.functions.calendars import (
    SEASONAL_PERIODS,
    UNIT_MONTHS,
    UNITS,
    Calendar,
    business_day_number_to_date,
    business_day_number,
    day_number_to_date,
    day_number,
    start_of_day,
    season_lengths,
)
from brewledger.functions.columns import ColumnOrName, as_column, alias_columns
from brewledger.functions.dates import Period
from brewledger.functions.money import money_sum
from brewledger.functions.numeric import change_pct, pct


@dataclass(frozen=True)
class Frequency:
    """A resampling frequency that maps timestamps to consecutive bucket indexes, and bucket indexes to labels.

    `periods` holds the typical seasonal periods for this frequency, measured in buckets.
    """

    bucket: Callable[[Column], Column]
    label: Callable[[Column], Column]
    periods: tuple[int, ...]


def _month_frequency(months: int, periods: tuple[int, ...]) -> Frequency:
    def bucket_label(bucket: Column) -> Column:
        return start_of_day(
            make_date(floor(bucket * months / 12), bucket * months % 12 + 1, lit(1))
        )

    return Frequency(
        lambda ts: floor((year(ts) * 12 + F.month(ts) - 1) / months),
        bucket_label,
        periods,
    )


def _hour_label(bucket: Column) -> Column:
    return start_of_day(day_number_to_date(floor(bucket / 24))) + make_dt_interval(
        lit(0), pmod(bucket, lit(24))
    )


# Weeks are labelled by their last day (Sunday). Weekend dates roll back to the preceding business day.
FREQUENCIES = {
    "hour": Frequency(
        lambda ts: day_number(ts) * 24 + hour(ts), _hour_label, SEASONAL_PERIODS["hour"]
    ),
    "day": Frequency(
        day_number,
        lambda bucket: start_of_day(day_number_to_date(bucket)),
        SEASONAL_PERIODS["day"],
    ),
    "business_day": Frequency(
        business_day_number,
        lambda bucket: start_of_day(business_day_number_to_date(bucket)),
        SEASONAL_PERIODS["business_day"],
    ),
    "week": Frequency(
        lambda ts: floor(day_number(ts) / 7),
        lambda bucket: start_of_day(day_number_to_date(bucket * 7 + 6)),
        SEASONAL_PERIODS["week"],
    ),
    **{
        unit: _month_frequency(months, SEASONAL_PERIODS.get(unit, ()))
        for unit, months in UNIT_MONTHS.items()
    },
}


def make_frequency(
    multiple: int, unit: str, anchor: date | datetime, closing: bool = False
) -> Frequency:
    """Create a frequency of `multiple` units per bucket, such as fortnights, shifts or fiscal years.

    Buckets are aligned so that one starts at `anchor`. With `closing`, one ends on the `anchor` date instead, and each
    bucket is labelled by its last day. Month-based buckets anchored on a month end stay aligned to month ends.
    """
    if (
        unit not in UNITS
        or multiple < 1
        or (closing and unit in ("hour", "minute", "second"))
    ):
        raise ValueError(
            f"Expected a positive multiple of one of {UNITS}, and whole days for closing buckets"
        )
    anchor_ts = lit(str(anchor)).cast("timestamp_ntz")
    is_month_end = (anchor + timedelta(days=1)).day == 1
    calendar = Calendar(lit(unit), lit(multiple), anchor_ts, lit(is_month_end))
    to_bucket = (
        (lambda ts: calendar.step_from(start_of_day(ts))) if closing else calendar.step
    )
    return Frequency(to_bucket, calendar.instant, season_lengths(unit, multiple))


def regular_series(
    facts: DataFrame,
    time_col: str,
    measures: Mapping[str, Column],
    frequencies: Sequence[str] | Mapping[str, Frequency] = ("month",),
    by: Sequence[str] = (),
    period: Period | None = None,
    fill: float | None = 0,
    additive: bool = False,
) -> DataFrame:
    """Resample facts to one row per series, `frequency` and `bucket_at`, including empty buckets.

    `frequencies` is a sequence of `FREQUENCIES` keys, or a mapping of custom names to `make_frequency` results. Each
    series covers `period` if given, otherwise its own first to last bucket. `fill` is the value for empty buckets;
    pass None if an empty bucket means missing data rather than zero. Facts with a null timestamp are dropped.

    Set `additive` if all measures are sums or counts. Facts are then pre-aggregated once, to the intervals that no
    bucket boundary splits, and only those partial totals are replicated for each frequency.
    """
    freq_by_name = (
        frequencies
        if isinstance(frequencies, Mapping)
        else {name: FREQUENCIES[name] for name in frequencies}
    )

    def per_frequency(make_expr: Callable[[Frequency], Column]) -> Column:
        return coalesce(
            *[
                when(col("frequency") == name, make_expr(freq))
                for name, freq in freq_by_name.items()
            ]
        )

    def make_bucket_fn(ts: Column) -> Callable[[Frequency], Column]:
        return lambda freq: freq.bucket(ts.cast("timestamp_ntz")).cast("long")

    bucket_cols = {
        f"_bucket_{i}": make_bucket_fn(col(time_col))(freq)
        for i, freq in enumerate(freq_by_name.values())
    }
    bucketed = facts.filter(
        period.contains(to_date(time_col)) if period else isnotnull(time_col)
    ).withColumns(bucket_cols)
    if additive and len(freq_by_name) > 1:
        bucketed = bucketed.groupBy(*by, *bucket_cols).agg(*alias_columns(**measures))
        measures = {name: F.sum(name) for name in measures}
    bucket_keys = [
        struct(*alias_columns(frequency=lit(name), _filled=bucket))
        for name, bucket in zip(freq_by_name, bucket_cols)
    ]
    aggregated = (
        bucketed.select("*", inline(array(*bucket_keys)))
        .groupBy(*by, "frequency", "_filled")
        .agg(*alias_columns(**measures))
    )
    period_bounds = (
        [f"{period.start} 00:00:00", f"{period.end} 23:59:59"] if period else []
    )
    bucket_bounds = [
        per_frequency(make_bucket_fn(lit(bound))) for bound in period_bounds
    ]
    buckets = fill_missing_buckets(
        aggregated, [*by, "frequency"], list(measures), fill, bucket_bounds
    )
    bucket_at = per_frequency(lambda freq: freq.label(col("_bucket"))).alias(
        "bucket_at"
    )
    return buckets.select(*by, "frequency", bucket_at, *measures)


def fill_missing_buckets(
    df: DataFrame,
    series_keys: Sequence[str],
    measures: Sequence[str],
    fill: float | None,
    bounds: Sequence[Column] = (),
) -> DataFrame:
    """Expand one row per non-empty bucket (`_filled`) to one row per bucket (`_bucket`), using `fill` for the gaps.

    Each series covers the first to last bucket in `bounds` if given, otherwise its own range. Every input row also
    generates the empty buckets up to the next row, and the first row generates any leading ones.
    """
    source_bucket = col("_filled")
    bucket_window = Window.partitionBy(*series_keys).orderBy("_filled")
    lower_bound, upper_bound = bounds or (source_bucket, source_bucket)
    range_cols = {
        "_first": when(
            lag(source_bucket).over(bucket_window).isNull(), lower_bound
        ).otherwise(source_bucket),
        "_last": coalesce(lead(source_bucket).over(bucket_window) - 1, upper_bound),
    }
    buckets = df.withColumns(range_cols).withColumn(
        "_bucket", explode(sequence("_first", "_last"))
    )
    has_data = col("_bucket") == source_bucket
    return buckets.withColumns(
        {name: when(has_data, col(name)).otherwise(fill) for name in measures}
    )


def reindex_to_calendar(
    totals: DataFrame, time_col: str, calendar: Column
) -> DataFrame:
    """Left-join `totals` to the date spine generated by `calendar` and zero-fill gaps, even if `totals` is empty."""
    return (
        totals.sparkSession.range(0, 1, 1, 1)
        .select(calendar.alias(time_col))
        .join(totals, time_col, "left")
        .fillna(0)
    )


def to_metric_series(
    monthly: DataFrame, metric: str, value_col: str, segment: ColumnOrName | None = None
) -> DataFrame:
    """Convert a column of a monthly table to a long-format `metric` series, per `segment` or as a single total."""
    segment = lit("total") if segment is None else segment
    return monthly.select(
        *alias_columns(
            metric=lit(metric),
            segment=segment,
            month_start="month_start",
            observed=col(value_col).cast("double"),
        )
    )


def moving_average(
    value_col: str, by: Sequence[str], time_col: str, window_size: int = 7
) -> Column:
    """Return the trailing moving average of a gap-free series, or null until the window is full."""
    time_window = Window.partitionBy(*by).orderBy(time_col)
    return when(
        row_number().over(time_window) >= window_size,
        avg(value_col).over(time_window.rowsBetween(1 - window_size, 0)),
    )


def trim_to_positive_span(
    series: DataFrame, by: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Trim each series to the range from its first to its last positive value, and null non-positive values within."""
    is_positive = col(value_col) > 0
    series_window = Window.partitionBy(*by)
    positive_time = when(is_positive, col(time_col))
    is_in_span = col(time_col).between(
        F.min(positive_time).over(series_window),
        F.max(positive_time).over(series_window),
    )
    flagged = series.withColumns(
        {"_inside": is_in_span, value_col: when(is_positive, col(value_col))}
    )
    return flagged.filter("_inside").drop("_inside")


def is_in_last_n(n: int, by: Sequence[str], time_col: str) -> Column:
    """Return whether a row is among the last `n` rows of its series."""
    return row_number().over(Window.partitionBy(*by).orderBy(desc(time_col))) <= n


def seasonal_index(
    monthly: DataFrame,
    by: Sequence[str],
    value_col: str,
    window_size: int = 12,
    min_points: int = 6,
    lookback_months: int = 24,
) -> DataFrame:
    """Compute each calendar month's median ratio to the centred moving average over the last `lookback_months`.

    Returns twelve rows per series. Unlike seasonal decomposition, this handles months in which a product was delisted,
    treating them as missing rather than as zero demand.
    """
    centered_window = (
        Window.partitionBy(*by)
        .orderBy("month_start")
        .rowsBetween(-(window_size // 2), (window_size - 1) // 2)
    )
    level = when(
        count(value_col).over(centered_window) >= min_points,
        avg(value_col).over(centered_window),
    )
    ratios = trim_to_positive_span(monthly, by, "month_start", value_col).withColumn(
        "ratio",
        when(is_in_last_n(lookback_months, by, "month_start"), col(value_col) / level),
    )
    medians = [
        median(when(F.month("month_start") == month, col("ratio")))
        for month in range(1, 13)
    ]
    profiles = ratios.groupBy(*by).agg(array(*medians).alias("profile"))
    return profiles.select(
        *by, posexplode("profile").alias("place", "demand_index")
    ).select(
        *by,
        *alias_columns(
            month_of_year=col("place") + 1,
            demand_index="demand_index",
            index_log2=log2("demand_index"),
        ),
    )


def with_peak_and_trough(
    profile: DataFrame, by: Sequence[str], value: ColumnOrName
) -> DataFrame:
    """Add each seasonal profile's peak month, trough month and amplitude. Ties go to the earlier `month_of_year`."""
    value, profile_window = as_column(value), Window.partitionBy(*by)

    def argmin_month(measure: Column) -> Column:
        return F.min(when(value.isNotNull(), struct(measure, "month_of_year"))).over(
            profile_window
        )["month_of_year"]

    return profile.withColumns(
        {
            "peak_month": argmin_month(-value),
            "trough_month": argmin_month(value),
            "amplitude": try_divide(
                F.max(value).over(profile_window), F.min(value).over(profile_window)
            )
            - 1,
        }
    )


def year_on_year(
    series: DataFrame, history: Period, stocks: Sequence[str] = ()
) -> DataFrame:
    """Compare the last twelve months with the previous twelve for each metric and segment.

    Metrics in `stocks` are point-in-time levels rather than flows, so their last month is compared with the same
    month a year earlier.
    """
    is_flow = ~col("metric").isin(*stocks)
    month = col("month_start")
    months_ago = months_between(lit(history.end.replace(day=1)), month)

    def annual_value(offset_months: int) -> Column:
        is_included = (months_ago == offset_months) | (
            is_flow & months_ago.between(offset_months, offset_months + 11)
        )
        return money_sum(when(is_included, col("observed")))

    history_value = when(
        months_ago.between(0, history.month_count - 1), col("observed")
    )
    totals = series.groupBy("metric", "segment").agg(
        *alias_columns(
            recent=annual_value(0),
            previous=annual_value(12),
            history_total=when(is_flow, money_sum(history_value)),
        )
    )
    return totals.withColumn("growth_pct", change_pct("recent", "previous"))


def pct_of_group_total(value_col: str, by: Sequence[str]) -> Column:
    """Return each row's value as a percentage of its group total. Intended for already aggregated tables."""
    return pct(value_col, F.sum(value_col).over(Window.partitionBy(*by)))
