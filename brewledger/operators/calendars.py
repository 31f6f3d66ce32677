"""Infer the calendar of each time series from its timestamps: frequency, anchor and missing points.

Gaps between consecutive timestamps are counted per series, and the most frequent gap determines the calendar. Missing
points are computed arithmetically from each gap, without generating a date spine. To handle skewed series, previous
timestamps are looked up within sub-partitions, and gap counts are partially aggregated before the shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    day,
    explode,
    floor,
    greatest,
    hour,
    isnotnull,
    last_day,
    least,
    lit,
    make_dt_interval,
    minute,
    second,
    sequence,
    struct,
    to_date,
    weekday,
    when,
)

from brewledger.functions.calendars import (
    BUSINESS_DAY,
    SEASONAL_PERIODS,
    UNIT_MONTHS,
    UNIT_SECONDS,
    Calendar,
    day_number,
    start_of_day,
)
from brewledger.functions.columns import map_literals, alias_columns
from brewledger.functions.dates import month_diff, seconds_between
from brewledger.operators.joins import lookup_join
from brewledger.operators.ranking import with_nearest_non_null
from brewledger.operators.series import fill_missing_buckets
from brewledger.sources.scratch import stored

CALENDAR_COLUMNS = ["frequency", "multiple", "anchor_at", "on_month_ends"]
MIN_POINTS = 3
STEPS_PER_ROW = 10_000


class InferredCalendars:
    """Inferred calendars for the time series in `facts`, keyed by the `by` columns. Null is a valid key value.

    A series consists of the distinct dates or timestamps in `time`, truncated to the second. Null times are ignored.
    """

    def __init__(self, facts: DataFrame, by: Sequence[str], time: str) -> None:
        self._by = list(by)
        timestamp = col(time).cast("timestamp_ntz")
        time_of_day = make_dt_interval(
            lit(0), hour(timestamp), minute(timestamp), second(timestamp)
        )
        key_cols = {
            "_series": struct(*by) if by else lit(0),
            "_at": start_of_day(timestamp) + time_of_day,
        }
        self._facts = facts.filter(isnotnull(time)).withColumns(key_cols)

    def summary(self) -> DataFrame:
        """Return each series' `point_count`, calendar, `missing_points`, `stray_points` and seasonal `periods`.

        Each gap is expressed in the largest unit that divides it evenly: years, quarters or months if both timestamps
        are at midnight and either share a day of the month or are month ends; otherwise weeks, days and so on.
        `frequency` and `multiple` come from the most frequent gap, with ties going to the earliest, and `anchor_at` is
        the start of its first occurrence. A daily series uses business days if it spans a weekend but has no weekend
        points.

        Missing points are calendar steps within the series' range that have no data; stray points fall between steps.
        With fewer than three points no calendar is inferred, and the calendar columns and both of these counts are
        null. `periods` depends only on the frequency, and is empty if the frequency has no seasonality.
        """
        missing_count = greatest(col("_last") - col("_first") + 1, lit(0))
        counts = (
            self._steps_in_gaps()
            .groupBy("_series", "point_count", *CALENDAR_COLUMNS)
            .agg(
                *alias_columns(
                    missing_points=F.sum(missing_count),
                    stray_points=count_if("_is_stray"),
                )
            )
        )
        periods = map_literals(
            "frequency",
            {unit: list(lengths) for unit, lengths in SEASONAL_PERIODS.items()},
        )
        return counts.select(
            *self._keys(),
            "point_count",
            *CALENDAR_COLUMNS,
            *(
                when(isnotnull("frequency"), col(name)).alias(name)
                for name in ("missing_points", "stray_points")
            ),
            coalesce(periods, array()).alias("periods"),
        )

    def seasons(self) -> DataFrame:
        """Return `summary` with `periods` in each series' own steps, e.g. 26 rather than 52 for fortnightly data."""
        return self.summary().withColumn("periods", Calendar.of_row().seasons())

    def missing_points(self) -> DataFrame:
        """Return one row per series and missing timestamp (`missing_at`)."""
        first, last = col("_first"), col("_last")
        missing_ranges = self._steps_in_gaps().filter(first <= last)
        chunks = missing_ranges.withColumn(
            "_first", explode(sequence(first, last, lit(STEPS_PER_ROW)))
        )
        steps = chunks.withColumn(
            "_step", explode(sequence(first, least(last, first + STEPS_PER_ROW - 1)))
        )
        return steps.select(
            *self._keys(), Calendar.of_row().instant(col("_step")).alias("missing_at")
        )

    def regular_series(
        self, measures: Mapping[str, Column], fill: float | None = 0
    ) -> DataFrame:
        """Resample like `series.regular_series`, using each series' own calendar. Series without one are dropped.

        A row that falls between steps is assigned to the preceding step.
        """
        calendar = Calendar.of_row()
        series_cols = ["_series", *CALENDAR_COLUMNS]
        joined = lookup_join(
            self._facts,
            self._calendars.dropna(subset="frequency"),
            "_series",
            how="inner",
        )
        aggregated = joined.groupBy(
            *series_cols, calendar.step(col("_at")).alias("_filled")
        ).agg(*alias_columns(**measures))
        buckets = fill_missing_buckets(aggregated, series_cols, list(measures), fill)
        bucket_at = calendar.instant(col("_bucket")).alias("bucket_at")
        return buckets.select(
            *self._keys(), "frequency", "multiple", bucket_at, *measures
        )

    @cached_property
    def _gaps(self) -> DataFrame:
        points = self._facts.select("_series", "_at").distinct()
        lagged = with_nearest_non_null(points, "_series", ["_at"], "_since", col("_at"))
        return stored(lagged.select("_series", "_since", "_at"))

    @cached_property
    def _calendars(self) -> DataFrame:
        ts = col("_at")
        week = floor(day_number(col("_at")) / 7)
        histogram = self._gaps.groupBy(
            "_series", _interval_between(col("_since"), ts).alias("gap")
        ).agg(
            *alias_columns(
                points=count("*"),
                anchor_at=F.min("_since"),
                first_week=F.min(week),
                last_week=F.max(week),
            ),
            *alias_columns(
                on_weekdays=bool_and(weekday(ts) < 5),
                on_month_ends=bool_and(_is_month_end(ts)),
            ),
        )
        candidate = struct(
            (-col("points")).alias("rarity"),
            "anchor_at",
            "gap.frequency",
            "gap.multiple",
        )
        series_stats = histogram.groupBy("_series").agg(
            *alias_columns(
                point_count=F.sum("points"),
                best=when(
                    F.sum("points") >= MIN_POINTS,
                    F.min(when(isnotnull("gap"), candidate)),
                ),
                skips_weekends=bool_and("on_weekdays")
                & (F.min("first_week") < F.max("last_week")),
                on_month_ends=bool_and("on_month_ends"),
            )
        )
        unit = col("best.frequency")
        is_business_day = (
            (unit == "day") & (col("best.multiple") == 1) & col("skips_weekends")
        )
        calendar_cols = alias_columns(
            frequency=when(is_business_day, BUSINESS_DAY).otherwise(unit),
            multiple="best.multiple",
            anchor_at="best.anchor_at",
            on_month_ends=when(
                unit.isNotNull(), col("on_month_ends") & unit.isin(*UNIT_MONTHS)
            ),
        )
        return stored(series_stats.select("_series", "point_count", *calendar_cols))

    def _steps_in_gaps(self) -> DataFrame:
        """Return each point with the `_first` and `_last` calendar steps strictly between it and the previous point."""
        calendar, ts = Calendar.of_row(), col("_at")
        step_bounds = {
            "_first": calendar.step(col("_since")) + 1,
            "_last": calendar.step_from(ts) - 1,
        }
        points = lookup_join(
            self._gaps, self._calendars, "_series", how="inner"
        ).withColumns(step_bounds)
        return points.withColumn("_is_stray", calendar.step(ts) == col("_last"))

    def _keys(self) -> list[Column]:
        return [col("_series")[name].alias(name) for name in self._by]


def _is_month_end(ts: Column) -> Column:
    return to_date(ts) == last_day(ts)


def _interval_between(start: Column, end: Column) -> Column:
    """Return the interval between two timestamps as a (`frequency`, `multiple`) struct, or null if either is null."""

    def in_largest_unit(length: Column, unit_sizes: Mapping[str, int]) -> Column:
        def to_interval(unit: str) -> Column:
            return struct(
                *alias_columns(
                    frequency=lit(unit),
                    multiple=(length / unit_sizes[unit]).try_cast("int"),
                )
            )

        return coalesce(
            *(
                when(length % size == 0, to_interval(unit))
                for unit, size in unit_sizes.items()
            )
        )

    both_midnight = (start == start_of_day(start)) & (end == start_of_day(end))
    is_month_aligned = (day(start) == day(end)) | (
        _is_month_end(start) & _is_month_end(end)
    )
    return when(
        both_midnight & is_month_aligned,
        in_largest_unit(month_diff(end, start), UNIT_MONTHS),
    ).otherwise(in_largest_unit(seconds_between(end, start).cast("long"), UNIT_SECONDS))
