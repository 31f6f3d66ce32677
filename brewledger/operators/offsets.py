"""Support for pandas offset aliases, such as "2W-MON", "QE-AUG" or "BME", in `series.regular_series`.

pandas is only used to generate the calendar for a reporting period. The result is an array literal with one entry per
day of that period, so each fact row is bucketed by a single array lookup, without a join or a Python UDF.
"""

import json

import numpy as np
import pandas as pd
from pandas.tseries import offsets
from pandas.tseries.frequencies import to_offset
from pyspark.sql import Column
from pyspark.sql.functions import date_add, datediff, from_json, get, lit, to_date

from brewledger.functions.calendars import MAX_SEASON_DRIFT, start_of_day
from brewledger.functions.dates import Period
from brewledger.operators.series import Frequency, make_frequency

FIXED_UNITS = {
    offsets.Day: "day",
    offsets.Hour: "hour",
    offsets.Minute: "minute",
    offsets.Second: "second",
}
# Offsets whose buckets are right-closed by default: weeks, and month, quarter and year ends.
PERIOD_END_CODES = ("W", "ME", "QE", "YE", "BME", "BQE", "BYE")
# Within a century, weekdays and leap years repeat after 28 years.
CYCLE_YEARS, CYCLE_WEEKS = 28, 1461


def frequency_from_offset(
    offset: str | offsets.BaseOffset, period: Period, closing: bool | None = None
) -> Frequency:
    """Build a `Frequency` from a pandas alias or offset over `period`. Pass the same period to `regular_series`.

    Supports any offset anchored on whole days, including business days with custom holidays and 52-53 week retail
    years, as well as any number of hours, minutes or seconds. Multiples count from the first day of the period.

    Each bucket is labelled with the anchor date that starts it or, if `closing`, ends it. Other dates are therefore
    assigned to the previous or next anchor date respectively. The default matches `pandas.Series.resample`.
    """
    offset = to_offset(offset)
    if unit := FIXED_UNITS.get(type(offset)):
        return make_frequency(offset.n, unit, period.start, bool(closing))
    if (
        offset.n < 1
        or isinstance(offset, offsets.Tick | offsets.BusinessHour)
        or type(offset) is pd.DateOffset
    ):
        raise ValueError(
            f"Expected forward steps of whole seconds, or between picked days, not {offset}"
        )
    if closing is None:
        closing = offset.base.freqstr.partition("-")[0] in PERIOD_END_CODES
    days = pd.date_range(period.start, period.end)
    first_anchor = offset.rollforward(days[0]) if closing else offset.rollback(days[0])
    anchors = pd.date_range(first_anchor, days[-1] + offset, freq=offset)
    buckets = (
        anchors.searchsorted(days)
        if closing
        else anchors.searchsorted(days, side="right") - 1
    )
    period_start = lit(period.start)
    return Frequency(
        bucket=lambda ts: _array_literal_at(
            buckets, datediff(to_date(ts), period_start)
        ),
        label=lambda bucket: start_of_day(
            date_add(
                period_start,
                _array_literal_at((anchors - days[0]).days.to_numpy(), bucket),
            )
        ),
        periods=_seasonal_periods(offset, first_anchor),
    )


def _array_literal_at(values: np.ndarray, index: Column) -> Column:
    """Look up `index` in `values`, encoded as JSON so that the array is one plan node rather than thousands."""
    return get(
        from_json(lit(json.dumps(values.tolist())), "array<int>"), index.cast("int")
    )


def _seasonal_periods(
    offset: offsets.BaseOffset, first_anchor: pd.Timestamp
) -> tuple[int, ...]:
    """Return the mean number of buckets per week and per year, rounded, where close to an integer of at least two."""
    count = len(
        pd.date_range(
            first_anchor,
            first_anchor + pd.Timedelta(weeks=CYCLE_WEEKS),
            freq=offset,
            inclusive="left",
        )
    )
    lengths = {round(mean): mean for mean in (count / CYCLE_WEEKS, count / CYCLE_YEARS)}
    return tuple(
        rounded
        for rounded, mean in lengths.items()
        if rounded >= 2 and abs(rounded / mean - 1) <= MAX_SEASON_DRIFT
    )
