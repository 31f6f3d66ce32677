"""Column expressions for regular calendars: timestamps at integer steps before or after an anchor.

Calendar fields are columns, so each row can use a different calendar. Timestamps are timezone-naive, and every day
has 24 hours.
"""

from dataclasses import dataclass, fields

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    coalesce,
    col,
    date_from_unix_date,
    floor,
    last_day,
    least,
    lit,
    pmod,
    timestamp_add,
    to_date,
    transform,
    unix_date,
    weekday,
    when,
)

from brewledger.functions.columns import map_literals
from brewledger.functions.dates import month_diff, seconds_between

# Month-based and fixed-duration units, longest first.
UNIT_MONTHS = {"year": 12, "quarter": 3, "month": 1}
UNIT_SECONDS = {
    "week": 604_800,
    "day": 86_400,
    "hour": 3_600,
    "minute": 60,
    "second": 1,
}
BUSINESS_DAY = "business_day"
UNITS = (*UNIT_MONTHS, BUSINESS_DAY, *UNIT_SECONDS)
# Typical seasonal periods for each unit: daily or weekly, and yearly.
SEASONAL_PERIODS = {
    "hour": (24, 8766),
    "day": (7, 365),
    BUSINESS_DAY: (5, 261),
    "week": (52,),
    "month": (12,),
    "quarter": (4,),
}
# Seasonal periods extended to every unit that can express a daily or yearly cycle.
CYCLE_LENGTHS = {
    **SEASONAL_PERIODS,
    "minute": (1_440, 525_960),
    "second": (86_400, 31_557_600),
}
# Maximum relative error allowed when rounding a cycle length to a whole number of steps.
MAX_SEASON_DRIFT = 0.02
# Day numbers start on a Monday, so week boundaries fall on multiples of seven.
EPOCH_WEEKDAY = 3


@dataclass(frozen=True)
class Calendar:
    """A regular time grid with a step size of `multiple` units of `frequency` and step 0 at `anchor_at`.

    Month-based steps keep the anchor's day of month, clamped to the last day of shorter months, or always use the
    last day if `on_month_ends` is true. Business-day steps skip Saturday and Sunday.
    """

    frequency: Column
    multiple: Column
    anchor_at: Column
    on_month_ends: Column

    @classmethod
    def of_row(cls) -> "Calendar":
        """Build a calendar from the columns that match its field names."""
        return cls(*(col(field.name) for field in fields(cls)))

    def instant(self, step: Column) -> Column:
        """Return the timestamp of a step index."""
        units = step * self.multiple
        anchor_date = to_date(self.anchor_at)
        shifted_date = add_months(
            anchor_date, (units * map_literals(self.frequency, UNIT_MONTHS)).cast("int")
        )
        step_date = (
            when(
                self.frequency == BUSINESS_DAY,
                business_day_number_to_date(business_day_number(anchor_date) + units),
            )
            .when(self.on_month_ends, last_day(shifted_date))
            .otherwise(shifted_date)
        )
        fixed_duration_ts = timestamp_add(
            "SECOND",
            units * map_literals(self.frequency, UNIT_SECONDS).cast("long"),
            self.anchor_at,
        )
        return coalesce(
            fixed_duration_ts, start_of_day(step_date) + self._time_of_day()
        )

    def step(self, at: Column) -> Column:
        """Return the index of the last step at or before a timestamp."""
        day = to_date(at - self._time_of_day())
        anchor_date = to_date(self.anchor_at)
        is_partial_month = (day < last_day(day)) & (
            self.on_month_ends | (F.day(day) < F.day(anchor_date))
        )
        units = coalesce(
            floor(seconds_between(at, self.anchor_at)).cast("long")
            / map_literals(self.frequency, UNIT_SECONDS),
            (month_diff(day, anchor_date) - is_partial_month.cast("int"))
            / map_literals(self.frequency, UNIT_MONTHS),
            business_day_number(day) - business_day_number(anchor_date),
        )
        return floor(floor(units) / self.multiple)

    def step_from(self, at: Column) -> Column:
        """Return the index of the first step at or after a timestamp."""
        return self.step(timestamp_add("MICROSECOND", lit(-1), at)) + 1

    def seasons(self) -> Column:
        """Return this calendar's seasonal periods. Column equivalent of `season_lengths`."""

        def cycle_to_steps(cycle: Column) -> Column:
            steps = F.round(cycle / self.multiple).cast("int")
            return when(
                (steps >= 2)
                & (F.abs(steps * self.multiple - cycle) <= MAX_SEASON_DRIFT * cycle),
                steps,
            )

        cycles = map_literals(
            self.frequency,
            {unit: list(lengths) for unit, lengths in CYCLE_LENGTHS.items()},
        )
        return array_compact(transform(coalesce(cycles, array()), cycle_to_steps))

    def _time_of_day(self) -> Column:
        return self.anchor_at - start_of_day(self.anchor_at)


def season_lengths(unit: str, multiple: int) -> tuple[int, ...]:
    """Return the seasonal periods in steps of `multiple` units, e.g. 26 for two weeks, or 6 and 2,192 for four hours.

    Cycles that are not close to a whole number of steps (at least two) are dropped, e.g. a week in two-day steps.
    """
    steps_by_cycle = {
        cycle: int(cycle / multiple + 0.5) for cycle in CYCLE_LENGTHS.get(unit, ())
    }
    return tuple(
        n
        for cycle, n in steps_by_cycle.items()
        if n >= 2 and abs(n * multiple - cycle) <= MAX_SEASON_DRIFT * cycle
    )


def start_of_day(at: Column) -> Column:
    """Truncate a timestamp to midnight."""
    return to_date(at).cast("timestamp_ntz")


def day_number(at: Column) -> Column:
    """Return the number of days since Monday, 1969-12-29."""
    return unix_date(to_date(at)) + EPOCH_WEEKDAY


def day_number_to_date(number: Column) -> Column:
    """Convert a `day_number` back to a date."""
    return date_from_unix_date((number - EPOCH_WEEKDAY).cast("int"))


def business_day_number(at: Column) -> Column:
    """Return the business-day equivalent of `day_number`. Weekends map to the preceding Friday."""
    return floor(day_number(at) / 7) * 5 + least(weekday(at), lit(4))


def business_day_number_to_date(number: Column) -> Column:
    """Convert a `business_day_number` back to a date."""
    return day_number_to_date(floor(number / 5) * 7 + pmod(number, lit(5)))
