"""Date arithmetic that is independent of the session time zone."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, explode, lit, sequence, transform, trunc

from brewledger.functions.columns import ColumnOrName, as_column


def month_of(day: ColumnOrName) -> Column:
    """Truncate a date to the first of the month, which every table uses as its month key."""
    return trunc(day, "month")


def month_diff(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return the number of month boundaries between two dates."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def seconds_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return the exact seconds between two timezone-naive timestamps as a decimal, assuming 24-hour days."""
    return (as_column(end) - as_column(start)).cast("decimal(19, 6)")


@dataclass(frozen=True)
class Period:
    """A date range, inclusive of both ends."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"A period cannot end ({self.end}) before it starts ({self.start})"
            )

    @property
    def month_count(self) -> int:
        """The number of calendar months that the period overlaps."""
        return (
            (self.end.year - self.start.year) * 12
            + self.end.month
            - self.start.month
            + 1
        )

    def last_months(self, count: int) -> "Period":
        """Return the trailing `count` calendar months up to this period's end date."""
        year, month = divmod(self.end.year * 12 + self.end.month - count, 12)
        return Period(date(year, month + 1, 1), self.end)

    def contains(self, day: ColumnOrName) -> Column:
        """Check whether a date falls within the period."""
        return as_column(day).between(self.start, self.end)

    def each_day(self) -> Column:
        """Explode the period into one row per day."""
        return explode(sequence(lit(self.start), lit(self.end)))

    def each_month(self) -> Column:
        """Explode the period into one row per month."""
        first_month = lit(self.start.replace(day=1))
        offsets = sequence(lit(0), lit(self.month_count - 1))
        return explode(
            transform(offsets, lambda offset: add_months(first_month, offset))
        )
