"""Ratios, rounding and test statistics. Undefined results are null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    format_string,
    lit,
    nullifzero,
    pmod,
    reflect,
    try_divide,
    when,
)

from brewledger.functions.columns import ColumnOrName, as_column

OUTPUT_SIGNIFICANT_DIGITS = 10


def pct(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`."""
    return try_divide(as_column(part) * 100.0, total)


def change_pct(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return the percentage change from `old` to `new`."""
    return (try_divide(new, old) - 1) * 100


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to a range. Unlike `least` and `greatest`, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), as_column(value))


def round_significant(
    value: ColumnOrName, digits: int = OUTPUT_SIGNIFICANT_DIGITS
) -> Column:
    """Round to `digits` significant digits, so summation order does not affect published results."""
    return format_string(f"%.{digits - 1}e", finite_or_null(value)).try_cast("double")


def divide_half_even(numerator: Column, denominator: Column) -> Column:
    """Divide two integers exactly, rounding half to even. The denominator must not be negative."""
    denominator = nullifzero(denominator)
    remainder = pmod(numerator, denominator)
    quotient = call_function("div", numerator - remainder, denominator)
    return quotient + (remainder * 2 + pmod(quotient, lit(2)) > denominator).cast(
        "long"
    )


def chi_squared_p_value(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the upper-tail p-value of a chi-squared statistic, using the Commons Math library bundled with Spark."""
    p_value = reflect(
        lit("org.apache.commons.math3.special.Gamma"),
        lit("regularizedGammaQ"),
        as_column(dof) / 2.0,
        as_column(statistic) / 2.0,
    )
    return when(as_column(dof) == 0, 1.0).otherwise(p_value.cast("double"))
