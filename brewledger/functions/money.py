"""Exact arithmetic on monetary amounts stored as doubles.

Each amount is cast to its printed decimal value, to 18 places. Amounts are summed as decimals and rounded once, so
1.005 rounds to 1.01 as expected, and totals below 10 ** 19 euros are independent of row order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide, when, zeroifnull

from brewledger.functions.columns import ColumnOrName, as_column

# One digit below Spark's maximum decimal precision, so adding two amounts preserves the scale.
AMOUNT_TYPE = "decimal(37, 18)"


def exact(amount: ColumnOrName) -> Column:
    """Cast an amount to a decimal."""
    return as_column(amount).cast(AMOUNT_TYPE)


def multiply_exact(amount: ColumnOrName, quantity: ColumnOrName) -> Column:
    """Multiply an amount by an integer, returning a decimal.

    Spark rounds a product if the combined precision of its operands exceeds 37. A double of a billion or more prints
    with fewer than nine decimal places, so a precision of 27 is enough for any amount.
    """
    amount, quantity = as_column(amount), as_column(quantity).cast("int")
    small_product, large_product = (
        (amount.cast(f"decimal(27, {scale})") * quantity).cast(AMOUNT_TYPE)
        for scale in (18, 9)
    )
    return when(F.abs(amount) < 1e9, small_product).otherwise(large_product)


def round_to_double(value: ColumnOrName, places: int = 2) -> Column:
    """Round a decimal to `places` decimal places, half away from zero, and cast it to double."""
    return F.round(value, places).cast("double")


def money_sum(amount: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum, or 0 if there are no non-null values."""
    return zeroifnull(F.sum(exact(amount)).cast("double"))


def money_sum_rounded(amount: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum rounded to the cent, or null if there are no non-null values."""
    return round_to_double(F.sum(exact(amount)))


def money_mean(amount: ColumnOrName) -> Column:
    """Aggregate function: return a mean that is independent of row order, or null if there are no non-null values."""
    return try_divide(F.sum(exact(amount)), count(amount)).cast("double")
