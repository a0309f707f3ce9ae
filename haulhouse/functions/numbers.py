"""Column expressions for rounding, division and totals.

Measures are computed in doubles and round half to even. Values that are stored or reported as integers or decimals
round half away from zero, as SQL does.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulhouse.functions.columns import ColumnOrName, as_column
from haulhouse.schemas import RATE, TOTAL

HUNDREDTH = Decimal("0.01")


def round_half_even(value: Column) -> Column:
    """Round a double to two decimals, half to even.

    This rounds the scaled double, as NumPy does. ``bround`` rounds the value's decimal representation instead and
    resolves some ties differently. Adding zero normalizes negative zero.
    """
    return F.rint(value * 100) / 100 + 0.0


def round_to_int(value: ColumnOrName) -> Column:
    """Round a two-decimal double to an int, half away from zero; null on overflow."""
    value = as_column(value)
    return (value + F.signum(value) * 0.5).try_cast("int")


def integer_divide(dividend: ColumnOrName, divisor: object) -> Column:
    """Return the exact integer quotient of numbers or intervals, truncated toward zero. Accepts a literal divisor."""
    return F.call_function("div", dividend, F.lit(divisor))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return a ratio rounded to two decimals, half away from zero; null for a zero denominator.

    Uses integer division to avoid the double rounding that decimal division would introduce.
    """
    rounding_offset = F.when(numerator < 0, -denominator).otherwise(denominator)
    hundredths = integer_divide(
        numerator.cast("decimal(30,2)") * 200 + rounding_offset, denominator * 2
    )
    return F.when(denominator != 0, hundredths * HUNDREDTH)


def percent_of_total(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimals."""
    return rounded_ratio(as_column(part) * 100, as_column(total)).cast(RATE)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return an unrounded ratio as a double; null unless the denominator is positive."""
    denominator = as_column(denominator).cast("double")
    return F.when(denominator > 0, as_column(numerator) / denominator)


def cast_to_total_type(amount: ColumnOrName) -> Column:
    """Cast an amount to the ``TOTAL`` decimal type, replacing null with 0."""
    return F.zeroifnull(amount).cast(TOTAL)


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Aggregate an amount into an exact sum; 0 for empty or all-null input."""
    return cast_to_total_type(F.sum(amount))


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]`` as a double, preserving nulls."""
    value = as_column(value).cast("double")
    return F.when(value < low, low).when(value > high, high).otherwise(value)
