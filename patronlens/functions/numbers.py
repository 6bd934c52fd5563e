"""Numeric parsing, and arithmetic unaffected by floating-point rounding or row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronlens.functions.columns import ColumnOrName, as_column

_NUMERIC_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_FIXED_POINT_SCALE = 10_000.0


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number as a double. Return null for other input, such as ``nan``, ``0,5`` or ``1f``."""
    text = as_column(text)
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMERIC_PATTERN) & is_finite(number), number)


def parse_integer(text: ColumnOrName, integer_type: str = "bigint") -> Column:
    """Parse numeric text and truncate it to an integer. Return null if it is not numeric or overflows the type."""
    text = as_column(text)
    number = text.try_cast("double")
    # Doubles represent every integer up to 2^53 exactly; larger values must be parsed as decimals.
    truncated = F.when(F.abs(number) < 2.0**53, number.try_cast(integer_type)).when(
        F.abs(number) < 1e19, text.try_cast("decimal(38,18)").try_cast(integer_type)
    )
    return F.when(text.rlike(_NUMERIC_PATTERN), truncated)


def is_finite(number: Column) -> Column:
    return F.abs(number) < float("inf")


def truncate(number: Column) -> Column:
    """Truncate towards zero, keeping the double type to avoid overflow."""
    return number - number % 1


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for every bigint."""
    dividend = as_column(dividend)
    return _div(dividend, F.lit(divisor)) - (dividend % divisor < 0).cast("int")


def ceil_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding towards positive infinity. Exact for every bigint."""
    dividend = as_column(dividend)
    return _div(dividend, F.lit(divisor)) + (dividend % divisor > 0).cast("int")


def clamp_to_bigint(number: Column) -> Column:
    """Truncate to a bigint, clamping out-of-range values to the nearest bound."""
    nearest_bound = F.when(number < 0, -(2**63)).when(
        ~F.isnan(number) & (number > 0), 2**63 - 1
    )
    return F.coalesce(number.try_cast("bigint"), nearest_bound)


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Return the exact quotient of the operands' decimal values, rounded half-up, or null for a zero denominator.

    Decimal division followed by ``round`` rounds twice, which can push a value across the halfway point. Integer
    division of the doubled numerator avoids this. Operands too large for it fall back to floating-point division.
    """
    scale = 10**places
    estimate = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    dividend = numerator.try_cast("decimal(32,18)")
    divisor = denominator.try_cast("decimal(32,18)")
    doubled_quotient = _div(dividend * (2 * scale), divisor)
    exact = _div(doubled_quotient + F.signum(estimate).cast("int"), F.lit(2)) / float(
        scale
    )
    return F.coalesce(
        F.when((F.abs(estimate) < 1e11) & (divisor != 0), exact),
        F.round(estimate, places),
    )


def to_fixed_point(amount: ColumnOrName) -> Column:
    """Convert an amount or reward to fixed-point units of 1/10,000 for summation.

    Values with up to four decimal places become whole numbers, which sum exactly as doubles in any order and much
    more cheaply than high-precision decimals. Values with more decimal places keep a fractional part.
    """
    amount = as_column(amount)
    scaled = amount * _FIXED_POINT_SCALE
    return F.when(
        F.rint(scaled) / _FIXED_POINT_SCALE == amount, F.rint(scaled)
    ).otherwise(scaled)


def from_fixed_point(scaled: ColumnOrName) -> Column:
    return as_column(scaled) / _FIXED_POINT_SCALE


def exact_sum(amount: ColumnOrName) -> Column:
    """Sum the group's non-null amounts using :func:`to_fixed_point`, returning 0 if there are none."""
    return from_fixed_point(F.coalesce(F.sum(to_fixed_point(amount)), F.lit(0.0)))


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
