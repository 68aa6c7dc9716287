"""Numeric parsing, and arithmetic that avoids floating-point rounding errors."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain or scientific notation. Spark's casts alone would also accept NaN, Infinity and "1d".
_DIGITS = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)"
_WITH_EXPONENT_BELOW_1000 = rf"{_DIGITS}(?:[eE][+-]?0*\d{{1,3}})?\s*\z"
_WITH_ANY_EXPONENT = rf"{_DIGITS}[eE][+-]?\d++\s*\z"
_INTEGER_TYPES = ("smallint", "int", "bigint")


def parse_number(text: Column, data_type: str) -> Column:
    """Parse text as a numeric type, rounding half away from zero; null if invalid or too large."""
    # Rescaling a decimal by a nine-digit exponent takes minutes; a double becomes 0 or infinity.
    number = F.when(text.rlike(_WITH_EXPONENT_BELOW_1000), text).when(
        text.rlike(_WITH_ANY_EXPONENT), text.try_cast("double").cast("string")
    )
    if data_type in _INTEGER_TYPES:
        number = number.try_cast("decimal(19,0)")
    return number.try_cast(data_type)


def is_finite(value: Column) -> Column:
    """Return whether a double is neither NaN nor infinite, or null for null input."""
    return (value > float("-inf")) & (value < float("inf"))


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` unrounded, or null if ``total`` is 0."""
    return F.try_divide(part * 100.0, total)


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the exact quotient rounded half away from zero as a double, or null if undefined.

    The numerator must be an integer or decimal, and the denominator a positive integer.
    Integer division avoids the double rounding that decimal or floating-point division would cause.
    """
    # With an integer divisor, digits beyond scale + 1 cannot change the rounding direction.
    truncated = F.floor(F.abs(numerator), F.lit(scale + 1)).try_cast(
        f"decimal(30,{scale + 1})"
    )
    divisor = denominator.cast("decimal(24,0)")
    scaled_quotient = F.call_function(
        "div", truncated * (2 * 10**scale) + divisor, F.when(divisor > 0, divisor * 2)
    )
    return F.signum(numerator).cast("long") * scaled_quotient / 10**scale


def rounded_percent(part: Column, total: Column) -> Column:
    """Return the exact value of ``100 * part / total`` rounded half up to two decimal places."""
    return rounded_ratio(part * 100, total, 2)


def interpolate(low: Column, high: Column, fraction: Column | Decimal) -> Column:
    """Compute ``low + fraction * (high - low)`` for doubles using decimal arithmetic.

    This makes a result such as 5.15 equal a measured 5.15. Values that overflow the decimal type
    fall back to double arithmetic. ``fraction`` must have at most four decimal places.
    """
    weight = F.lit(fraction).cast("decimal(6,4)")
    decimal_low, decimal_high = (
        value.try_cast("decimal(27,15)") for value in (low, high)
    )
    interpolated = (decimal_low + weight * (decimal_high - decimal_low)).cast("double")
    return F.when((weight == 0) | (low == high), low).otherwise(
        F.coalesce(interpolated, low * (1 - weight) + high * weight)
    )
