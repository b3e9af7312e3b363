"""Exact integer and fraction arithmetic, for results that must be free of floating-point error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, length, lit, pmod, when


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide an integer by a positive divisor, rounding towards negative infinity."""
    return int_div(dividend - pmod(dividend, lit(divisor)), divisor)


def floor_log2(count: Column) -> Column:
    """Return the position of the highest set bit of a positive integer."""
    return length(F.bin(count)) - 1


def power_of_two(exponent: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), exponent)


def widen_to_decimal(count: Column | str) -> Column:
    """Cast a count to decimal so that products of several counts stay exact instead of overflowing 64 bits."""
    return (col(count) if isinstance(count, str) else count).cast("decimal(38,0)")


def decimal_int_div(dividend: Column, divisor: Column) -> Column:
    """Apply :func:`int_div` to decimal counts. Uses longs when both operands fit, as decimal division is slow."""
    return coalesce(
        int_div(dividend.try_cast("long"), divisor.try_cast("long")),
        int_div(dividend, divisor),
    )


def rounded_fraction(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Round an integer fraction to a double, half away from zero. Return null unless the denominator is positive."""
    scale = 10**decimals
    scaled_magnitude = decimal_int_div(
        F.abs(widen_to_decimal(numerator)) * (2 * scale) + denominator,
        widen_to_decimal(denominator) * 2,
    )
    return when(
        denominator > 0,
        when(numerator < 0, -scaled_magnitude).otherwise(scaled_magnitude) / scale,
    )


def total(values: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty input."""
    return coalesce(F.sum(values), lit(0))


def sum_where(condition: Column, values: Column | str) -> Column:
    """Sum the values of the rows that match a condition, returning 0 if none match."""
    return total(when(condition, col(values) if isinstance(values, str) else values))
