"""Exact ratios and null-safe aggregates."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, count, lit, nullifzero, when


def rounded_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Divide an integer or decimal by an integer, rounding half away from zero to ``places``; null on a zero divisor.

    Doubles round ties such as 1.005 incorrectly, and decimal division followed by ``round`` rounds twice.
    Adding half a unit in the last place and using integer division rounds exactly once.
    """
    scale_factor = lit(10**places).cast("long")
    divisor = nullifzero(denominator).cast("long")
    rounding_offset = when(numerator < 0, -F.abs(divisor)).otherwise(F.abs(divisor))
    # Scale only the remainder, so a large numerator cannot overflow.
    quotient = call_function("div", numerator, divisor)
    scaled_fraction = call_function(
        "div", numerator % divisor * 2 * scale_factor + rounding_offset, divisor * 2
    )
    return (quotient * scale_factor + scaled_fraction) / scale_factor


def rounded_mean(column: Column | str, places: int = 2) -> Column:
    """Aggregate function: return the exact mean of the non-null values, rounded as in ``rounded_ratio``."""
    return rounded_ratio(F.sum(column), count(column), places)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return rounded_ratio(part * 100, total)


def to_hundredths(amount: Column) -> Column:
    """Convert a two-decimal amount to integer hundredths, which Spark sums much faster than high-precision decimals."""
    return F.round(amount * 100).cast("long")


def from_hundredths(hundredths: Column) -> Column:
    """Convert integer hundredths back to an exact decimal. Inverse of ``to_hundredths``."""
    return hundredths * lit(Decimal("0.01"))


def coalesce_zero(column: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(column, lit(0))


def sum_or_zero(column: Column | str) -> Column:
    """Aggregate function: return the sum of the non-null values, or zero if there are none."""
    return coalesce_zero(F.sum(column))


def has_multiple_values(column: Column | str) -> Column:
    """Aggregate function: return whether the non-null values differ. Floating-point variance is unreliable for this."""
    return F.min(column) != F.max(column)
