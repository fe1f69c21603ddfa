"""Exact decimal arithmetic.

Doubles are interpreted by their printed decimal value, so 1.005 rounds to 1.01. Ties round away from zero,
each result is rounded only once, and NaN is treated as missing.

Spark allocates an object for every decimal it computes, so per-row arithmetic uses integer hundredths
and only final results are converted to decimals.
"""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    floor,
    lit,
    nanvl,
    nullifzero,
    rint,
    signum,
    when,
    zeroifnull,
)

# The smallest magnitudes that overflow the target type after rounding.
DECIMAL_OVERFLOW = 99_999_999.995
SMALLINT_OVERFLOW = (-32_768.5, 32_767.5)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return nanvl(value, lit(None))


def exceeds_decimal(col_name: str) -> Column:
    """Check whether a value, including infinity, overflows decimal(10,2). Returns null for null or NaN."""
    return F.abs(nan_to_null(col_name)) >= DECIMAL_OVERFLOW


def exceeds_smallint(col_name: str) -> Column:
    """Check whether a value, including infinity, overflows smallint. Returns null for null or NaN."""
    low, high = SMALLINT_OVERFLOW
    value = nan_to_null(col_name)
    return (value <= low) | (value >= high)


def to_smallint(value: Column) -> Column:
    """Round a value to smallint. The value must not be NaN or overflow (see ``exceeds_smallint``)."""
    # The cast truncates. Adding exactly 0.5 first would also round up the largest double below 0.5.
    rounding_offset = math.nextafter(0.5, 0)
    return (value + signum(value) * rounding_offset).cast("smallint")


def rounded_hundredths(value: Column) -> Column:
    """Round a double to integer hundredths. The value must not be NaN or overflow (see ``exceeds_decimal``).

    No string conversion is needed: division is correctly rounded, so ``(n + 0.5) / 100`` is exactly the double
    that prints as that midpoint.
    """
    magnitude = F.abs(value)
    truncated = floor(magnitude * 100).cast("double")
    rounded = truncated + (magnitude >= (truncated + 0.5) / 100).cast("double")
    return floor(signum(value) * rounded)


def to_hundredths(value: Column) -> Column:
    """Convert a decimal(10,2) to integer hundredths. The intermediate double has five spare digits of precision."""
    return floor(value.cast("double") * 100 + 0.5)


def from_units(units: Column, places: int, precision: int) -> Column:
    """Convert integer units of ``10 ** -places`` to decimal(precision, places)."""
    unit = lit(Decimal(1).scaleb(-places))
    return (units.cast(f"decimal({precision},0)") * unit).cast(
        f"decimal({precision},{places})"
    )


def from_hundredths(hundredths: Column) -> Column:
    """Convert integer hundredths to decimal(10,2)."""
    return from_units(hundredths, 2, 10)


def multiply_to_hundredths(value: Column, factor: Decimal) -> Column:
    """Multiply a double by an exact factor and round to integer hundredths.

    Uses floating point, falling back to slower high-precision decimals only for products near a rounding tie.
    """
    hundredths = value * float(factor * 100)
    rounded = rint(hundredths)
    exact_product = (value.cast("decimal(28,20)") * lit(factor)).cast("decimal(10,2)")
    is_unambiguous = F.abs(hundredths - rounded) < 0.4999
    return when(is_unambiguous, floor(rounded)).otherwise(to_hundredths(exact_product))


def rounded_ratio(
    numerator: Column, count: Column, places: int, precision: int
) -> Column:
    """Return ``numerator / count`` as decimal(precision, places), or null when the count is 0.

    Spark's decimal division and ``avg`` first round to their own scale, and double rounding can be off by
    one in the last place. This uses integer division instead, so the numerator must not have more than
    ``places`` decimal places.
    """
    doubled = (numerator.cast("decimal(30,4)") * (2 * 10**places)).cast("decimal(36,0)")
    away_from_zero = when(doubled < 0, doubled - count).otherwise(doubled + count)
    return from_units(
        call_function("div", away_from_zero, nullifzero(count * 2)), places, precision
    )


def percentage(
    numerator: Column, total_count: Column, places: int = 4, precision: int = 12
) -> Column:
    """Return ``numerator`` as a percentage of ``total_count``, or null when the count is 0."""
    return rounded_ratio(numerator * 100, total_count, places, precision)


def total(hundredths: Column | str) -> Column:
    """Aggregate integer hundredths into an exact decimal(20,2) sum, or 0.00 if there are no values."""
    return from_units(zeroifnull(F.sum(hundredths)), 2, 20)
