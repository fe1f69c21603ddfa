"""Exact statistics for decimals of scale 2, computed from value counts.

A bounded measure with two decimal places has low cardinality: 100,001 values for trips of up to 1,000
miles. Counting uses map-side aggregation, so even a group with a third of all rows reaches its final
task as a histogram of at most that size, and the input rows are never sorted.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    floor,
    lit,
    nullifzero,
    percentile,
    sqrt,
    zeroifnull,
)

from meterhouse.functions.exact import from_hundredths, from_units, rounded_ratio

WEIGHT = "weight"


def value_counts(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per distinct combination of ``columns``, with its row count as ``weight``."""
    return df.groupBy(*columns).agg(F.count("*").alias(WEIGHT))


def total_weight() -> Column:
    """Return an aggregate that sums value counts to the original row count."""
    return zeroifnull(F.sum(WEIGHT))


class Distribution:
    """Summary statistics over value counts for one non-null column of integer hundredths."""

    def __init__(self, name: str):
        self._hundredths = col(name)
        decimal_value = self._hundredths.cast("decimal(10,0)")
        self._sum = F.sum(decimal_value * col(WEIGHT))
        self._sum_of_squares = F.sum(decimal_value * decimal_value * col(WEIGHT))

    def mean(self) -> Column:
        """Return the mean as decimal(12,4)."""
        return rounded_ratio(
            self._sum.cast("decimal(28,0)") * lit(Decimal("0.01")), F.sum(WEIGHT), 4, 12
        )

    def stddev(self) -> Column:
        """Return the sample standard deviation as decimal(12,4), or null for fewer than two rows.

        The square root is taken of an exact integer, so the result is independent of row order and partitioning.
        """
        count = F.sum(WEIGHT).cast("decimal(18,0)")
        variance_numerator = count * self._sum_of_squares - self._sum * self._sum
        # Work in units of half the last decimal place, so the floor of the square root determines the rounding.
        scaled_variance = call_function(
            "div", variance_numerator * 200**2, nullifzero(count * (count - 1))
        )
        return from_units(floor((floor(sqrt(scaled_variance)) + 1) / 2), 4, 12)

    def quartiles(self) -> list[Column]:
        """Return the three quartiles as decimal(12,4), interpolated linearly at position ``p * (n - 1)``."""
        # Multiples of 0.25 are exact in floating point.
        percentiles = percentile(self._hundredths, [0.25, 0.5, 0.75], col(WEIGHT))
        return [
            from_units((percentiles[index] * 100).cast("bigint"), 4, 12)
            for index in range(3)
        ]

    def median(self) -> Column:
        """Return the median as decimal(12,4), averaging the two middle values for an even count."""
        return self.quartiles()[1]

    def summary(self, unit: str, *, quartiles: bool = True) -> Sequence[Column]:
        """Return the mean, standard deviation, min, optional quartiles and max, aliased like ``mean_<unit>``."""
        stats = {
            "mean": self.mean(),
            "stddev": self.stddev(),
            "min": from_hundredths(F.min(self._hundredths)),
        }
        if quartiles:
            stats.update(zip(("q1", "median", "q3"), self.quartiles()))
        stats["max"] = from_hundredths(F.max(self._hundredths))
        return [stat.alias(f"{label}_{unit}") for label, stat in stats.items()]
