"""The eight validation rules that a raw record must pass to enter the trusted layer."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from enum import IntEnum
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, lit

from meterhouse.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    elapsed_micros,
    start_of_day,
    to_micros,
)
from meterhouse.functions.exact import from_units, nan_to_null
from meterhouse.operators.rules import Rule, RuleSet
from meterhouse.schemas import DROPOFF, PICKUP


@dataclass(frozen=True)
class Limits:
    """The year being loaded and the inclusive bounds of a plausible trip."""

    year: int = 2022
    max_miles: float = 1000
    min_seconds: float = 60
    max_seconds: float = 86_400
    max_mph: float = 100

    def __post_init__(self):
        if (
            min(self.max_miles, self.max_mph) <= 0
            or not 0 <= self.min_seconds <= self.max_seconds
        ):
            raise ValueError(f"No trip can meet {self}.")


DEFAULT_LIMITS = Limits()

# Longer trips are valid, but are mostly meters that were left running.
MAX_RIDE_MINUTES = 180


class TripRule(IntEnum):
    """Rule numbers used in the quarantine table and the data quality reports."""

    TIMES_PRESENT = 1
    TIME_ORDER = 2
    IN_PERIOD = 3
    POSITIVE_DISTANCE = 4
    DISTANCE_CAP = 5
    DURATION_RANGE = 6
    NONNEGATIVE_TOTAL = 7
    SPEED_CAP = 8


def within_miles(max_miles: float) -> Column:
    """Check whether a raw record's distance is at most ``max_miles``."""
    return col("trip_distance") <= max_miles


def lasts_at_least(seconds: float) -> Column:
    """Check whether a raw record's duration is at least ``seconds``."""
    return elapsed_micros(PICKUP, DROPOFF) >= to_micros(seconds)


def lasts_at_most(seconds: float) -> Column:
    """Check whether a raw record's duration is at most ``seconds``."""
    return elapsed_micros(PICKUP, DROPOFF) <= to_micros(seconds)


def within_speed(max_mph: float) -> Column:
    """Check whether a raw record has a positive duration and an average speed of at most ``max_mph``.

    Avoids dividing by the duration. A floating-point fast path accepts trips with over a second of margin.
    The rest are checked with exact decimal arithmetic, so a trip exactly at the limit passes.
    """
    micros = elapsed_micros(PICKUP, DROPOFF)
    miles = col("trip_distance")
    fast_check = miles * (MICROS_PER_HOUR / max_mph) + MICROS_PER_SECOND < micros
    scaled_max_distance = from_units(micros, 6, 19) * lit(Decimal(str(max_mph)))
    exact_check = miles.try_cast("decimal(32,18)") * 3600 <= scaled_max_distance
    return (micros > 0) & (fast_check | exact_check)


@lru_cache(maxsize=32)
def trip_rules(limits: Limits = DEFAULT_LIMITS) -> RuleSet:
    """Build the validation rules over unrounded raw columns. Each is independent and fails on null or NaN."""
    pickup, dropoff = col(PICKUP), col(DROPOFF)
    year_start, next_year_start = (
        start_of_day(date(year, 1, 1)) for year in (limits.year, limits.year + 1)
    )
    conditions = {
        TripRule.TIMES_PRESENT: pickup.isNotNull() & dropoff.isNotNull(),
        TripRule.TIME_ORDER: dropoff > pickup,
        TripRule.IN_PERIOD: (pickup >= year_start) & (pickup < next_year_start),
        TripRule.POSITIVE_DISTANCE: (col("trip_distance") > 0)
        & ~isnan("trip_distance"),
        TripRule.DISTANCE_CAP: within_miles(limits.max_miles),
        TripRule.DURATION_RANGE: lasts_at_least(limits.min_seconds)
        & lasts_at_most(limits.max_seconds),
        TripRule.NONNEGATIVE_TOTAL: nan_to_null("total_amount") >= 0,
        TripRule.SPEED_CAP: within_speed(limits.max_mph),
    }
    return RuleSet(
        Rule(rule.value, rule.name.lower(), condition)
        for rule, condition in conditions.items()
    )


def is_valid(limits: Limits = DEFAULT_LIMITS) -> Column:
    """Return a predicate that is true if a raw record passes every rule, and false or null otherwise."""
    return trip_rules(limits).passes()


def valid_rows(raw: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Return the raw records that pass every rule, unchanged."""
    return raw.filter(is_valid(limits))
