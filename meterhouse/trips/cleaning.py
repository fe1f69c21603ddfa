"""Clean raw records into trusted trips and rejected rows, without shuffles or Python UDFs."""

from collections.abc import Callable, Mapping
from decimal import Decimal
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    raise_error,
    when,
)

from meterhouse.functions.clock import elapsed_minute_hundredths
from meterhouse.functions.exact import (
    exceeds_decimal,
    exceeds_smallint,
    from_hundredths,
    nan_to_null,
    multiply_to_hundredths,
    rounded_hundredths,
    to_hundredths,
    to_smallint,
)
from meterhouse.operators.rules import PASSED
from meterhouse.schemas import (
    CODE_COLUMNS,
    DROPOFF,
    MONEY_COLUMNS,
    PICKUP,
    TRIP_COLUMNS,
    TRUSTED_COLUMNS,
)
from meterhouse.trips.validity import DEFAULT_LIMITS, Limits, trip_rules, valid_rows

KM_PER_MILE = Decimal("1.609344")

# Rule number that streaming loads use to quarantine a valid trip with an overflow. Validation rules use 1 to 8.
OVERFLOW_RULE = 9

# Raw columns that are renamed in the trusted layer but otherwise unchanged.
TRUSTED_NAMES = {
    PICKUP: "pickup_ts",
    DROPOFF: "dropoff_ts",
    "pu_location_id": "pickup_zone_id",
    "do_location_id": "dropoff_zone_id",
}

# Maps each decimal column to the scaled column that holds the same value in integer hundredths.
HUNDREDTHS_COLUMNS = {
    name: f"{name}_x100"
    for name, dtype in TRUSTED_COLUMNS.items()
    if dtype == "decimal(10,2)"
}

REQUIRED_COLUMNS = (
    "pickup_ts",
    "dropoff_ts",
    "pickup_date",
    "dropoff_date",
    "distance_mi",
    "distance_km",
    "duration_min",
    "source_file",
)


@cache
def overflow_checks() -> Mapping[str, Column]:
    """Return an overflow predicate for each raw column that has a narrower type in the trusted layer."""
    return {
        **{name: exceeds_decimal(name) for name in ("trip_distance", *MONEY_COLUMNS)},
        **{name: exceeds_smallint(name) for name in CODE_COLUMNS},
    }


def overflows() -> Column:
    """Check whether any value in a raw record would overflow its trusted column type."""
    return coalesce(greatest(*overflow_checks().values()), lit(False))


def _checked_convert(name: str, convert: Callable[[Column], Column]) -> Column:
    """Convert a raw column, replacing NaN with null. Overflow raises an error regardless of ANSI mode."""
    overflow_error = raise_error(f"{name} overflows its trusted column")
    return when(overflow_checks()[name], overflow_error).otherwise(
        convert(nan_to_null(name))
    )


def _split_codegen(value: Column) -> Column:
    """Repeat an expression so that Spark generates a separate method for it. The value is unchanged.

    Inlining all conversions in one method would exceed the JVM's JIT size limit and run four times slower.
    """
    return greatest(value, value)


@cache
def _measures() -> Mapping[str, Column]:
    return {
        "distance_mi": _checked_convert("trip_distance", rounded_hundredths),
        "distance_km": multiply_to_hundredths(col("trip_distance"), KM_PER_MILE),
        "duration_min": elapsed_minute_hundredths(PICKUP, DROPOFF),
        **{name: _checked_convert(name, rounded_hundredths) for name in MONEY_COLUMNS},
    }


@cache
def trusted_hundredths() -> Mapping[str, Column]:
    """Return expressions that compute each trusted decimal column in integer hundredths from a valid raw record."""
    return {name: _split_codegen(value) for name, value in _measures().items()}


@cache
def trusted_values() -> Mapping[str, Column]:
    """Return named expressions that compute every trusted column except ``trip_id`` from a valid raw record."""
    computed = {
        **{
            trusted_name: col(raw_name)
            for raw_name, trusted_name in TRUSTED_NAMES.items()
        },
        **{
            name: _split_codegen(_checked_convert(name, to_smallint))
            for name in CODE_COLUMNS
        },
        **{
            name: _split_codegen(from_hundredths(value))
            for name, value in _measures().items()
        },
        "pickup_date": col(PICKUP).cast("date"),
        "dropoff_date": col(DROPOFF).cast("date"),
    }
    return {
        name: computed[name].alias(name) if name in computed else col(name)
        for name in TRUSTED_COLUMNS
        if name != "trip_id"
    }


def without_nan(raw: DataFrame) -> DataFrame:
    """Replace NaN with null in raw records."""
    double_columns = [
        name for name in raw.columns if TRIP_COLUMNS.get(name) == "double"
    ]
    return raw.withColumns({name: nan_to_null(name) for name in double_columns})


def trusted_trips(raw: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Return the valid records, cast and rounded by ``trusted_values``, without trip IDs."""
    return valid_rows(raw, limits).select(*trusted_values().values())


def measured_trips(raw: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Return ``trusted_trips`` plus the ``HUNDREDTHS_COLUMNS``, so aggregations can avoid decimal arithmetic."""
    scaled_columns = (
        trusted_hundredths()[name].alias(scaled_name)
        for name, scaled_name in HUNDREDTHS_COLUMNS.items()
    )
    return valid_rows(raw, limits).select(*trusted_values().values(), *scaled_columns)


def hundredths(trips: DataFrame, name: str) -> Column:
    """Return a decimal column in integer hundredths, deriving the scaled column if absent (as in stored trips)."""
    scaled_name = HUNDREDTHS_COLUMNS[name]
    return (
        col(scaled_name)
        if scaled_name in trips.columns
        else to_hundredths(col(name)).alias(scaled_name)
    )


def with_trip_ids(trips: DataFrame, first_id: int = 1) -> DataFrame:
    """Prepend a unique ``trip_id`` of at least ``first_id``. IDs are neither consecutive nor ordered."""
    return trips.select(
        (monotonically_increasing_id() + first_id).alias("trip_id"), "*"
    )


def rejected_rows(raw: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Return the invalid records, unrounded, each tagged with the first rule it fails."""
    tagged = raw.select(
        trip_rules(limits).first_failure().alias("rule_no"),
        *TRIP_COLUMNS,
        "source_file",
    )
    return without_nan(tagged.filter(col("rule_no") != PASSED))
