"""Steps that cast and derive the columns of the raw and trusted layers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from meterhouse.functions.clock import elapsed_micros, start_of_day, to_micros
from meterhouse.functions.exact import from_units, nan_to_null
from meterhouse.plans.reports.days import REPORT_DAY
from meterhouse.schemas import (
    CODE_COLUMNS,
    DROPOFF,
    MONEY_COLUMNS,
    PICKUP,
    TRIP_COLUMNS,
)
from meterhouse.sources.inputs import read_input, read_raw, read_trips
from meterhouse.trips.cleaning import (
    trusted_trips,
    trusted_values,
    with_trip_ids,
    without_nan,
)
from meterhouse.trips.validity import DEFAULT_LIMITS, valid_rows
from meterhouse.warehouse.raw import with_delivery_defaults


def coerce_raw_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records cast to their declared types, with NaN replaced by null."""
    return without_nan(read_raw(spark, data_dir)).select(*TRIP_COLUMNS, "source_file")


def stamp_audit_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reissued records with the ingestion timestamp that a raw load would assign now."""
    return without_nan(
        with_delivery_defaults(read_input(spark, data_dir, "reissued_trips"))
    )


def project_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the valid trips to the trusted schema, without assigning keys or storing them."""
    return trusted_trips(read_raw(spark, data_dir))


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid trip the surrogate key it would get in an initial load."""
    return with_trip_ids(
        read_trips(spark, data_dir).select("source_file", "pickup_ts", "dropoff_ts")
    )


def cast_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid trip's passenger count, rate code and payment type, rounded to integers."""
    return read_trips(spark, data_dir).select("pickup_ts", *CODE_COLUMNS)


def cast_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid trip's distance in miles and monetary amounts as decimals."""
    return read_trips(spark, data_dir).select(
        "pickup_ts", "distance_mi", *MONEY_COLUMNS
    )


def derive_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid trip's timestamps with the dates derived from them."""
    return read_trips(spark, data_dir).select(
        "pickup_ts", "dropoff_ts", "pickup_date", "dropoff_date"
    )


def elapsed_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact seconds from pickup to dropoff for each raw record, including invalid durations."""
    seconds = from_units(elapsed_micros(PICKUP, DROPOFF), 6, 19)
    return read_raw(spark, data_dir).select(
        PICKUP, DROPOFF, seconds.alias("elapsed_seconds")
    )


def duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid trip's timestamps with its rounded duration in minutes."""
    return read_trips(spark, data_dir).select("pickup_ts", "dropoff_ts", "duration_min")


def miles_to_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid trip's unrounded distance with its rounded values in miles and kilometres."""
    exprs = trusted_values()
    return valid_rows(read_raw(spark, data_dir)).select(
        "trip_distance", exprs["distance_mi"], exprs["distance_km"]
    )


def round_half_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct total amount among valid trips, with its rounded value and trip count."""
    totals = (
        valid_rows(read_raw(spark, data_dir))
        .groupBy("total_amount")
        .agg(count("*").alias("trips"))
    )
    return totals.select(
        col("total_amount").alias("unrounded"),
        trusted_values()["total_amount"],
        "trips",
    )


def typed_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records exactly on each boundary, where a comparison depends on the literal's type."""
    limits = DEFAULT_LIMITS
    pickup = col(PICKUP)
    duration = elapsed_micros(PICKUP, DROPOFF)
    boundaries = {
        "at_year_start": pickup == start_of_day(date(limits.year, 1, 1)),
        "at_year_end": pickup == start_of_day(date(limits.year + 1, 1, 1)),
        "at_report_day_start": col(DROPOFF) == start_of_day(REPORT_DAY),
        "at_min_seconds": duration == to_micros(limits.min_seconds),
        "at_max_seconds": duration == to_micros(limits.max_seconds),
        "at_max_miles": nan_to_null("trip_distance") == limits.max_miles,
    }
    return read_raw(spark, data_dir).agg(
        *(count_if(condition).alias(name) for name, condition in boundaries.items())
    )
