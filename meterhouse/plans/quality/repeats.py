"""Duplicate ride detection. Cleaning does not deduplicate, so these reports measure the impact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    size,
)

from meterhouse.functions.clock import (
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_micros,
)
from meterhouse.functions.exact import from_units
from meterhouse.operators.components import cluster_nearby
from meterhouse.schemas import RIDE_KEY, ROUTE
from meterhouse.sources.inputs import read_raw, read_trips
from meterhouse.trips.cleaning import TRUSTED_NAMES, hundredths
from meterhouse.trips.validity import DEFAULT_LIMITS, Limits, valid_rows

MAX_DRIFT_SECONDS = 60


def find_duplicate_rides(trips: DataFrame) -> DataFrame:
    """Return duplicated ride keys, with the excess revenue from counting the duplicates.

    Needs one scan and one shuffle. Map-side aggregation combines duplicates first, so only the distinct
    file names are shuffled with each ride's totals.
    """
    cents = hundredths(trips, "total_amount")
    rides = trips.groupBy(*RIDE_KEY).agg(
        count("*").alias("copies"),
        collect_set("source_file").alias("files"),
        (F.sum(cents) - F.max(cents)).alias("excess"),
    )
    return rides.filter("copies > 1").select(
        *RIDE_KEY,
        "copies",
        size("files").cast("bigint").alias("source_files"),
        array_min("files").alias("first_file"),
        from_units(col("excess"), 2, 20).alias("excess_revenue"),
    )


def cluster_near_duplicates(
    raw: DataFrame,
    max_drift_seconds: int = MAX_DRIFT_SECONDS,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Cluster valid records that match apart from timestamp drift, linking matches transitively."""
    match_keys = ["vendor_id", *ROUTE, "trip_distance", "total_amount"]
    max_drift_micros = max_drift_seconds * MICROS_PER_SECOND
    records = (
        valid_rows(raw, limits)
        .withColumnsRenamed(TRUSTED_NAMES)
        .withColumns({"x": epoch_micros("pickup_ts"), "y": epoch_micros("dropoff_ts")})
        .select(*match_keys, "x", "y", "source_file")
    )
    clusters = (
        cluster_nearby(records, match_keys, "x", "y", max_drift_micros)
        .groupBy("cluster", "vendor_id", *ROUTE)
        .agg(
            from_epoch_micros(F.min("x")).alias("first_pickup"),
            from_epoch_micros(F.max("x")).alias("last_pickup"),
            count("*").alias("records"),
            count_distinct("source_file").alias("source_files"),
        )
    )
    return clusters.filter("records > 1").drop("cluster")


def duplicate_trips(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """List duplicate rides among the trusted trips, within or across files."""
    return find_duplicate_rides(read_trips(spark, data_dir, limits))


def resent_trip_clusters(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Group near-duplicate records of the same ride that were re-sent with clock drift."""
    return cluster_near_duplicates(read_raw(spark, data_dir), limits=limits)
