"""Trip distance distribution reports. All statistics are exact and derived from single-pass value counts."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    floor,
    inline,
    least,
    lit,
    struct,
)

from meterhouse.functions.exact import percentage
from meterhouse.operators.distribution import Distribution, total_weight, value_counts
from meterhouse.sources.inputs import read_input, read_trips
from meterhouse.trips.cleaning import hundredths
from meterhouse.trips.validity import DEFAULT_LIMITS, Limits
from meterhouse.warehouse.layout import Location, Warehouse
from meterhouse.warehouse.refined import DISTANCE_PROFILE

BIN_MILES = Decimal("0.5")
BINS = 61


def miles_counts(trips: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return the value counts of ``distance_mi_x100`` for each group."""
    return value_counts(trips, *group_cols, hundredths(trips, "distance_mi"))


def distance_counts(trips: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return ``miles_counts``, also grouped by ``distance_km_x100``.

    Both columns are rounded from the same distance, so their combined cardinality stays low.
    """
    return miles_counts(trips, *group_cols, hundredths(trips, "distance_km"))


def miles_summary() -> list[Column]:
    """Build the aggregates over ``miles_counts``: trip count, mean, standard deviation, min, max and quartiles."""
    return [
        total_weight().alias("trips"),
        *Distribution("distance_mi_x100").summary("mi"),
    ]


def describe_distance(trips: DataFrame) -> DataFrame:
    """Return one row of distance statistics in miles and kilometres."""
    km_aggs = Distribution("distance_km_x100").summary("km", quartiles=False)
    summary = distance_counts(trips).agg(*miles_summary(), *km_aggs)
    return summary.withColumn("computed_at", current_timestamp())


def describe_distance_by_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute ``miles_summary`` per pickup zone and join the zone name where available."""
    summary = (
        miles_counts(trips, "pickup_zone_id")
        .groupBy("pickup_zone_id")
        .agg(*miles_summary())
    )
    zone_names = zones.select(col("location_id").alias("pickup_zone_id"), "zone_name")
    return zone_names.join(summary, "pickup_zone_id", "right")


def quartiles_by_unit(trips: DataFrame) -> DataFrame:
    """Return the quartiles and interquartile range, with one row for miles and one for kilometres."""
    unit_structs = []
    for unit in ("mi", "km"):
        q1, q2, q3 = Distribution(f"distance_{unit}_x100").quartiles()
        stats = {
            "unit": lit(unit),
            "q1": q1,
            "q2": q2,
            "q3": q3,
            "iqr": (q3 - q1).cast("decimal(12,4)"),
        }
        unit_structs.append(struct(*(expr.alias(name) for name, expr in stats.items())))
    return (
        distance_counts(trips)
        .agg(array(*unit_structs).alias("units"))
        .select(inline("units"))
    )


def distance_bins(trips: DataFrame) -> DataFrame:
    """Count trips per half-mile bin, with the cumulative percentage.

    Empty bins are included, and the last bin has no upper bound.
    """
    bin_index = least(
        floor(hundredths(trips, "distance_mi") / int(BIN_MILES * 100)), lit(BINS - 1)
    )
    counts = trips.groupBy(bin_index.alias("id")).agg(count("*").alias("trips"))
    bins = (
        trips.sparkSession.range(0, BINS, numPartitions=1)
        .join(counts, "id", "left")
        .fillna(0)
    )
    running_window = Window.orderBy("id")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bins.select(
        (col("id") * lit(BIN_MILES)).cast("decimal(4,1)").alias("bin_start_mi"),
        "trips",
        percentage(
            F.sum("trips").over(running_window), F.sum("trips").over(total_window)
        ).alias("cumulative_pct"),
    )


def distance_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    location: Location = None,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Store and return the mean, standard deviation, min, max and quartiles of trip distance."""
    report = describe_distance(read_trips(spark, data_dir, limits))
    return Warehouse.at(spark, location).store_report(DISTANCE_PROFILE, report)


def distance_profile_by_zone(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute exact distance statistics for every pickup zone, regardless of its trip volume."""
    return describe_distance_by_zone(
        read_trips(spark, data_dir, limits), read_input(spark, data_dir, "zones")
    )


def distance_spread(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute the exact quartiles and interquartile range of distance in miles and kilometres."""
    return quartiles_by_unit(read_trips(spark, data_dir, limits))


def distance_histogram(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Build a histogram of trip distance in half-mile bins to show its shape and long tail."""
    return distance_bins(read_trips(spark, data_dir, limits))
