"""Aggregation steps used by the reports. Most are grouped by file, to trace an unexpected total to its source."""

from datetime import date

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, count, expr

from meterhouse.functions.exact import percentage
from meterhouse.operators.distribution import Distribution
from meterhouse.plans.reports.days import REPORT_DAY, activity_counts, daily_metrics
from meterhouse.plans.reports.distance import distance_counts
from meterhouse.plans.reports.longest import find_longest_trips
from meterhouse.plans.reports.volume import volume_from_layers
from meterhouse.sources.inputs import read_raw, read_trips
from meterhouse.trips.cleaning import trusted_trips
from meterhouse.trips.figures import derive_trip_metrics, aggregate_trip_sums
from meterhouse.warehouse.trusted import audit_deliveries

_UNITS = ("mi", "km")


def _distances_by_file(trips: DataFrame) -> GroupedData:
    return distance_counts(trips, "source_file").groupBy("source_file")


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trusted trips."""
    return read_trips(spark, data_dir).agg(count("*").alias("total_trips"))


def scalar_subquery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the raw and trusted layers in a single row."""
    raw = read_raw(spark, data_dir)
    return volume_from_layers(raw, trusted_trips(raw)).drop("computed_at")


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input and valid rows per file, without running the trusted load."""
    return audit_deliveries(read_raw(spark, data_dir)).select(
        "source_file", "input_rows", "valid_rows"
    )


def safe_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each file's rows that cleaning discards."""
    discarded_pct = percentage(col("input_rows") - col("valid_rows"), col("input_rows"))
    return load_metrics(spark, data_dir).select(
        "source_file", discarded_pct.alias("discarded_pct")
    )


def conditional_counts(
    spark: SparkSession, data_dir: str, *, day: date = REPORT_DAY
) -> DataFrame:
    """Count the trips started and the trips ended on a given day, per file."""
    return read_trips(spark, data_dir).groupBy("source_file").agg(*activity_counts(day))


def sum_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum trips, miles, minutes and revenue per file."""
    return aggregate_trip_sums(read_trips(spark, data_dir), "source_file")


def mean_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean distance in miles and mean duration in minutes per file."""
    means = derive_trip_metrics(sum_measures(spark, data_dir))
    return means.select("source_file", "mean_distance_mi", "mean_duration_min")


def stddev_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of distance per file, in miles and kilometres."""
    stddev_aggs = (
        Distribution(f"distance_{unit}_x100").stddev().alias(f"stddev_{unit}")
        for unit in _UNITS
    )
    return _distances_by_file(read_trips(spark, data_dir)).agg(*stddev_aggs)


def min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum distance per file."""
    min_max_aggs = (
        expr(f"{func}(distance_{unit}) AS {func}_{unit}")
        for unit in _UNITS
        for func in ("min", "max")
    )
    return read_trips(spark, data_dir).groupBy("source_file").agg(*min_max_aggs)


def exact_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the interpolated quartiles of distance in miles per file."""
    quartiles = _distances_by_file(read_trips(spark, data_dir)).agg(
        *Distribution("distance_mi_x100").quartiles()
    )
    return quartiles.toDF("source_file", "q1_mi", "median_mi", "q3_mi")


def group_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the trip measures by pickup date and source file."""
    return aggregate_trip_sums(
        read_trips(spark, data_dir), "pickup_date", "source_file"
    )


def sort_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily metrics sorted by date, without storing them."""
    return daily_metrics(read_trips(spark, data_dir)).orderBy("pickup_date")


def longest_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the longest trip by distance."""
    return find_longest_trips(read_trips(spark, data_dir), criteria=["distance"]).drop(
        "criterion"
    )


def longest_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the longest trip by duration."""
    return find_longest_trips(read_trips(spark, data_dir), criteria=["duration"]).drop(
        "criterion"
    )


def union_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest trips by distance and duration, labelled by criterion, without storing them."""
    return find_longest_trips(read_trips(spark, data_dir))
