"""Trip reports by calendar day."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    expr,
    lit,
    when,
)

from meterhouse.sources.inputs import read_trips
from meterhouse.trips.figures import derive_trip_metrics, aggregate_trip_sums
from meterhouse.trips.validity import DEFAULT_LIMITS, Limits
from meterhouse.warehouse.layout import Location, Warehouse
from meterhouse.warehouse.refined import DAILY_SERIES, DAY_ACTIVITY

REPORT_DAY = date(2022, 6, 17)


def filter_trips_on_day(trips: DataFrame, day: date) -> DataFrame:
    """Return the trips that start or end on ``day``, regardless of source file."""
    return trips.filter((col("pickup_date") == day) | (col("dropoff_date") == day))


def activity_counts(day: date) -> list[Column]:
    """Build aggregate expressions counting trips that ``started``, ``ended`` and ``started_and_ended`` on ``day``."""
    starts_on_day = col("pickup_date") == day
    ends_on_day = col("dropoff_date") == day
    conditions = {
        "started": starts_on_day,
        "ended": ends_on_day,
        "started_and_ended": starts_on_day & ends_on_day,
    }
    return [count_if(condition).alias(name) for name, condition in conditions.items()]


def count_day_activity(trips: DataFrame, day: date = REPORT_DAY) -> DataFrame:
    """Return one row of ``activity_counts`` for ``day``. Filtering first enables data skipping on stored tables."""
    counts = filter_trips_on_day(trips, day).agg(*activity_counts(day))
    return counts.select(
        lit(day).alias("report_date"), "*", current_timestamp().alias("computed_at")
    )


def daily_metrics(trips: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the summary metrics and any ``extra_aggs`` for each pickup date that has trips."""
    return derive_trip_metrics(
        aggregate_trip_sums(trips, "pickup_date", extra=extra_aggs)
    )


def count_crossings_by_day(trips: DataFrame) -> DataFrame:
    """Count the trips that started, ended and crossed midnight on each day.

    ``left_day`` counts trips that ended on a later day; ``arrived`` counts those that started on an earlier one.
    """
    date_pair_counts = trips.groupBy("pickup_date", "dropoff_date").agg(
        count("*").alias("trips")
    )
    date_pair_counts = date_pair_counts.withColumn(
        "crossing", expr("IF(pickup_date != dropoff_date, trips, 0)")
    )
    unpivoted = date_pair_counts.unpivot(
        ["trips", "crossing"], ["pickup_date", "dropoff_date"], "end", "report_date"
    )

    def sum_counts(date_col: str, count_col: str) -> Column:
        return F.sum(when(col("end") == date_col, col(count_col)).otherwise(0))

    return unpivoted.groupBy("report_date").agg(
        sum_counts("pickup_date", "trips").alias("started"),
        sum_counts("dropoff_date", "trips").alias("ended"),
        sum_counts("pickup_date", "crossing").alias("left_day"),
        sum_counts("dropoff_date", "crossing").alias("arrived"),
    )


def day_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = REPORT_DAY,
    location: Location = None,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Store and return the number of trips that started, ended, and both started and ended on ``day``."""
    report = count_day_activity(read_trips(spark, data_dir, limits), day)
    return Warehouse.at(spark, location).store_report(DAY_ACTIVITY, report)


def daily_series(
    spark: SparkSession,
    data_dir: str,
    *,
    location: Location = None,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Store and return the trip count, distance, duration and revenue for each day, in date order."""
    report = daily_metrics(read_trips(spark, data_dir, limits))
    return (
        Warehouse.at(spark, location)
        .store_report(DAILY_SERIES, report)
        .orderBy("pickup_date")
    )


def midnight_crossings(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Count the trips that cross midnight each day, to explain why started and ended counts differ."""
    return count_crossings_by_day(read_trips(spark, data_dir, limits))
