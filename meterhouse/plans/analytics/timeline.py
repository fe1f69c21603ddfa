"""Chronological trip numbering and peak concurrency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last

from meterhouse.operators.intervals import daily_peak_overlap
from meterhouse.operators.ordering import with_global_row_number
from meterhouse.schemas import ROUTE
from meterhouse.sources.inputs import read_trips
from meterhouse.trips.validity import DEFAULT_LIMITS, Limits


def with_trip_numbers(trips: DataFrame) -> DataFrame:
    """Assign a consecutive ``trip_no``, ordered by pickup time and then by zones, with null zones last."""
    order_by = [asc("pickup_ts"), *map(asc_nulls_last, ROUTE)]
    return with_global_row_number(
        trips.select("pickup_ts", *ROUTE, "dropoff_ts", "source_file"),
        order_by,
        "trip_no",
    )


def daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent trips and the timestamp when it is first reached."""
    return daily_peak_overlap(trips, "pickup_ts", "dropoff_ts").toDF(
        "report_date", "peak_trips", "peak_ts"
    )


def number_trips_in_time_order(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Number all trusted trips chronologically to provide a time-ordered surrogate key."""
    return with_trip_numbers(read_trips(spark, data_dir, limits))


def peak_trips_in_progress(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Report each day's peak number of concurrent trusted trips and when it occurred."""
    return daily_peak_concurrency(read_trips(spark, data_dir, limits))
