"""Impact on the daily report of data quality issues that the validation rules do not catch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, zeroifnull

from meterhouse.functions.exact import percentage, rounded_ratio, total
from meterhouse.functions.file_names import file_month
from meterhouse.sources.inputs import read_trips
from meterhouse.trips.cleaning import hundredths
from meterhouse.trips.figures import aggregate_trip_sums
from meterhouse.trips.validity import DEFAULT_LIMITS, MAX_RIDE_MINUTES, Limits

WALKING_MPH = 3


def measure_idle_meter_impact(trips: DataFrame) -> DataFrame:
    """Count idle-meter trips per day and compute the mean duration with and without them.

    An idle-meter trip lasts longer than ``MAX_RIDE_MINUTES`` at an average speed below ``WALKING_MPH``.
    """
    miles, minutes = (
        hundredths(trips, name) for name in ("distance_mi", "duration_min")
    )
    is_idle = (minutes > MAX_RIDE_MINUTES * 100) & (miles * 60 < minutes * WALKING_MPH)
    return trips.groupBy("pickup_date").agg(
        count("*").alias("trips"),
        count_if(is_idle).alias("forgotten_meters"),
        rounded_ratio(total(minutes), count("*"), 2, 10).alias("mean_duration_min"),
        rounded_ratio(total(when(~is_idle, minutes)), count_if(~is_idle), 2, 10).alias(
            "mean_ride_min"
        ),
    )


def summarize_late_arrivals(trips: DataFrame) -> DataFrame:
    """Return late-arriving trips and revenue per day, with the month of the latest contributing file.

    A trip is late if the month in its source file name is after its pickup month.
    """
    sums = aggregate_trip_sums(trips, "pickup_date", "source_file").withColumn(
        "file_month", file_month("source_file")
    )
    is_late = col("file_month") > col("pickup_date")
    late_trips, late_revenue = (
        zeroifnull(F.sum(when(is_late, col(name)))) for name in ("trips", "revenue")
    )
    return sums.groupBy("pickup_date").agg(
        F.sum("trips").alias("trips"),
        late_trips.alias("late_trips"),
        percentage(late_trips, F.sum("trips")).alias("late_pct"),
        late_revenue.cast("decimal(20,2)").alias("late_revenue"),
        F.max("file_month").alias("last_file_month"),
    )


def forgotten_meters(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Count the meters that were left running each day, and show how much they inflate the mean duration."""
    return measure_idle_meter_impact(read_trips(spark, data_dir, limits))


def late_arrivals(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Report how much late-arriving data added to each day's metrics, to help decide when a day is final."""
    return summarize_late_arrivals(read_trips(spark, data_dir, limits))
