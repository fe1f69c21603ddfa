"""The four summary metrics: total trips, activity on a given day, longest-trip dates and distance statistics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, unix_date, zeroifnull

from meterhouse.operators.distribution import WEIGHT, Distribution, total_weight
from meterhouse.plans.reports.days import REPORT_DAY, activity_counts
from meterhouse.sources.inputs import read_trips
from meterhouse.trips.cleaning import hundredths
from meterhouse.trips.validity import DEFAULT_LIMITS, Limits
from meterhouse.warehouse.layout import Location, Warehouse

# Exceeds the number of days between any two dates with four-digit years.
_DAYS_SPAN = 4_000_000


def compute_summary_metrics(trips: DataFrame, day: date = REPORT_DAY) -> DataFrame:
    """Compute all summary metrics as one row, in a single pass over the trips.

    Partial aggregates for the other metrics are computed alongside the distance histogram counts.
    """
    # Rank by longest duration, then earliest date. A numeric key rather than a struct allows hash aggregation.
    duration_rank = hundredths(trips, "duration_min") * _DAYS_SPAN - unix_date(
        "pickup_date"
    )
    by_distance = trips.groupBy(hundredths(trips, "distance_mi")).agg(
        count("*").alias(WEIGHT),
        *activity_counts(day),
        F.min("pickup_date").alias("first_date"),
        F.max(duration_rank).alias("duration_rank"),
        max_by("pickup_date", duration_rank).alias("slowest_date"),
    )
    return by_distance.agg(
        total_weight().alias("total_trips"),
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in ("started", "ended", "started_and_ended")
        ),
        max_by("first_date", "distance_mi_x100").alias("longest_distance_date"),
        max_by("slowest_date", "duration_rank").alias("longest_duration_date"),
        *Distribution("distance_mi_x100").summary("mi"),
    )


def answer_questions(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = REPORT_DAY,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute the summary metrics directly from the trusted trips rather than from stored reports."""
    return compute_summary_metrics(read_trips(spark, data_dir, limits), day)


def answer_from_warehouse(
    spark: SparkSession, location: Location, *, day: date = REPORT_DAY
) -> DataFrame:
    """Compute the summary metrics from the trusted table of an existing warehouse."""
    return compute_summary_metrics(
        Warehouse.existing(spark, location).trusted.read(), day
    )
