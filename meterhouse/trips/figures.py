"""Summary metrics for groups of trips, computed in two steps so that partial sums can be merged."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from meterhouse.functions.exact import rounded_ratio, total
from meterhouse.schemas import Columns
from meterhouse.trips.cleaning import hundredths

TRIP_SUM_COLUMNS: Columns = {
    "trips": "bigint",
    "total_distance_mi": "decimal(20,2)",
    "total_duration_min": "decimal(20,2)",
    "revenue": "decimal(20,2)",
}


def aggregate_trip_sums(
    trips: DataFrame, *group_by: Column | str, extra: Sequence[Column] = ()
) -> DataFrame:
    """Compute the ``TRIP_SUM_COLUMNS`` and any ``extra`` aggregates for each group of trusted trips."""
    return trips.groupBy(*group_by).agg(
        count("*").alias("trips"),
        total(hundredths(trips, "distance_mi")).alias("total_distance_mi"),
        total(hundredths(trips, "duration_min")).alias("total_duration_min"),
        total(hundredths(trips, "total_amount")).alias("revenue"),
        *extra,
    )


def merge_sums(sums: DataFrame, *group_by: Column | str) -> DataFrame:
    """Roll up the output of ``aggregate_trip_sums`` to a coarser grain."""
    return sums.groupBy(*group_by).agg(
        *(
            F.sum(name).cast(dtype).alias(name)
            for name, dtype in TRIP_SUM_COLUMNS.items()
        )
    )


def derive_trip_metrics(sums: DataFrame) -> DataFrame:
    """Derive trip count, mean and total distance, mean duration and revenue from ``aggregate_trip_sums`` output."""
    trip_count = col("trips")
    return sums.select(
        *(name for name in sums.columns if name not in TRIP_SUM_COLUMNS),
        "trips",
        rounded_ratio(col("total_distance_mi"), trip_count, 4, 12).alias(
            "mean_distance_mi"
        ),
        "total_distance_mi",
        rounded_ratio(col("total_duration_min"), trip_count, 2, 10).alias(
            "mean_duration_min"
        ),
        "revenue",
    )
