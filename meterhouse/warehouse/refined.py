"""The five report tables of the refined layer."""

from dataclasses import dataclass

from meterhouse.schemas import Columns


@dataclass(frozen=True)
class Report:
    """A report table definition. The optional primary ``key`` must be unique and non-null."""

    name: str
    description: str
    columns: Columns
    key: str | None = None


MILES_SUMMARY_COLUMNS: Columns = {
    "trips": "bigint",
    "mean_mi": "decimal(12,4)",
    "stddev_mi": "decimal(12,4)",
    "min_mi": "decimal(10,2)",
    "q1_mi": "decimal(12,4)",
    "median_mi": "decimal(12,4)",
    "q3_mi": "decimal(12,4)",
    "max_mi": "decimal(10,2)",
}

TRIP_METRIC_COLUMNS: Columns = {
    "trips": "bigint",
    "mean_distance_mi": "decimal(12,4)",
    "total_distance_mi": "decimal(20,2)",
    "mean_duration_min": "decimal(10,2)",
    "revenue": "decimal(20,2)",
}

VOLUME_SUMMARY = Report(
    "volume_summary",
    "Rows received, rows trusted, and the share that cleaning discarded.",
    {
        "raw_rows": "bigint",
        "trusted_rows": "bigint",
        "discarded_rows": "bigint",
        "discarded_pct": "decimal(12,4)",
        "computed_at": "timestamp",
    },
)

DAY_ACTIVITY = Report(
    "day_activity",
    "Trips that started, ended, and both started and ended on the report date.",
    {
        "report_date": "date",
        "started": "bigint",
        "ended": "bigint",
        "started_and_ended": "bigint",
        "computed_at": "timestamp",
    },
)

LONGEST_TRIPS = Report(
    "longest_trips",
    "The longest trip by distance and the longest by duration.",
    {
        "criterion": "string",
        "trip_id": "bigint",
        "pickup_date": "date",
        "pickup_ts": "timestamp_ntz",
        "dropoff_ts": "timestamp_ntz",
        "distance_mi": "decimal(10,2)",
        "distance_km": "decimal(10,2)",
        "duration_min": "decimal(10,2)",
        "total_amount": "decimal(10,2)",
    },
)

DISTANCE_PROFILE = Report(
    "distance_profile",
    "Mean, standard deviation, extremes and exact quartiles of trip distance.",
    {
        **MILES_SUMMARY_COLUMNS,
        "mean_km": "decimal(12,4)",
        "stddev_km": "decimal(12,4)",
        "min_km": "decimal(10,2)",
        "max_km": "decimal(10,2)",
        "computed_at": "timestamp",
    },
)

DAILY_SERIES = Report(
    "daily_series",
    "Trips, distance, duration and revenue for each pickup date.",
    {"pickup_date": "date", **TRIP_METRIC_COLUMNS},
    key="pickup_date",
)

REPORTS = (VOLUME_SUMMARY, DAY_ACTIVITY, LONGEST_TRIPS, DISTANCE_PROFILE, DAILY_SERIES)
