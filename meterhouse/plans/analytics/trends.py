"""Yearly and weekly demand trends. Window functions here run only over date spines and histograms."""

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    lag,
    lit,
    month,
    sort_array,
    try_divide,
    when,
)

from meterhouse.functions.clock import date_range, hour_of_day
from meterhouse.functions.exact import from_units, percentage, rounded_ratio, total
from meterhouse.operators.distribution import WEIGHT, Distribution
from meterhouse.plans.reports.distance import miles_counts
from meterhouse.sources.inputs import read_trips
from meterhouse.trips.cleaning import hundredths
from meterhouse.trips.figures import aggregate_trip_sums
from meterhouse.trips.validity import DEFAULT_LIMITS, Limits

COMPARED_WEEKS = 4
LOW_FACTOR = 0.5
HIGH_FACTOR = 1.5


def gap_filled_daily_totals(trips: DataFrame, year: int) -> DataFrame:
    """Return the trip count and revenue for every date of the year, filling missing dates with 0."""
    dates = explode(date_range(date(year, 1, 1), date(year, 12, 31))).alias(
        "pickup_date"
    )
    date_spine = trips.sparkSession.range(0, 1, numPartitions=1).select(dates)
    daily_totals = aggregate_trip_sums(trips, "pickup_date").select(
        "pickup_date", "trips", "revenue"
    )
    return date_spine.join(daily_totals, "pickup_date", "left").fillna(0)


def flag_anomalous_days(trips: DataFrame, year: int) -> DataFrame:
    """Classify each day's trip count against the median for the same weekday in the surrounding weeks."""
    weekday_window = Window.partitionBy(F.weekday("pickup_date")).orderBy("pickup_date")
    preceding, following = (
        collect_list("trips").over(weekday_window.rowsBetween(*bounds))
        for bounds in ((-COMPARED_WEEKS, -1), (1, COMPARED_WEEKS))
    )
    days = gap_filled_daily_totals(trips, year).withColumn(
        "around", sort_array(concat(preceding, following))
    )
    middle_pair_sum = expr(
        "around[CAST((size(around) - 1) / 2 AS int)] + around[CAST(size(around) / 2 AS int)]"
    )
    median_trips = from_units(middle_pair_sum * 5, 1, 20)
    anomaly_label = (
        when(col("trips") < median_trips * LOW_FACTOR, "low")
        .when(col("trips") > median_trips * HIGH_FACTOR, "high")
        .otherwise("normal")
    )
    return days.select(
        "pickup_date",
        "trips",
        median_trips.alias("typical_trips"),
        anomaly_label.alias("verdict"),
    )


def trend_by_day(trips: DataFrame, year: int) -> DataFrame:
    """Return the year's daily totals with a 7-day moving average, cumulative revenue and week-over-week change."""
    date_window = Window.orderBy("pickup_date")
    window_7d = date_window.rowsBetween(-6, 0)
    prev_week_trips = lag("trips", 7).over(date_window)
    return gap_filled_daily_totals(trips, year).withColumns(
        {
            "mean_trips_7d": rounded_ratio(
                F.sum("trips").over(window_7d), count("*").over(window_7d), 4, 20
            ),
            "revenue_to_date": F.sum("revenue").over(date_window).cast("decimal(20,2)"),
            "week_change_pct": percentage(
                col("trips") - prev_week_trips, prev_week_trips, precision=20
            ),
        }
    )


def weekly_seasonality(trips: DataFrame, year: int) -> DataFrame:
    """Compute demand, mean distance and median duration per weekday (1 is Monday) and wall-clock hour."""
    ordinals = range(date(year, 1, 1).toordinal(), date(year + 1, 1, 1).toordinal())
    weekday_counts = Counter(
        date.fromordinal(ordinal).isoweekday() for ordinal in ordinals
    )
    num_days = lit([weekday_counts[weekday] for weekday in range(8)])[
        col("pickup_weekday")
    ]

    group_keys = [
        (F.weekday("pickup_date") + 1).alias("pickup_weekday"),
        hour_of_day("pickup_ts").alias("pickup_hour"),
    ]
    histogram = trips.groupBy(*group_keys, hundredths(trips, "duration_min")).agg(
        count("*").alias(WEIGHT),
        F.sum(hundredths(trips, "distance_mi")).alias("miles_x100"),
    )
    return histogram.groupBy("pickup_weekday", "pickup_hour").agg(
        F.sum(WEIGHT).alias("trips"),
        rounded_ratio(F.sum(WEIGHT), num_days, 4, 20).alias("trips_per_day"),
        rounded_ratio(total("miles_x100"), F.sum(WEIGHT), 4, 12).alias(
            "mean_distance_mi"
        ),
        Distribution("duration_min_x100").median().alias("median_duration_min"),
    )


def distance_drift(trips: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov statistic between each month's trip distances and the previous month's."""
    histogram = miles_counts(trips, month("pickup_date").alias("month"))
    # Emit each count twice: once for its own month's comparison and once for the next month's.
    stacked_counts = histogram.selectExpr(
        "distance_mi_x100",
        f"stack(2, month, {WEIGHT}, 0L, month + 1, 0L, {WEIGHT}) AS (pickup_month, own, earlier)",
    )
    month_window = Window.partitionBy("pickup_month")
    current_cdf, previous_cdf = (
        try_divide(
            F.sum(column).over(month_window.orderBy("distance_mi_x100")),
            F.sum(column).over(month_window),
        )
        for column in ("own", "earlier")
    )
    cdf_diffs = stacked_counts.withColumn("gap", F.abs(current_cdf - previous_cdf))
    monthly_drift = cdf_diffs.groupBy("pickup_month").agg(
        F.sum("own").alias("trips"), F.max("gap").alias("drift")
    )
    return monthly_drift.filter("trips > 0")


def daily_volume_anomalies(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Flag days with unusually low or high trip counts for their weekday, including days with no data."""
    return flag_anomalous_days(read_trips(spark, data_dir, limits), limits.year)


def daily_trend(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Build a gap-filled daily report with a moving average and cumulative revenue."""
    return trend_by_day(read_trips(spark, data_dir, limits), limits.year)


def weekday_hour_seasonality(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Report the weekly seasonality of demand, distance and travel time."""
    return weekly_seasonality(read_trips(spark, data_dir, limits), limits.year)


def monthly_distance_drift(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Measure month-over-month drift in the distance distribution to detect a bad delivery."""
    return distance_drift(read_trips(spark, data_dir, limits))
