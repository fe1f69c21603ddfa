"""Individual filter steps. Each validation rule step returns every raw record with a ``passes`` flag."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from meterhouse.plans.reports.days import REPORT_DAY, filter_trips_on_day
from meterhouse.schemas import DROPOFF, PICKUP, TRIP_COLUMNS
from meterhouse.sources.inputs import read_raw
from meterhouse.trips.cleaning import trusted_trips, without_nan
from meterhouse.trips.validity import TripRule, trip_rules, valid_rows


def _evaluate_rule(raw: DataFrame, rule: TripRule, *input_cols: str) -> DataFrame:
    return without_nan(
        raw.select(
            "source_file", *input_cols, (~trip_rules()[rule].fails()).alias("passes")
        )
    )


def rule_times_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each record has both a pickup and a dropoff timestamp."""
    return _evaluate_rule(
        read_raw(spark, data_dir), TripRule.TIMES_PRESENT, PICKUP, DROPOFF
    )


def rule_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each record's dropoff is strictly after its pickup."""
    return _evaluate_rule(
        read_raw(spark, data_dir), TripRule.TIME_ORDER, PICKUP, DROPOFF
    )


def rule_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each record's pickup falls in the year being loaded."""
    return _evaluate_rule(read_raw(spark, data_dir), TripRule.IN_PERIOD, PICKUP)


def rule_positive_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each record's distance is positive."""
    return _evaluate_rule(
        read_raw(spark, data_dir), TripRule.POSITIVE_DISTANCE, "trip_distance"
    )


def rule_distance_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each record's distance is within the allowed maximum."""
    return _evaluate_rule(
        read_raw(spark, data_dir), TripRule.DISTANCE_CAP, "trip_distance"
    )


def rule_duration_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each record's duration is between one minute and one day."""
    return _evaluate_rule(
        read_raw(spark, data_dir), TripRule.DURATION_RANGE, PICKUP, DROPOFF
    )


def rule_nonnegative_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each record's total amount is present and non-negative (not a refund)."""
    return _evaluate_rule(
        read_raw(spark, data_dir), TripRule.NONNEGATIVE_TOTAL, "total_amount"
    )


def rule_speed_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each record's average speed is within the allowed maximum."""
    return _evaluate_rule(
        read_raw(spark, data_dir), TripRule.SPEED_CAP, PICKUP, DROPOFF, "trip_distance"
    )


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that pass all eight validation rules, before any rounding."""
    return without_nan(valid_rows(read_raw(spark, data_dir))).select(
        *TRIP_COLUMNS, "source_file"
    )


def filter_source_file(
    spark: SparkSession, data_dir: str, *, files: Sequence[str] | None = None
) -> DataFrame:
    """Count the raw records per source file, optionally restricted to ``files``."""
    return (
        read_raw(spark, data_dir, files)
        .groupBy("source_file")
        .agg(count("*").alias("raw_rows"))
    )


def filter_touching_day(
    spark: SparkSession, data_dir: str, *, day: date = REPORT_DAY
) -> DataFrame:
    """Return all columns of the trusted trips that start or end on a given day."""
    return filter_trips_on_day(trusted_trips(read_raw(spark, data_dir)), day)
