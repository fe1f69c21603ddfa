"""Per-trip predictions. Each model is trained on January to November, with December as the holdout set."""

import operator
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    exp,
    floor,
    greatest,
    isnull,
    lit,
    log,
    log1p,
    rint,
    weekday,
    when,
)

from meterhouse.functions.clock import (
    MICROS_PER_MINUTE,
    elapsed_micros,
    hour_of_day,
    start_of_day,
)
from meterhouse.functions.exact import exceeds_decimal, nan_to_null
from meterhouse.operators.joins import join_lookup
from meterhouse.operators.regression import (
    FeatureSpec,
    clamp,
    predict_probability,
    predict_value,
)
from meterhouse.schemas import CARD_PAYMENT_TYPE, DROPOFF, PICKUP, ROUTE, STANDARD_RATE
from meterhouse.sources.inputs import read_input, read_raw, read_trips
from meterhouse.trips.cleaning import TRUSTED_NAMES, hundredths, without_nan
from meterhouse.trips.validity import (
    DEFAULT_LIMITS,
    Limits,
    TripRule,
    is_valid,
    trip_rules,
    valid_rows,
)


def _before_december(pickup_column: str, year: int) -> Column:
    return col(pickup_column) < start_of_day(date(year, 12, 1))


def _powers(value: Column, degree: int) -> list[Column]:
    return list(accumulate([value] * degree, operator.mul))


def _hour_of_week(pickup_column: str) -> Column:
    """Encode the hour of day as 0-23 on weekdays and 24-47 on weekends."""
    return hour_of_day(pickup_column) + when(
        weekday(col(pickup_column).cast("date")) >= 5, 24
    ).otherwise(0)


def predict_december_durations(
    trips: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Predict the duration (``predicted_min``) of December trips from their distance, zones and pickup time.

    Traffic has a multiplicative effect on travel time, so the model is additive in log duration. The log transform
    also dampens outliers, such as a meter left running all day, so every valid earlier trip can be used for training.
    """
    miles, minutes = (
        hundredths(trips, name) / 100 for name in ("distance_mi", "duration_min")
    )
    log_miles = log(miles + 0.1)
    features = FeatureSpec(
        numbers=_powers(log_miles, 3),
        categories=[
            hour_of_day("pickup_ts"),
            _hour_of_week("pickup_ts"),
            *map(col, ROUTE),
        ],
    )
    is_train = _before_december("pickup_ts", limits.year)
    log_minutes = log(greatest(minutes, lit(0.01)))
    scored = predict_value(
        trips.filter(is_train),
        log_minutes,
        features,
        trips.filter(~is_train),
        "log_minutes",
    )
    predicted = clamp(
        exp("log_minutes"), max(limits.min_seconds, 1) / 60, limits.max_seconds / 60
    )
    return scored.select(
        "pickup_ts",
        *ROUTE,
        "distance_mi",
        "duration_min",
        predicted.alias("predicted_min")
    )


def estimate_distances(raw: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Compute ``estimated_mi`` for records that fail only the distance rules, and for valid December trips.

    ``kind`` is ``repair`` for the former and ``check`` for the latter, which serve as a holdout set. Metered
    fares predict distance well and flat fares do not, so the model has interaction terms for metered trips.
    """
    log_columns = {
        "log_fare": when(~exceeds_decimal("fare_amount"), log("fare_amount")),
        "log_minutes": log(elapsed_micros(PICKUP, DROPOFF) / MICROS_PER_MINUTE),
    }
    log_fare, log_minutes = map(col, log_columns)
    is_standard_rate = (col("rate_code_id") == STANDARD_RATE) | isnull("rate_code_id")
    metered = when(is_standard_rate & log_fare.isNotNull(), 1)
    features = FeatureSpec(
        numbers=[
            log_fare,
            log_minutes,
            *(
                metered * term
                for term in (
                    *_powers(log_fare, 3),
                    *_powers(log_minutes, 2),
                    log_fare * log_minutes,
                )
            ),
        ],
        categories=[
            metered,
            isnull(log_fare),
            _hour_of_week(PICKUP),
            col("pu_location_id"),
            col("do_location_id"),
        ],
    )
    distance_rules = (
        TripRule.POSITIVE_DISTANCE,
        TripRule.DISTANCE_CAP,
        TripRule.SPEED_CAP,
    )
    eligible = raw.filter(
        trip_rules(limits).without(*distance_rules).passes()
    ).withColumns(log_columns)
    trips = without_nan(
        eligible.withColumn("kind", when(is_valid(limits), "check").otherwise("repair"))
    )
    is_train = (col("kind") == "check") & _before_december(PICKUP, limits.year)
    scored = predict_value(
        trips.filter(is_train),
        log("trip_distance"),
        features,
        trips.filter(~is_train),
        "log_miles",
    )
    estimated_miles = clamp(exp("log_miles"), 0.01, limits.max_miles).alias(
        "estimated_mi"
    )
    predictions = scored.select(
        "kind", PICKUP, DROPOFF, "total_amount", "trip_distance", estimated_miles
    )
    return predictions.withColumnsRenamed(TRUSTED_NAMES)


def predict_december_tipping(
    raw: DataFrame, zones: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Predict ``tip_probability`` for December trips paid by card. Tip and total amounts are not used as features."""
    card_trips = valid_rows(raw, limits).filter(
        col("payment_type") == CARD_PAYMENT_TYPE
    )
    labeled = card_trips.withColumn("tipped", nan_to_null("tip_amount") > 0).filter(
        "tipped IS NOT NULL"
    )
    districts = zones.selectExpr("location_id AS pu_location_id", "district")
    trips = join_lookup(labeled, districts, ["pu_location_id"], "left")
    features = FeatureSpec(
        numbers=[rint(log1p("trip_distance") * 4) / 4],
        categories=[col("district"), floor(hour_of_day(PICKUP) / 3), col("vendor_id")],
    )
    is_train = _before_december(PICKUP, limits.year)
    scored = predict_probability(
        trips.filter(is_train),
        col("tipped"),
        features,
        trips.filter(~is_train),
        "tip_probability",
    )
    predictions = scored.select(
        PICKUP, DROPOFF, "pu_location_id", "tipped", "tip_probability"
    )
    return predictions.withColumnsRenamed(TRUSTED_NAMES)


def predict_trip_duration(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Predict trip duration from distance, zones and pickup time."""
    return predict_december_durations(read_trips(spark, data_dir, limits), limits)


def repair_distances(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Impute the distance of trips that were rejected only for an invalid odometer reading."""
    return estimate_distances(read_raw(spark, data_dir), limits)


def predict_tipping(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Predict whether a trip paid by card gets a tip."""
    return predict_december_tipping(
        read_raw(spark, data_dir), read_input(spark, data_dir, "zones"), limits
    )
