"""Outlier detection for trips that pass the fixed validation rules but deviate from similar trips."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    expr,
    floor,
    greatest,
    isnull,
    lit,
    log,
    percentile,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from meterhouse.functions.clock import MICROS_PER_HOUR, elapsed_micros, hour_of_day
from meterhouse.functions.exact import from_hundredths
from meterhouse.operators.clipping import clip_outliers
from meterhouse.operators.distribution import (
    WEIGHT,
    Distribution,
    total_weight,
    value_counts,
)
from meterhouse.operators.joins import join_lookup
from meterhouse.operators.ordering import with_global_row_number
from meterhouse.plans.reports.distance import miles_counts
from meterhouse.schemas import DROPOFF, PICKUP, RIDE_KEY, ROUTE
from meterhouse.session import pin
from meterhouse.sources.inputs import read_raw, read_trips
from meterhouse.trips.cleaning import HUNDREDTHS_COLUMNS, hundredths
from meterhouse.trips.validity import DEFAULT_LIMITS, Limits, TripRule, trip_rules

MIN_ROUTE_TRIPS = 8
IQR_MULTIPLIER = 1.5
CLIP_STDDEVS = 4

MIN_PEERS = 20
# Columns compared on a log scale, with the offset added to each to avoid log(0).
_LOG_OFFSETS = {
    "distance_mi": 0.1,
    "duration_min": 1,
    "fare_amount": 1,
    "total_amount": 1,
}
# Log values are quantized to 1% steps. The spread has a floor of 10%, as smaller estimates are unreliable.
_STEPS_PER_LOG = 100
_MIN_SPREAD_STEPS = 10
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def find_route_outliers(trips: DataFrame) -> DataFrame:
    """Return trips whose distance is more than ``IQR_MULTIPLIER`` IQRs outside their route's quartiles.

    The quartiles are joined back to the trips to avoid shuffling all of a route's trips into one task.
    """
    trips_with_route = trips.dropna(subset=ROUTE)
    q1, _, q3 = Distribution("distance_mi_x100").quartiles()
    by_route = miles_counts(trips_with_route, *ROUTE).groupBy(*ROUTE)
    quartiles = by_route.agg(
        total_weight().alias("trips"), q1.alias("q1_mi"), q3.alias("q3_mi")
    )
    margin = expr(f"{IQR_MULTIPLIER} * (q3_mi - q1_mi)")
    bounds = quartiles.filter(col("trips") >= MIN_ROUTE_TRIPS).withColumns(
        {
            "low_x100": ceil((col("q1_mi") - margin) * 100),
            "high_x100": floor((col("q3_mi") + margin) * 100),
        }
    )
    in_bounds = hundredths(trips, "distance_mi").between(
        *(col(bound).cast("bigint") for bound in ("low_x100", "high_x100"))
    )
    outliers = join_lookup(trips_with_route, pin(bounds), ROUTE).filter(~in_bounds)
    return outliers.select(*ROUTE, "pickup_ts", "distance_mi", "q1_mi", "q3_mi")


def hourly_speed_limits(raw: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Compute speed bounds per pickup hour by iterative sigma clipping of log speeds."""
    mph = col("trip_distance") * MICROS_PER_HOUR / elapsed_micros(PICKUP, DROPOFF)
    speeds = raw.filter(trip_rules(limits).without(TripRule.SPEED_CAP).passes()).select(
        hour_of_day(PICKUP).alias("pickup_hour"), log(mph).alias("log_mph")
    )
    return clip_outliers(speeds, "pickup_hour", "log_mph", CLIP_STDDEVS).selectExpr(
        "pickup_hour",
        "rows AS trips",
        "kept_rows AS kept_trips",
        "exp(low) AS low_mph",
        "exp(high) AS high_mph",
    )


def _anomaly_features() -> dict[str, tuple[Column, Column, Column]]:
    """Map each feature name to its value expression and the two keys that define its peer group."""
    log_miles, log_minutes, log_fare, log_total = (
        col(f"log_{name}") for name in _LOG_OFFSETS
    )
    return {
        "distance_for_route": (log_miles, *map(col, ROUTE)),
        "duration_for_distance": (
            log_minutes - log_miles,
            hour_of_day("pickup_ts"),
            floor(log_miles),
        ),
        "fare_for_distance": (
            log_fare - log_miles,
            col("rate_code_id"),
            floor(log_miles * 4),
        ),
        "total_for_fare": (
            log_total - log_fare,
            col("payment_type"),
            floor(log_fare * 2),
        ),
    }


def _with_quantized_features(trips: DataFrame) -> DataFrame:
    """Add each feature quantized to integer steps, and a hash of its peer group keys as ``<feature>_peers``."""
    log_cols = {}
    for name, offset in _LOG_OFFSETS.items():
        value = hundredths(trips, name)
        log_cols[f"log_{name}"] = log(
            when(value < 0, 0).otherwise(value) / 100 + offset
        )
    feature_cols = {}
    for name, (value, first_key, second_key) in _anomaly_features().items():
        feature_cols[name] = floor(value * _STEPS_PER_LOG + 0.5)
        feature_cols[f"{name}_peers"] = xxhash64(
            isnull(first_key), first_key, second_key
        )
    return trips.withColumns(log_cols).withColumns(feature_cols)


def _peer_group_stats(features: DataFrame) -> DataFrame:
    """Compute each feature's ``median`` and ``spread`` per peer group with at least ``MIN_PEERS`` trips.

    Rows where ``peers`` is null hold the global statistics.
    """
    stack_args = ", ".join(
        f"{i}, {name}_peers, {name}" for i, name in enumerate(_anomaly_features())
    )
    stacked = features.selectExpr(
        f"stack({len(_anomaly_features())}, {stack_args}) AS (signal_no, peers, steps)"
    ).dropna()
    quartiles = percentile("steps", [0.25, 0.5, 0.75], col(WEIGHT))
    spread = greatest(
        (quartiles[2] - quartiles[0]) / _NORMAL_IQR, lit(_MIN_SPREAD_STEPS)
    )
    return (
        value_counts(stacked, *stacked.columns)
        .groupingSets([["signal_no", "peers"], ["signal_no"]], "signal_no", "peers")
        .agg(
            total_weight().alias("trips"),
            quartiles[1].alias("median"),
            spread.alias("spread"),
        )
        .filter(isnull("peers") | (col("trips") >= MIN_PEERS))
    )


def rank_by_anomaly_score(trips: DataFrame) -> DataFrame:
    """Rank all trips by descending anomaly ``score``, with the top contributing feature as ``main_reason``.

    Each feature is converted to a robust z-score: its deviation from the peer group median, divided by the
    group's spread. Small peer groups fall back to the global statistics. The score is the Euclidean norm of
    the z-scores. The signed z-scores are also returned to help define new validation rules.
    """
    feature_names = list(_anomaly_features())
    scored = _with_quantized_features(trips)
    peer_stats = pin(_peer_group_stats(scored))
    global_stats = {
        row.signal_no: (row.median, row.spread)
        for row in peer_stats.filter("peers IS NULL").collect()
    }

    for i, name in enumerate(feature_names):
        feature_stats = peer_stats.filter(col("signal_no") == i).selectExpr(
            f"peers AS {name}_peers", "median", "spread"
        )
        median, spread = global_stats.get(i, (0.0, 1.0))
        z_score = (col(name) - coalesce("median", lit(median))) / coalesce(
            "spread", lit(spread)
        )
        scored = join_lookup(scored, feature_stats, [f"{name}_peers"], "left")
        scored = scored.withColumn(name, zeroifnull(z_score)).drop("median", "spread")

    score = sqrt(expr(" + ".join(f"{name} * {name}" for name in feature_names))).alias(
        "score"
    )
    measures = [hundredths(trips, name) for name in _LOG_OFFSETS]
    projected = scored.select(
        score, *RIDE_KEY, *measures, "source_file", *feature_names
    )
    ranked = with_global_row_number(
        projected,
        [desc("score"), *projected.drop("score", *feature_names).columns],
        "place",
        shuffled=True,
    )

    max_abs_z_score = greatest(*map(F.abs, feature_names))
    return ranked.select(
        "place",
        "score",
        coalesce(
            *(when(F.abs(name) == max_abs_z_score, name) for name in feature_names)
        ).alias("main_reason"),
        *RIDE_KEY,
        *(
            from_hundredths(col(HUNDREDTHS_COLUMNS[name])).alias(name)
            for name in _LOG_OFFSETS
        ),
        "source_file",
        *feature_names,
    )


def route_distance_outliers(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Find trusted trips whose distance is implausible for their route."""
    return find_route_outliers(read_trips(spark, data_dir, limits))


def clipped_speed_limits(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Derive plausible speed limits for each hour from the data, as a check on the fixed speed cap."""
    return hourly_speed_limits(read_raw(spark, data_dir), limits)


def score_suspicious_trips(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Rank the trusted trips by anomaly score to identify missing validation rules."""
    return rank_by_anomaly_score(read_trips(spark, data_dir, limits))
