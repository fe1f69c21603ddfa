"""Estimates from mergeable sketches. Trips are scanned once, and coarser aggregates come from merging sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    month,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
    zeroifnull,
)

from meterhouse.functions.exact import from_units
from meterhouse.operators.ordering import with_running_aggregate
from meterhouse.schemas import ROUTE
from meterhouse.session import pin
from meterhouse.sources.inputs import read_raw, read_trips
from meterhouse.sources.tables import KeyedTable
from meterhouse.trips.cleaning import hundredths, measured_trips
from meterhouse.trips.validity import DEFAULT_LIMITS, Limits
from meterhouse.warehouse.layout import Location, Warehouse

PERCENTILES = [25, 50, 75, 95, 99]
FREQUENT_SHARE = 0.002

# KLL sketch sizes, for a rank error of 0.04% (200 kB) and 0.3% (25 kB) at 99% confidence.
_HIGH_ACCURACY_K = 8192
_FILE_K = 1024
# A theta sketch of 2 ** 14 entries is exact up to that many routes and has a standard error of 0.8% above that.
_ROUTE_BITS = 14


def _miles_sketches(trips: DataFrame, group_key: Column | str, k: int) -> DataFrame:
    sketch = kll_sketch_agg_bigint(hundredths(trips, "distance_mi"), k)
    return trips.groupBy(group_key).agg(
        count("*").alias("trips"), sketch.alias("sketch")
    )


def _miles_quantile(probability: float) -> Column:
    return from_units(
        kll_sketch_get_quantile_bigint("sketch", lit(probability)) * 100, 4, 12
    )


def monthly_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate the ``PERCENTILES`` of trip distance per pickup month, and for the whole year as month 0."""
    monthly_sketches = _miles_sketches(
        trips, month("pickup_date").alias("month"), _HIGH_ACCURACY_K
    )
    period_sketches = monthly_sketches.rollup("month").agg(
        F.sum("trips").alias("trips"),
        kll_merge_agg_bigint("sketch", _HIGH_ACCURACY_K).alias("sketch"),
    )
    estimates = [
        struct(
            lit(pct).alias("percentile_no"),
            "trips",
            _miles_quantile(pct / 100).alias("distance_mi"),
        )
        for pct in PERCENTILES
    ]
    return period_sketches.select(
        zeroifnull("month").alias("pickup_month"), inline(array(*estimates))
    )


def distance_summaries(warehouse: Warehouse) -> KeyedTable:
    """Return the table that stores one small distance sketch per source file."""
    columns = {"source_file": "string", "trips": "bigint", "sketch": "binary"}
    return warehouse.file_table("refined/distance_summaries", columns)


def overwrite_file_summaries(
    summaries: KeyedTable, raw: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> None:
    """Replace the summaries of the files in ``raw``. If a file has no valid trips, its summary is removed."""
    sketches = _miles_sketches(measured_trips(raw, limits), "source_file", _FILE_K)
    summaries.replace(pin(raw.select("source_file").distinct()), sketches)


def running_quartiles(summaries: DataFrame) -> DataFrame:
    """Estimate cumulative distance quartiles up to and including each file, ordered by file name."""
    merged = with_running_aggregate(
        summaries.select("source_file", "sketch"),
        ["source_file"],
        ["sketch"],
        lambda column: kll_merge_agg_bigint(column, _FILE_K),
    )
    quartiles = {"q1_mi": 0.25, "median_mi": 0.5, "q3_mi": 0.75}
    return merged.select(
        "source_file",
        kll_sketch_get_n_bigint("sketch").alias("trips_to_date"),
        *(
            _miles_quantile(probability).alias(name)
            for name, probability in quartiles.items()
        ),
    )


def route_coverage(trips: DataFrame) -> DataFrame:
    """Compute the trip count and approximate distinct route count per day, month and year."""
    route_hash = when(isnotnull(ROUTE[0]) & isnotnull(ROUTE[1]), xxhash64(*ROUTE))
    daily_sketches = trips.groupBy(col("pickup_date").alias("day")).agg(
        count("*").alias("trips"),
        theta_sketch_agg(route_hash, _ROUTE_BITS).alias("routes"),
    )
    period_sketches = daily_sketches.selectExpr(
        "*",
        "stack(3, 'day', day, 'month', trunc(day, 'month'), 'year', trunc(day, 'year')) AS (grain, period_start)",
    )
    return period_sketches.groupBy("grain", "period_start").agg(
        F.sum("trips").alias("trips"),
        theta_sketch_estimate(theta_union_agg("routes", _ROUTE_BITS)).alias(
            "routes_estimate"
        ),
    )


def heavy_routes(trips: DataFrame, min_share: float = FREQUENT_SHARE) -> DataFrame:
    """Return routes that account for at least ``min_share`` of all trips with a known route.

    Route cardinality is low, so map-side counters are as small as a heavy-hitter sketch and are also exact.
    """
    route_counts = pin(
        trips.select(*ROUTE)
        .dropna()
        .groupBy(*ROUTE)
        .agg(count("*").alias("trips_estimate"))
    )
    with_total = route_counts.withColumn(
        "routed_trips", route_counts.agg(F.sum("trips_estimate")).scalar()
    )
    return with_total.filter(
        col("trips_estimate")
        >= col("routed_trips") * lit(min_share).cast("decimal(12,11)")
    )


def approx_distance_quantiles(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Estimate the quartiles and tail percentiles of trip distance per month and for the year."""
    return monthly_quantiles(read_trips(spark, data_dir, limits))


def merge_distance_summaries(
    spark: SparkSession,
    data_dir: str,
    *,
    location: Location = None,
    limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Store a distance sketch per file and return running quartiles computed from the sketches alone."""
    summaries = distance_summaries(Warehouse.at(spark, location))
    overwrite_file_summaries(summaries, read_raw(spark, data_dir), limits)
    return running_quartiles(summaries.read())


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Estimate the number of distinct routes per day, month and year as a coverage check."""
    return route_coverage(read_trips(spark, data_dir, limits))


def frequent_routes(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Find routes that account for at least ``FREQUENT_SHARE`` of all trips with a known route."""
    return heavy_routes(read_trips(spark, data_dir, limits))
