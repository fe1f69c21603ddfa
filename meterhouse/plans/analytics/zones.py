"""Traffic between zones. Trips are pre-aggregated by route before any join or iterative algorithm."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterhouse.functions.exact import from_units, percentage
from meterhouse.operators.distribution import Distribution, total_weight, value_counts
from meterhouse.operators.graphs import page_rank, shortest_paths
from meterhouse.schemas import ROUTE
from meterhouse.session import pin
from meterhouse.sources.inputs import read_input, read_trips
from meterhouse.trips.cleaning import hundredths
from meterhouse.trips.figures import (
    merge_sums,
    derive_trip_metrics,
    aggregate_trip_sums,
)
from meterhouse.trips.validity import DEFAULT_LIMITS, Limits

MIN_LEG_TRIPS = 3


def flows_between_districts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip metrics for each pickup-dropoff district pair, with its share of the pickup district's trips."""
    routes = aggregate_trip_sums(trips, *ROUTE)
    for prefix in ("pickup", "dropoff"):
        districts = zones.selectExpr(
            f"location_id AS {prefix}_zone_id", f"district AS {prefix}_district"
        )
        routes = routes.join(districts, f"{prefix}_zone_id", "left")
    flows = derive_trip_metrics(
        merge_sums(routes.fillna("unknown"), "pickup_district", "dropoff_district")
    )
    pickup_district_total = F.sum("trips").over(Window.partitionBy("pickup_district"))
    return flows.withColumn(
        "share_pct", percentage(col("trips"), pickup_district_total)
    )


def rank_zones(trips: DataFrame) -> DataFrame:
    """Compute each zone's pickup count, dropoff count and PageRank, using trip counts as edge weights."""
    edges = pin(
        value_counts(trips.select(*ROUTE).dropna(), *ROUTE).toDF(
            "source", "target", "weight"
        )
    )
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (zone_id, pickups, dropoffs)"
    )
    counts = endpoints.groupBy("zone_id").agg(
        F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs")
    )
    return counts.join(page_rank(edges).toDF("zone_id", "score"), "zone_id")


def shortest_travel_times(trips: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths weighted by median leg duration, with the direct duration for comparison."""
    interzone_trips = trips.filter("pickup_zone_id != dropoff_zone_id")
    # The mean of the two middle values has at most three decimal places, so thousandths of a minute are exact.
    median_min_x1000 = (Distribution("duration_min_x100").median() * 1000).cast(
        "bigint"
    )
    histogram = value_counts(interzone_trips, *ROUTE, hundredths(trips, "duration_min"))
    routes = histogram.groupBy(*ROUTE).agg(median_min_x1000, total_weight())
    edges = pin(
        routes.toDF("source", "target", "weight", "trips").filter(
            col("trips") >= MIN_LEG_TRIPS
        )
    )
    direct_durations = edges.selectExpr("source", "target", "weight AS direct")
    return (
        shortest_paths(edges)
        .join(direct_durations, ["source", "target"], "left")
        .select(
            col("source").alias("from_zone_id"),
            col("target").alias("to_zone_id"),
            from_units(col("weight"), 3, 14).alias("travel_min"),
            col("hops").alias("legs"),
            from_units(col("direct"), 3, 14).alias("direct_min"),
        )
    )


def district_flows(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Summarize trips between districts to distinguish short central trips from long ones."""
    return flows_between_districts(
        read_trips(spark, data_dir, limits), read_input(spark, data_dir, "zones")
    )


def zone_rank(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Rank zones by PageRank, which models the long-run distribution of cabs following passenger trips."""
    return rank_zones(read_trips(spark, data_dir, limits))


def zone_travel_times(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Estimate the minimum travel time between all connected zones from shortest paths over observed routes."""
    return shortest_travel_times(read_trips(spark, data_dir, limits))
