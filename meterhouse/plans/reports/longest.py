"""Reports on the longest trips by distance and duration."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, struct

from meterhouse.operators.ordering import top_k_per_group
from meterhouse.sources.inputs import read_trips
from meterhouse.trips.cleaning import hundredths, with_trip_ids
from meterhouse.trips.validity import DEFAULT_LIMITS, Limits
from meterhouse.warehouse.layout import Location, Warehouse
from meterhouse.warehouse.refined import LONGEST_TRIPS

# Maps each criterion for "longest" to the column it ranks by.
CRITERIA = {"distance": "distance_mi", "duration": "duration_min"}

LONGEST_TRIP_FIELDS = (
    "pickup_date",
    "pickup_ts",
    "dropoff_ts",
    "distance_mi",
    "distance_km",
    "duration_min",
    "total_amount",
    "trip_id",
)


def find_longest_trips(
    trips: DataFrame,
    *by: str,
    criteria: Sequence[str] = tuple(CRITERIA),
    fields: Sequence[str] = LONGEST_TRIP_FIELDS,
) -> DataFrame:
    """Return the longest trip for each ``criterion``, overall or per group, in a single scan.

    A trip that ranks first on both criteria appears twice. Ties are broken by earliest pickup, then by the
    remaining ``fields`` in ascending order. Fields missing from ``trips`` are omitted.
    """
    measures = {name: hundredths(trips, CRITERIA[name]) for name in criteria}
    fields = [name for name in fields if name in trips.columns]
    if len(criteria) == 1 and not by:
        longest = trips.orderBy(-measures[criteria[0]], *fields).limit(1)
        return longest.select(lit(criteria[0]).alias("criterion"), *fields)

    aggs = [
        F.min(struct((-measure).alias("rank"), *fields)).alias(name)
        for name, measure in measures.items()
    ]
    top_trips = (
        trips.groupBy(*by)
        .agg(*aggs)
        .unpivot(list(by), list(criteria), "criterion", "trip")
    )
    return (
        top_trips.filter("trip IS NOT NULL")
        .select(*by, "criterion", "trip.*")
        .drop("rank")
    )


def max_measures() -> list[Column]:
    """Build a max aggregate for each ranking column, aliased to that column's name."""
    return [F.max(measure).alias(measure) for measure in CRITERIA.values()]


def filter_longest_candidates(trips: DataFrame, daily_maxima: DataFrame) -> DataFrame:
    """Filter to the candidates for an ungrouped ``find_longest_trips``, using each pickup date's ``max_measures``.

    The predicate lets a table scan skip all other dates. Nulls sort first, so trips with a null pickup date or
    measure are retained.
    """
    dates = [
        row.pickup_date
        for row in find_longest_trips(daily_maxima, fields=["pickup_date"]).collect()
    ]
    has_null = expr(
        " OR ".join(f"{name} IS NULL" for name in ("pickup_date", *CRITERIA.values()))
    )
    return trips.filter(col("pickup_date").isin(dates) | has_null)


def daily_longest_trips(trips: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` trips by distance per pickup date. Each task shuffles at most ``k`` trips per date."""
    order = [desc("distance_mi"), "pickup_ts", "dropoff_ts", "total_amount"]
    top_trips = top_k_per_group(trips, ["pickup_date"], order, k)
    return top_trips.select(
        "pickup_date",
        "place",
        "pickup_ts",
        "distance_mi",
        "duration_min",
        "total_amount",
    )


def longest_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    location: Location = None,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Store and return the longest trip by distance and the longest by duration."""
    report = find_longest_trips(with_trip_ids(read_trips(spark, data_dir, limits)))
    return Warehouse.at(spark, location).store_report(LONGEST_TRIPS, report)


def longest_trips_per_day(
    spark: SparkSession, data_dir: str, *, k: int = 3, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """List each day's longest trips, for routine inspection of the distribution's upper tail."""
    return daily_longest_trips(read_trips(spark, data_dir, limits), k)
