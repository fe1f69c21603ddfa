"""A forecast of daily pickups per zone."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_diff, explode, floor, lit, weekday

from meterhouse.functions.clock import date_range
from meterhouse.session import pin
from meterhouse.sources.inputs import read_trips
from meterhouse.trips.validity import DEFAULT_LIMITS, Limits

# Exponential decay half-lives in weeks, for the citywide demand level and for each zone's share of it.
LEVEL_HALF_LIFE = 4
SHARE_HALF_LIFE = 26


def forecast_december_demand(trips: DataFrame, year: int) -> DataFrame:
    """Return actual and forecast daily pickups in December for each zone with earlier pickups.

    Most zones have too few daily trips to model individually. The forecast is therefore the recent citywide
    weekly level, multiplied by the weekday's share of weekly trips and the zone's share of citywide trips.
    """
    start_date = date(year, 12, 1)
    end_date = date(year, 12, 31)
    trips_with_zone = trips.filter("pickup_zone_id IS NOT NULL")
    daily_counts = pin(
        trips_with_zone.groupBy("pickup_zone_id", "pickup_date").agg(
            count("*").alias("actual_trips")
        )
    )

    weeks_ago = floor(date_diff(lit(start_date - timedelta(days=1)), "pickup_date") / 7)
    history = daily_counts.filter(col("pickup_date") < start_date).withColumn(
        "weeks_ago", weeks_ago
    )

    def sum_decayed_trips(half_life: int):
        return F.sum(
            col("actual_trips") * F.pow(lit(0.5), col("weeks_ago") / half_life)
        )

    # The weights of all weeks since the first trip, including weeks with no trips, form a geometric series.
    decay_factor = 0.5 ** (1 / LEVEL_HALF_LIFE)
    weight_sum = (1 - F.pow(lit(decay_factor), F.max("weeks_ago") + 1)) / (
        1 - decay_factor
    )
    scale = history.agg(
        sum_decayed_trips(LEVEL_HALF_LIFE)
        / weight_sum
        / sum_decayed_trips(SHARE_HALF_LIFE)
    ).scalar()

    zone_weights = history.groupBy("pickup_zone_id").agg(
        sum_decayed_trips(SHARE_HALF_LIFE).alias("faded")
    )
    weekdays = history.groupBy(weekday("pickup_date").alias("weekday")).agg(
        F.sum("actual_trips").alias("share")
    )
    weekdays = weekdays.withColumn(
        "share", col("share") / F.sum("share").over(Window.partitionBy())
    )

    zone_dates = zone_weights.withColumn(
        "pickup_date", explode(date_range(start_date, end_date))
    )
    return (
        zone_dates.withColumn("weekday", weekday("pickup_date"))
        .join(weekdays, "weekday", "left")
        .join(
            daily_counts.filter(col("pickup_date") >= start_date),
            ["pickup_zone_id", "pickup_date"],
            "left",
        )
        .withColumn("forecast_trips", col("faded") * scale * col("share"))
        .select("pickup_zone_id", "pickup_date", "actual_trips", "forecast_trips")
        .fillna(0)
    )


def forecast_zone_demand(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Forecast December's daily pickups for every zone from the earlier months."""
    return forecast_december_demand(read_trips(spark, data_dir, limits), limits.year)
