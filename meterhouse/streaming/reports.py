"""Streaming jobs that keep reports up to date. State grows with the time range and zone count, not the trip count."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, lit, month

from meterhouse.functions.clock import (
    MICROS_PER_MINUTE,
    elapsed_micros,
    from_epoch_micros,
    time_bucket_micros,
)
from meterhouse.functions.exact import total
from meterhouse.operators.joins import join_lookup
from meterhouse.plans.reports.days import daily_metrics
from meterhouse.plans.reports.distance import miles_counts, miles_summary
from meterhouse.plans.reports.longest import find_longest_trips
from meterhouse.schemas import TRUSTED_COLUMNS
from meterhouse.session import local_frame, pin
from meterhouse.streaming.runner import (
    AVAILABLE_NOW,
    LARGE_STATE_SETTINGS,
    SMALL_STATE_SETTINGS,
    Pace,
    Stream,
)
from meterhouse.trips.cleaning import hundredths, measured_trips
from meterhouse.trips.validity import DEFAULT_LIMITS, Limits
from meterhouse.warehouse.layout import Location, Warehouse
from meterhouse.warehouse.refined import DAILY_SERIES, MILES_SUMMARY_COLUMNS

SESSION_GAP_MINUTES = 5

_LONGEST_TRIP_FIELDS = ("pickup_ts", "dropoff_ts", "distance_mi", "duration_min")
_LONGEST_TRIP_COLUMNS = {
    "pickup_month": "int",
    "criterion": "string",
    **{name: TRUSTED_COLUMNS[name] for name in _LONGEST_TRIP_FIELDS},
}
_DEMAND_COLUMNS = {
    "pickup_zone_id": "bigint",
    "hour_start": "timestamp_ntz",
    "trips": "bigint",
    "revenue": "decimal(20,2)",
}
_SESSION_COLUMNS = {
    "pickup_zone_id": "bigint",
    "first_pickup": "timestamp_ntz",
    "last_pickup": "timestamp_ntz",
    "trips": "bigint",
}


def monthly_longest_trips(trips_df: DataFrame) -> DataFrame:
    """Return the longest trip per pickup month and criterion, breaking ties by earlier times, then shorter distance."""
    return find_longest_trips(
        trips_df.withColumn("pickup_month", month("pickup_ts")),
        "pickup_month",
        fields=_LONGEST_TRIP_FIELDS,
    )


def hourly_demand(trips_df: DataFrame) -> DataFrame:
    """Aggregate trip count and revenue by pickup zone and wall-clock hour."""
    grouped = trips_df.groupBy(
        "pickup_zone_id", time_bucket_micros("pickup_ts", 60).alias("hour_start")
    )
    demand_df = grouped.agg(
        count("*").alias("trips"),
        total(hundredths(trips_df, "total_amount")).alias("revenue"),
    )
    return demand_df.withColumn("hour_start", from_epoch_micros(col("hour_start")))


def pickup_slots(trips_df: DataFrame) -> DataFrame:
    """Aggregate pickups by zone and time slot. Slots are as long as the session gap, so none spans two sessions."""
    slot = time_bucket_micros("pickup_ts", SESSION_GAP_MINUTES).alias("slot")
    return (
        trips_df.filter("pickup_zone_id IS NOT NULL")
        .groupBy("pickup_zone_id", slot)
        .agg(
            F.min("pickup_ts").alias("first_pickup"),
            F.max("pickup_ts").alias("last_pickup"),
            count("*").alias("trips"),
        )
    )


def merge_sessions(intervals_df: DataFrame, *group_columns: str) -> DataFrame:
    """Merge a zone's slots or sessions that are less than the session gap apart. A year has at most 105,408 slots."""
    window = Window.partitionBy("pickup_zone_id", *group_columns).orderBy(
        "first_pickup"
    )
    gap_micros = elapsed_micros(lag("last_pickup").over(window), "first_pickup")
    flagged_df = intervals_df.withColumn(
        "after_break", gap_micros >= SESSION_GAP_MINUTES * MICROS_PER_MINUTE
    )
    numbered_df = flagged_df.withColumn(
        "spell_no", count_if("after_break").over(window)
    )
    sessions_df = numbered_df.groupBy("pickup_zone_id", *group_columns, "spell_no").agg(
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
        F.sum("trips").alias("trips"),
    )
    return sessions_df.drop("spell_no")


class SessionTables:
    """Pickup session tables, laid out so that a changed slot requires reprocessing only that day's slots.

    A session that is not within the session gap of midnight is complete within its day and is stored under it.
    Boundary sessions, at most two per zone and day, go to a separate table; they are then merged across days
    and stored with a null ``day``.
    """

    def __init__(self, warehouse: Warehouse):
        columns = {**_SESSION_COLUMNS, "day": "date"}
        key = ["pickup_zone_id", "day"]
        self._slots = warehouse.day_table(
            "live/zone_slots", {**columns, "slot": "bigint"}, [*key, "slot"], "day"
        )
        self._ends = warehouse.month_table("live/zone_day_ends", columns, key, "day")
        self._spells = warehouse.day_table("live/zone_busy_spells", columns, key, "day")

    def read(self) -> DataFrame:
        return self._spells.read().drop("day")

    def update(self, slots_df: DataFrame) -> None:
        """Upsert changed slots and recompute the sessions for the affected zones and days.

        One shuffle by day serves both to sessionize and to limit output files; a day has at most 288 slots per zone.
        The tables' own clustering relies on adaptive query execution, which Spark disables for stateful streams.
        """
        key = list(self._spells.key)
        gap = expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES")
        num_partitions = int(
            slots_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        by_day_df = slots_df.withColumn(
            "day", col("first_pickup").cast("date")
        ).repartition(num_partitions, "day")
        existing_days = self._slots.stored_partitions()
        # Pre-sorting slots by time makes the per-zone sort during sessionization much cheaper.
        changed_df = self._slots.upsert(by_day_df.sortWithinPartitions("slot"))
        zone_days_df = pin(changed_df.select(*key).distinct())

        # The batch contains every slot of a day that is new to the table, so only existing days are read back.
        updated_days = {
            day
            for day in self._slots.partitions_of(zone_days_df)
            if str(day) in existing_days
        }
        stored_df = join_lookup(
            self._slots.read_partitions(updated_days), zone_days_df, key, "semi"
        )
        new_df = changed_df.filter(~self._slots.partition_value.isin(updated_days))
        sessions_df = pin(
            merge_sessions(
                stored_df.unionByName(new_df).repartition(num_partitions, "day"), "day"
            )
        )

        is_boundary = (col("first_pickup") - gap).cast("date") != (
            col("last_pickup") + gap
        ).cast("date")
        self._ends.replace(
            zone_days_df, self._ends.clustered(sessions_df.filter(is_boundary))
        )
        zones_df = zone_days_df.select("pickup_zone_id").distinct()
        overnight_df = merge_sessions(
            self._ends.read().join(zones_df, "pickup_zone_id", "semi")
        )
        overnight_df = self._spells.clustered(
            overnight_df.withColumn("day", lit(None).cast("date"))
        )
        result_df = sessions_df.filter(~is_boundary).unionByName(overnight_df)
        self._spells.replace(
            pin(zone_days_df.unionByName(zones_df, allowMissingColumns=True)), result_df
        )


def stream_daily_series(
    spark: SparkSession,
    data_dir: str,
    *,
    location: Location = None,
    pace: Pace = AVAILABLE_NOW,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Update the daily report as trips arrive, correcting earlier days for late-arriving data."""
    stream = Stream(Warehouse.at(spark, location), "daily_series", pace)
    report = stream.warehouse.month_table(
        "live/daily_series", DAILY_SERIES.columns, ["pickup_date"], "pickup_date"
    )
    trips_df = measured_trips(stream.read(data_dir, "raw_trips"), limits)
    stream.for_each_result(
        daily_metrics(trips_df), "update", SMALL_STATE_SETTINGS, report.upsert
    )
    return report.read()


def stream_distance_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    location: Location = None,
    pace: Pace = AVAILABLE_NOW,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Update exact distance statistics incrementally. The state is a histogram, so no trip is read twice."""
    stream = Stream(Warehouse.at(spark, location), "distance_profile", pace)
    report = stream.warehouse.table("live/distance_profile", MILES_SUMMARY_COLUMNS)
    counts_df = miles_counts(measured_trips(stream.read(data_dir, "raw_trips"), limits))

    def write_summary(histogram_df: DataFrame) -> None:
        report.overwrite(histogram_df.agg(*miles_summary()))

    stream.for_each_result(counts_df, "complete", SMALL_STATE_SETTINGS, write_summary)
    if not report.exists():
        write_summary(local_frame(spark, dict(counts_df.dtypes)))
    return report.read()


def stream_longest_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    location: Location = None,
    pace: Pace = AVAILABLE_NOW,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Track each month's longest trips by distance and by duration as trips arrive.

    The only state is a table of each batch's longest trips; duplicates from a replay do not affect the result.
    """
    stream = Stream(Warehouse.at(spark, location), "longest_trips", pace)
    report = stream.warehouse.table("live/longest_trips", _LONGEST_TRIP_COLUMNS)
    candidates_table = stream.warehouse.table(
        "live/longest_trips_by_batch", _LONGEST_TRIP_COLUMNS
    )

    def process_batch(batch_df: DataFrame, _batch_marker: str) -> None:
        candidates_table.append(monthly_longest_trips(measured_trips(batch_df, limits)))
        report.overwrite(
            monthly_longest_trips(candidates_table.read().select(*_LONGEST_TRIP_FIELDS))
        )

    stream.for_each_batch(stream.read(data_dir, "raw_trips"), process_batch)
    return report.read()


def stream_zone_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    location: Location = None,
    pace: Pace = AVAILABLE_NOW,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Update hourly pickups and revenue per zone as trips arrive."""
    stream = Stream(Warehouse.at(spark, location), "zone_demand", pace)
    key = ["pickup_zone_id", "hour_start"]
    report = stream.warehouse.month_table(
        "live/zone_demand", _DEMAND_COLUMNS, key, "hour_start"
    )
    trips_df = measured_trips(stream.read(data_dir, "raw_trips"), limits)
    stream.for_each_result(
        hourly_demand(trips_df), "update", LARGE_STATE_SETTINGS, report.upsert
    )
    return report.read()


def stream_zone_busy_spells(
    spark: SparkSession,
    data_dir: str,
    *,
    location: Location = None,
    pace: Pace = AVAILABLE_NOW,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Sessionize pickups in each zone to expose gaps in the feed.

    The stream counts pickups per time slot and recomputes the sessions around each changed slot. Unlike a
    session window, this lets a late trip merge two sessions and spreads a skewed zone across all tasks.
    """
    stream = Stream(Warehouse.at(spark, location), "zone_busy_spells", pace)
    session_tables = SessionTables(stream.warehouse)
    trips_df = measured_trips(stream.read(data_dir, "raw_trips"), limits)
    stream.for_each_result(
        pickup_slots(trips_df), "update", LARGE_STATE_SETTINGS, session_tables.update
    )
    return session_tables.read()
