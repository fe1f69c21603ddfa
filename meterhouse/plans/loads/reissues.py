"""Jobs for files reissued by the publisher. Rows in ``raw_trips`` are treated as revision 0."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnull,
    least,
    struct,
    when,
)

from meterhouse.operators.joins import join_lookup
from meterhouse.operators.ordering import top_k_per_group
from meterhouse.schemas import PICKUP, TRIP_COLUMNS
from meterhouse.session import pin
from meterhouse.sources.inputs import read_input, read_raw
from meterhouse.trips.cleaning import without_nan
from meterhouse.trips.figures import (
    TRIP_SUM_COLUMNS,
    merge_sums,
    derive_trip_metrics,
    aggregate_trip_sums,
)
from meterhouse.trips.validity import DEFAULT_LIMITS, Limits
from meterhouse.warehouse.layer import require_loaded
from meterhouse.warehouse.layout import Location, Warehouse
from meterhouse.warehouse.raw import DELIVERY_KEY, load_deliveries
from meterhouse.warehouse.refined import DAILY_SERIES, TRIP_METRIC_COLUMNS
from meterhouse.warehouse.trusted import apply_deliveries, load_pending

_DAILY_SUM_COLUMNS = {
    "source_file": "string",
    "recorded_at": "timestamp",
    "pickup_date": "date",
    **TRIP_SUM_COLUMNS,
}


def diff_reissued_files(raw: DataFrame, reissued: DataFrame) -> DataFrame:
    """Count unchanged, removed and added rows per reissued file and pickup date.

    Trips have no primary key, so the two versions are compared as multisets. One aggregation counts each distinct
    row in both versions. Duplicates are combined map-side, whereas a join would produce their Cartesian product.
    """
    latest_revisions = pin(
        reissued.groupBy("source_file").agg(F.max("revision").alias("revision"))
    )
    columns = ["source_file", *TRIP_COLUMNS]
    old_rows = join_lookup(raw, latest_revisions, ["source_file"], "semi").selectExpr(
        *columns, "false AS is_new"
    )
    new_rows = join_lookup(reissued, latest_revisions, DELIVERY_KEY, "semi").selectExpr(
        *columns, "true AS is_new"
    )
    row_counts = (
        without_nan(old_rows.union(new_rows))
        .groupBy(*columns)
        .agg(
            count_if(~col("is_new")).alias("before"), count_if("is_new").alias("after")
        )
    )
    unchanged_count = least("before", "after")
    return row_counts.groupBy(
        "source_file", col(PICKUP).cast("date").alias("pickup_date")
    ).agg(
        F.sum(unchanged_count).alias("unchanged_rows"),
        F.sum(col("before") - unchanged_count).alias("removed_rows"),
        F.sum(col("after") - unchanged_count).alias("added_rows"),
    )


def merge_daily_series(warehouse: Warehouse) -> DataFrame:
    """Incrementally sync the stored daily report with the trusted layer and return the merge action for each date.

    Partial sums per file and date are stored alongside the report, tagged with their load timestamp. Only files
    loaded since then are rescanned, and only dates in their old or new trips are recomputed. The partial
    sums are replaced last, so an interrupted merge can be safely rerun.
    """
    sums_table = warehouse.file_table("refined/daily_sums_by_file", _DAILY_SUM_COLUMNS)
    old_sums = sums_table.read()
    old_report = pin(warehouse.report(DAILY_SERIES).table.read())

    loads = warehouse.trusted.finished().select("source_file", "recorded_at")
    processed = old_sums.selectExpr(
        "source_file", "recorded_at AS summed_at"
    ).distinct()
    stale = pin(
        loads.join(processed, "source_file", "full")
        .filter("NOT recorded_at <=> summed_at")
        .drop("summed_at")
    )
    stale_trips = warehouse.trusted.table.rows_of(stale)
    new_sums = pin(
        aggregate_trip_sums(stale_trips, "source_file", "pickup_date").join(
            stale, "source_file"
        )
    )

    current_sums = old_sums.join(stale, "source_file", "anti").unionByName(new_sums)
    affected_dates = (
        old_sums.join(stale, "source_file", "semi")
        .unionByName(new_sums)
        .select("pickup_date")
        .distinct()
    )
    recomputed = derive_trip_metrics(
        merge_sums(
            current_sums.join(affected_dates, "pickup_date", "semi"), "pickup_date"
        )
    )
    unaffected = old_report.join(
        current_sums.select("pickup_date").subtract(affected_dates),
        "pickup_date",
        "semi",
    )
    new_report = warehouse.store_report(
        DAILY_SERIES, unaffected.unionByName(recomputed)
    )
    sums_table.replace(stale, new_sums)

    metrics = struct(*TRIP_METRIC_COLUMNS)
    action = (
        when(isnull("earlier"), "inserted")
        .when(isnull("trips"), "deleted")
        .when(col("earlier") != metrics, "updated")
        .otherwise("unchanged")
    )
    joined = new_report.join(
        old_report.select("pickup_date", metrics.alias("earlier")),
        "pickup_date",
        "full",
    )
    return joined.select("pickup_date", action.alias("action"), *TRIP_METRIC_COLUMNS)


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes in each reissued file before it is loaded."""
    return diff_reissued_files(
        read_raw(spark, data_dir), read_input(spark, data_dir, "reissued_trips")
    )


def reload_raw_files(
    spark: SparkSession, data_dir: str, *, location: Location = None
) -> DataFrame:
    """Replace reissued files in the raw table with their latest revision, then return statistics for every file."""
    warehouse = Warehouse.at(spark, location)
    load_deliveries(warehouse, read_raw(spark, data_dir))
    load_deliveries(warehouse, read_input(spark, data_dir, "reissued_trips"))

    file_stats = (
        warehouse.raw.read()
        .groupBy("source_file")
        .agg(
            count("*").alias("rows_after"),
            count_if(col("trip_distance") == 0).alias("zero_distance_rows"),
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
        )
    )
    # A file that was never reissued has the same row count before and after the reload.
    rows_before = "IF(revision = 0, rows_after, rows_before) AS rows_before"
    return (
        warehouse.raw.finished()
        .selectExpr(*DELIVERY_KEY, rows_before)
        .join(file_stats, "source_file")
    )


def reload_trusted_files(
    spark: SparkSession,
    data_dir: str,
    *,
    location: Location = None,
    limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Merge corrected files into the trusted table, then aggregate its trips by file and date."""
    warehouse = Warehouse.at(spark, location)
    require_loaded(load_pending(warehouse, read_raw(spark, data_dir), limits))
    apply_deliveries(
        warehouse,
        read_input(spark, data_dir, "reissued_trips"),
        limits,
        skip_superseded=True,
    )

    sums = aggregate_trip_sums(warehouse.trusted.read(), "source_file", "pickup_date")
    sums_with_revision = sums.join(
        warehouse.trusted.finished().select(*DELIVERY_KEY), "source_file"
    )
    return sums_with_revision.select(
        "source_file",
        "pickup_date",
        "revision",
        "trips",
        "total_distance_mi",
        "revenue",
    )


def failed_load_keeps_data(
    spark: SparkSession,
    data_dir: str,
    *,
    location: Location = None,
    limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Attempt to load each delivery atomically and return the latest journal entry for each reissue.

    ``rows_before`` and ``rows_after`` are counted in the stored table before and after each attempt.
    """
    warehouse = Warehouse.at(spark, location)
    require_loaded(load_pending(warehouse, read_raw(spark, data_dir), limits))
    apply_deliveries(warehouse, read_input(spark, data_dir, "reissued_trips"), limits)

    attempts = top_k_per_group(
        warehouse.trusted.journal.read().filter("revision > 0"),
        DELIVERY_KEY,
        [desc("load_no")],
        1,
    )
    return attempts.selectExpr(
        *DELIVERY_KEY,
        "input_rows AS delivered_rows",
        "valid_rows",
        "outcome",
        "rows_before",
        "rows_after"
    )


def upsert_daily_series(
    spark: SparkSession,
    data_dir: str,
    *,
    location: Location = None,
    limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Apply the reissued files, then insert, update or delete only the affected dates in the daily report."""
    warehouse = Warehouse.at(spark, location)
    require_loaded(load_pending(warehouse, read_raw(spark, data_dir), limits))
    merge_daily_series(warehouse)
    apply_deliveries(
        warehouse,
        read_input(spark, data_dir, "reissued_trips"),
        limits,
        skip_superseded=True,
    )
    return merge_daily_series(warehouse)
