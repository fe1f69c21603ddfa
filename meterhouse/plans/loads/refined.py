"""Jobs that build the refined layer and register warehouse metadata in the catalog."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from meterhouse.plans.loads.trusted import load_trusted
from meterhouse.plans.reports.days import REPORT_DAY, count_day_activity, daily_metrics
from meterhouse.plans.reports.distance import describe_distance
from meterhouse.plans.reports.longest import (
    max_measures,
    filter_longest_candidates,
    find_longest_trips,
)
from meterhouse.plans.reports.volume import volume_from_journal
from meterhouse.schemas import TRUSTED_COLUMNS
from meterhouse.session import local_frame, pin, run_together
from meterhouse.sources.inputs import read_raw
from meterhouse.trips.validity import DEFAULT_LIMITS, Limits
from meterhouse.warehouse import refined
from meterhouse.warehouse.layer import LoadError
from meterhouse.warehouse.layout import Location, Warehouse
from meterhouse.warehouse.raw import load_deliveries

# SQL expression for each report's headline metric.
HEADLINE_METRICS = {
    "volume_summary": "max(trusted_rows)",
    "day_activity": "max(started_and_ended)",
    "longest_trips": "max(distance_mi)",
    "distance_profile": "max(median_mi)",
    "daily_series": "sum(revenue)",
}

_LISTING_COLUMNS = {
    "layer": "string",
    "table_name": "string",
    "row_count": "bigint",
    "layer_description": "string",
    "table_description": "string",
}
_STATISTICS_COLUMNS = {
    "column_name": "string",
    "row_count": "bigint",
    "null_count": "bigint",
    "min_value": "double",
    "max_value": "double",
    "distinct_estimate": "bigint",
}


def rebuild_reports(warehouse: Warehouse, day: date = REPORT_DAY) -> None:
    """Rebuild, register and analyze the five reports from the stored trusted table.

    Raw row counts come from the trusted layer's load journal, regardless of which job or stream loaded each file.
    The daily aggregation also provides the trip count and the candidate dates for the longest trips.
    """
    trips = warehouse.trusted.read()
    daily_stats = pin(daily_metrics(trips, *max_measures()))
    report_builders = [
        (
            refined.VOLUME_SUMMARY,
            lambda: volume_from_journal(warehouse.trusted.finished(), daily_stats),
        ),
        (refined.DAY_ACTIVITY, lambda: count_day_activity(trips, day)),
        (
            refined.LONGEST_TRIPS,
            lambda: find_longest_trips(filter_longest_candidates(trips, daily_stats)),
        ),
        (refined.DISTANCE_PROFILE, lambda: describe_distance(trips)),
        (refined.DAILY_SERIES, lambda: daily_stats),
    ]

    def rebuild_report(report: refined.Report, builder) -> None:
        warehouse.store_report(report, builder())
        entry = warehouse.report(report)
        entry.register()
        entry.analyze()

    run_together(
        warehouse.spark,
        [
            partial(rebuild_report, report, builder)
            for report, builder in report_builders
        ],
    )


def report_headlines(warehouse: Warehouse) -> DataFrame:
    """Return the row count and headline metric of each stored report."""
    combined, *remaining = (
        warehouse.report(report)
        .table.read()
        .agg(
            lit(report.name).alias("report"),
            count("*").alias("row_count"),
            expr(HEADLINE_METRICS[report.name]).cast("decimal(24,4)").alias("headline"),
        )
        for report in refined.REPORTS
    )
    for summary in remaining:
        combined = combined.unionByName(summary)
    return combined


def build_refined(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = REPORT_DAY,
    location: Location = None,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Rebuild the trusted table and the five reports from the raw records, without downloading any files."""
    warehouse = Warehouse.at(spark, location)
    load_trusted(spark, data_dir, location=warehouse, limits=limits)
    rebuild_reports(warehouse, day)
    return report_headlines(warehouse)


def rebuild_stored_reports(
    spark: SparkSession, location: Location, *, day: date = REPORT_DAY
) -> DataFrame:
    """Rebuild the five reports of an existing warehouse from its stored layers, e.g. after a reload."""
    warehouse = Warehouse.existing(spark, location)
    rebuild_reports(warehouse, day)
    return report_headlines(warehouse)


def describe_layers(
    spark: SparkSession,
    data_dir: str,
    *,
    location: Location = None,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Rebuild all seven tables, register them with descriptions, and list them from the catalog."""
    warehouse = Warehouse.at(spark, location)
    raw = read_raw(spark, data_dir)
    layers = (warehouse.raw, warehouse.trusted)
    for layer in layers:
        layer.clear()
    try:
        load_trusted(spark, data_dir, location=warehouse, limits=limits)
    except LoadError:
        # Load the raw layer anyway, since it also stores records that fail cleaning.
        load_deliveries(warehouse, raw)
        raise

    def load_raw_and_register_layers() -> None:
        load_deliveries(warehouse, raw, counted=warehouse.trusted.journal.read())
        for layer in layers:
            layer.entry.register()
            layer.entry.analyze()

    run_together(
        spark, [load_raw_and_register_layers, partial(rebuild_reports, warehouse)]
    )

    listing = []
    for entry in (
        *(layer.entry for layer in layers),
        *map(warehouse.report, refined.REPORTS),
    ):
        layer_name = entry.namespace.name.removeprefix(warehouse.catalog_prefix)
        listing.append(
            (
                layer_name,
                entry.name,
                entry.stored_row_count(),
                *entry.stored_descriptions(),
            )
        )
    return local_frame(spark, _LISTING_COLUMNS, listing)


def table_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    location: Location = None,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Load the trusted table, store statistics for all its columns in the catalog, and return them.

    The statistics are also written to ``trusted/trips_statistics`` for sessions without a persistent catalog.
    """
    warehouse = Warehouse.at(spark, location)
    load_trusted(spark, data_dir, location=warehouse, limits=limits)
    entry = warehouse.trusted.entry
    entry.register()
    entry.analyze(list(TRUSTED_COLUMNS))

    row_count = entry.stored_row_count()
    statistics = []
    for name, data_type in TRUSTED_COLUMNS.items():
        column_stats = entry.stored_column_details(name)
        is_measure = name != "trip_id" and data_type.startswith(
            ("bigint", "smallint", "decimal")
        )
        min_max = (
            (column_stats["min"], column_stats["max"]) if is_measure else (None, None)
        )
        statistics.append(
            (
                name,
                row_count,
                column_stats["num_nulls"],
                *min_max,
                column_stats["distinct_count"],
            )
        )

    stats_table = warehouse.table("trusted/trips_statistics", _STATISTICS_COLUMNS)
    stats_table.overwrite(local_frame(spark, _STATISTICS_COLUMNS, statistics))
    return stats_table.read()
