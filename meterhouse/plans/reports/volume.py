"""Volume reports: raw, trusted and discarded row counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, zeroifnull

from meterhouse.functions.exact import percentage
from meterhouse.sources.inputs import read_raw
from meterhouse.trips.validity import DEFAULT_LIMITS, Limits, is_valid
from meterhouse.warehouse.layout import Location, Warehouse
from meterhouse.warehouse.refined import VOLUME_SUMMARY


def volume_from_layers(raw: DataFrame, trips: DataFrame) -> DataFrame:
    """Build the volume report from the stored raw and trusted layers. The counts read no column data."""
    trusted_rows = trips.agg(count("*")).scalar()
    return _with_discards(
        raw.agg(count("*").alias("raw_rows")).withColumn("trusted_rows", trusted_rows)
    )


def volume_from_journal(
    journal_entries: DataFrame, daily_metrics: DataFrame
) -> DataFrame:
    """Build the volume report for stored trips from their daily metrics and their files' journal entries."""
    raw_rows = zeroifnull(F.sum("input_rows")).alias("raw_rows")
    trusted_rows = daily_metrics.agg(zeroifnull(F.sum("trips"))).scalar()
    return _with_discards(
        journal_entries.agg(raw_rows).withColumn("trusted_rows", trusted_rows)
    )


def volume_from_raw(raw: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Build the volume report from uncleaned raw records in a single pass."""
    counts = raw.agg(
        count("*").alias("raw_rows"), count_if(is_valid(limits)).alias("trusted_rows")
    )
    return _with_discards(counts)


def _with_discards(counts: DataFrame) -> DataFrame:
    discarded = col("raw_rows") - col("trusted_rows")
    return counts.withColumns(
        {
            "discarded_rows": discarded,
            "discarded_pct": percentage(discarded, col("raw_rows")),
            "computed_at": current_timestamp(),
        }
    )


def volume_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    location: Location = None,
    limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Store and return the raw, trusted and discarded row counts, with the percentage discarded."""
    report = volume_from_raw(read_raw(spark, data_dir), limits)
    return Warehouse.at(spark, location).store_report(VOLUME_SUMMARY, report)
