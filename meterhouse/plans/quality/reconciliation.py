"""Reconciliation checks across warehouse layers and between each trip's total and itemized charges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, zeroifnull

from meterhouse.functions.exact import from_units, total
from meterhouse.operators.constraints import require_primary_key
from meterhouse.plans.loads.trusted import load_trusted
from meterhouse.plans.reports.days import daily_metrics
from meterhouse.schemas import CHARGE_COLUMNS, PICKUP
from meterhouse.sources.inputs import read_raw, read_trips
from meterhouse.trips.cleaning import hundredths
from meterhouse.trips.validity import DEFAULT_LIMITS, Limits, is_valid
from meterhouse.warehouse.layout import Location, Warehouse
from meterhouse.warehouse.refined import DAILY_SERIES


def balance_layers(
    raw: DataFrame,
    trips: DataFrame,
    daily_report: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Reconcile row counts and revenue per pickup date across the raw layer, trusted layer and daily report.

    Raises ``ConstraintError`` if a trip id or a report date is null or duplicated.
    """
    require_primary_key(trips, "trip_id")
    require_primary_key(daily_report, "pickup_date")

    raw_totals = raw.groupBy(col(PICKUP).cast("date").alias("pickup_date")).agg(
        count("*").alias("raw_rows"),
        (count("*") - count_if(is_valid(limits))).alias("rejected_rows"),
    )
    trusted_totals = trips.groupBy("pickup_date").agg(
        count("*").alias("trusted_rows"),
        total(hundredths(trips, "total_amount")).alias("trusted_revenue"),
    )
    report_totals = daily_report.selectExpr(
        "pickup_date", "trips AS report_trips", "revenue AS report_revenue"
    )

    layer_totals = raw_totals.unionByName(
        trusted_totals, allowMissingColumns=True
    ).unionByName(report_totals, allowMissingColumns=True)
    metrics = [zeroifnull(F.max(name)).alias(name) for name in layer_totals.columns[1:]]
    is_balanced = expr(
        "raw_rows = trusted_rows + rejected_rows"
        " AND report_trips = trusted_rows AND report_revenue = trusted_revenue"
    )
    return (
        layer_totals.groupBy("pickup_date")
        .agg(*metrics)
        .withColumn("balanced", is_balanced)
    )


def count_fare_discrepancies(trips: DataFrame) -> DataFrame:
    """Count trips per vendor and ``gap``, the total amount minus the sum of the itemized charges."""
    charges = sum(zeroifnull(hundredths(trips, name)) for name in CHARGE_COLUMNS)
    discrepancies = trips.groupBy(
        "vendor_id", (hundredths(trips, "total_amount") - charges).alias("gap")
    ).agg(
        count("*").alias("trips"),
        F.min("pickup_date").alias("first_date"),
        F.max("pickup_date").alias("last_date"),
    )
    return discrepancies.withColumn("gap", from_units(col("gap"), 2, 14))


def reconcile_layers(
    spark: SparkSession,
    data_dir: str,
    *,
    location: Location = None,
    limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Write the trusted table and the daily report, then reconcile both with the raw data for each day."""
    warehouse = Warehouse.at(spark, location)
    trips = load_trusted(spark, data_dir, location=warehouse, limits=limits)
    daily_report = warehouse.store_report(DAILY_SERIES, daily_metrics(trips))
    return balance_layers(read_raw(spark, data_dir), trips, daily_report, limits)


def fare_reconciliation(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Check each trip's total against the sum of its charges, and report recurring discrepancies by vendor."""
    return count_fare_discrepancies(read_trips(spark, data_dir, limits))
