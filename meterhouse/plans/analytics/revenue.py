"""Trip revenue reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, grouping_id, lit, month

from meterhouse.functions.exact import total
from meterhouse.operators.joins import apply_bloom_filter
from meterhouse.schemas import MONEY_COLUMNS, RIDE_KEY
from meterhouse.sources.inputs import read_raw, read_trips
from meterhouse.trips.cleaning import TRUSTED_NAMES, hundredths, trusted_hundredths
from meterhouse.trips.validity import DEFAULT_LIMITS, Limits, valid_rows

# The grains of a cube over month and payment type, in the order of Spark's grouping ids.
GRAINS = ["month_payment", "month", "payment", "total"]


def daily_net_revenue(raw: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Compute gross, refunded and net revenue per pickup date.

    A refund cancels one trip with the same ride key and the opposite total. Gross revenue is pre-aggregated by day
    before its shuffle. Only refunds, and trips that pass a Bloom filter of refund keys, are shuffled by ride key.
    Counting both per key matches them one to one and avoids join fan-out on duplicates.
    """
    match_keys = [*RIDE_KEY, "total_amount"]
    day = col("pickup_ts").cast("date").alias("pickup_date")
    cents = trusted_hundredths()["total_amount"]
    trips = (
        valid_rows(raw, limits).withColumnsRenamed(TRUSTED_NAMES).select(*match_keys)
    )
    negative_totals = (
        raw.filter("total_amount < 0")
        .withColumnsRenamed(TRUSTED_NAMES)
        .dropna(subset=RIDE_KEY)
    )
    refunds = negative_totals.select(
        *RIDE_KEY, (-col("total_amount")).alias("total_amount")
    )

    candidates = apply_bloom_filter(trips, refunds, match_keys)
    combined = candidates.selectExpr("*", "true AS is_trip").union(
        refunds.selectExpr("*", "false")
    )
    match_counts = combined.groupBy(*match_keys).agg(
        expr("least(count_if(is_trip), count_if(NOT is_trip)) AS pairs")
    )
    refunded = (
        match_counts.filter("pairs > 0")
        .groupBy(day)
        .agg(
            F.sum("pairs").alias("refunded_trips"),
            total(cents * col("pairs")).alias("refunded_amount"),
        )
    )
    gross = trips.groupBy(day).agg(
        count("*").alias("trips"), total(cents).alias("gross_revenue")
    )
    daily_totals = gross.join(refunded, "pickup_date", "left").fillna(0)
    return daily_totals.withColumn(
        "net_revenue", expr("CAST(gross_revenue - refunded_amount AS decimal(20,2))")
    )


def charges_by_month_and_payment(trips: DataFrame) -> DataFrame:
    """Sum each money column at all four ``GRAINS``. Subtotals are rolled up from the finest grain."""
    cents = [F.sum(hundredths(trips, name)).alias(name) for name in MONEY_COLUMNS]
    sums = [total(name).alias(name) for name in MONEY_COLUMNS]
    base_totals = trips.groupBy(
        month("pickup_date").alias("pickup_month"),
        col("payment_type").cast("bigint").alias("payment_type"),
    ).agg(count("*").alias("trips"), *cents)
    cube = base_totals.cube("pickup_month", "payment_type").agg(
        grouping_id().cast("int").alias("grain_no"),
        F.sum("trips").alias("trips"),
        *sums
    )
    return cube.select(lit(GRAINS)[col("grain_no")].alias("grain"), "*").drop(
        "grain_no"
    )


def net_revenue_after_refunds(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute daily net revenue by matching rejected refund rows to the trusted trips they reverse."""
    return daily_net_revenue(read_raw(spark, data_dir), limits)


def revenue_rollup(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Break revenue into its charges by month and payment type, with subtotals and the year's total."""
    return charges_by_month_and_payment(read_trips(spark, data_dir, limits))
