"""Random samples of the raw records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, month

from meterhouse.operators.sampling import sample_per_group, file_row_position
from meterhouse.schemas import DROPOFF, PICKUP
from meterhouse.sources.inputs import read_raw
from meterhouse.trips.cleaning import TRUSTED_NAMES, without_nan
from meterhouse.trips.validity import DEFAULT_LIMITS, Limits, trip_rules, valid_rows

DEFAULT_SEED = 2022
AUDIT_ROWS = 25
PREVIEW_ONE_IN = 10


def sample_for_audit(
    raw: DataFrame,
    sample_size: int = AUDIT_ROWS,
    seed: int = DEFAULT_SEED,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Sample ``sample_size`` raw records per source file and first failed rule. Rule 0 denotes valid records."""
    output_columns = ["vendor_id", PICKUP, DROPOFF, "trip_distance", "total_amount"]
    rule_no = trip_rules(limits).first_failure()
    position = file_row_position(raw)
    labeled = raw.select(
        "source_file",
        rule_no.alias("rule_no"),
        *output_columns,
        position.alias("position")
    )
    sampled = sample_per_group(
        without_nan(labeled), ["source_file", "rule_no"], sample_size, "position", seed
    )
    return sampled.withColumnsRenamed(TRUSTED_NAMES)


def estimate_monthly_totals(
    raw: DataFrame,
    scale_factor: int = PREVIEW_ONE_IN,
    seed: int = DEFAULT_SEED,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Estimate monthly trips, miles and revenue from a Bernoulli sample with fraction ``1 / scale_factor``."""
    sampled = valid_rows(raw.sample(fraction=1 / scale_factor, seed=seed), limits)
    estimates = sampled.groupBy(month(PICKUP).alias("pickup_month")).agg(
        count("*").alias("sampled_trips"),
        (count("*") * scale_factor).alias("trips_estimate"),
        (F.sum("trip_distance") * scale_factor).alias("miles_estimate"),
        (F.sum("total_amount") * scale_factor).alias("revenue_estimate"),
    )
    months = raw.sparkSession.range(1, 13, numPartitions=1).selectExpr(
        "CAST(id AS int) AS pickup_month"
    )
    return months.join(estimates, "pickup_month", "left").fillna(0)


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Randomly sample valid and rejected rows from every file for manual review of the validation rules."""
    return sample_for_audit(read_raw(spark, data_dir), seed=seed, limits=limits)


def sampled_monthly_estimates(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Preview monthly trips, miles and revenue from a 10% sample before a full build."""
    return estimate_monthly_totals(read_raw(spark, data_dir), seed=seed, limits=limits)
