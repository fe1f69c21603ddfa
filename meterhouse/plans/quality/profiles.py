"""Per-file profiling of raw records, to detect a bad delivery before it is loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    element_at,
    explode,
    isnan,
    isnull,
    lit,
    month,
    trunc,
    when,
    year,
)

from meterhouse.functions.exact import nan_to_null, percentage
from meterhouse.functions.file_names import file_month
from meterhouse.operators.distribution import WEIGHT, value_counts
from meterhouse.operators.joins import join_lookup
from meterhouse.operators.rules import Rule, RuleSet
from meterhouse.schemas import DROPOFF, PICKUP, TRIP_COLUMNS
from meterhouse.sources.inputs import read_input, read_raw
from meterhouse.trips.cleaning import overflow_checks
from meterhouse.trips.validity import DEFAULT_LIMITS, Limits, is_valid
from meterhouse.warehouse.raw import DELIVERY_KEY, with_delivery_defaults

NUMERIC_COLUMNS = [
    name for name, dtype in TRIP_COLUMNS.items() if dtype in ("bigint", "double")
]

# Valid values of the store-and-forward flag.
KNOWN_FLAGS = ("Y", "N")


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute null, NaN, zero, negative and distinct counts, plus min and max, per file and numeric column.

    Rows are pre-aggregated by value, so exact distinct counts need a single pass and shuffle few rows.
    """
    # Bigints are also kept in a separate field, since casting to double can merge distinct values.
    stack_args = ", ".join(
        f"{column_no}, CAST({name} AS double), {name if TRIP_COLUMNS[name] == 'bigint' else '0L'}"
        for column_no, name in enumerate(NUMERIC_COLUMNS)
    )
    stacked = raw.selectExpr(
        "source_file",
        f"stack({len(NUMERIC_COLUMNS)}, {stack_args}) AS (column_no, value, whole)",
    )
    value = col("value")
    non_nan = nan_to_null("value")
    conditions = {
        "null": value.isNull(),
        "nan": isnan(value),
        "zero": non_nan == 0,
        "negative": non_nan < 0,
    }
    return (
        value_counts(stacked, *stacked.columns)
        .groupBy(
            "source_file", lit(NUMERIC_COLUMNS)[col("column_no")].alias("column_name")
        )
        .agg(
            F.sum(WEIGHT).alias("row_count"),
            *(
                F.sum(when(condition, col(WEIGHT)).otherwise(0)).alias(f"{name}_rows")
                for name, condition in conditions.items()
            ),
            count(non_nan).alias("distinct_values"),
            F.min(non_nan).alias("min_value"),
            F.max(non_nan).alias("max_value"),
        )
    )


def count_by_file_and_month(
    raw: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Count raw rows and valid trips per file and pickup month, with the arrival delay in months."""
    # Pre-aggregate by day to avoid running the date arithmetic on every row.
    daily_counts = raw.groupBy(
        "source_file", col(PICKUP).cast("date").alias("day")
    ).agg(count("*").alias("raw_rows"), count_if(is_valid(limits)).alias("valid_trips"))
    source_month = file_month("source_file")
    day = col("day")
    months_late = (
        (year(source_month) - year(day)) * 12 + month(source_month) - month(day)
    )
    return daily_counts.groupBy(
        "source_file",
        trunc(day, "month").alias("pickup_month"),
        months_late.alias("months_late"),
    ).agg(
        F.sum("raw_rows").alias("raw_rows"), F.sum("valid_trips").alias("valid_trips")
    )


def score_vendors(
    raw: DataFrame, zones: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Count rejected rows, missing passenger counts, unknown zones and invalid flags per file and vendor."""
    for prefix in ("pu", "do"):
        zone_lookup = zones.selectExpr(
            f"location_id AS {prefix}_location_id", f"true AS {prefix}_known"
        )
        raw = join_lookup(raw, zone_lookup, [f"{prefix}_location_id"], "left")
    rejected_count = count("*") - count_if(is_valid(limits))
    return raw.groupBy("source_file", "vendor_id").agg(
        count("*").alias("raw_rows"),
        rejected_count.alias("discarded_rows"),
        percentage(rejected_count, count("*")).alias("discarded_pct"),
        count_if(nan_to_null("passenger_count").isNull()).alias(
            "missing_passenger_rows"
        ),
        count_if(isnull("pu_known") | isnull("do_known")).alias("unknown_zone_rows"),
        count_if(~col("store_and_fwd_flag").isin(*KNOWN_FLAGS)).alias("odd_flag_rows"),
    )


def count_violations(
    deliveries: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Count violations of the trusted table's constraints per delivery, column and check.

    ``violations_in_valid`` counts those that cleaning would not remove and that would fail the load.
    """
    checks = {
        (PICKUP, "not_null"): isnull(PICKUP),
        (DROPOFF, "not_null"): isnull(DROPOFF),
        ("trip_distance", "not_null"): nan_to_null("trip_distance").isNull(),
        **{
            (name, "fits_type"): overflows
            for name, overflows in overflow_checks().items()
        },
    }
    constraints = RuleSet(
        Rule(check_no, check_name, ~is_violated.eqNullSafe(True))
        for check_no, ((_, check_name), is_violated) in enumerate(
            checks.items(), start=1
        )
    )
    mask_counts = deliveries.groupBy(
        *DELIVERY_KEY, constraints.failure_mask().alias("mask")
    ).agg(count("*").alias("rows"), count_if(is_valid(limits)).alias("valid_rows"))
    violations = mask_counts.withColumn(
        "check_no", explode(constraints.numbers_in(col("mask")))
    )
    column_names, check_names = (
        element_at(lit(list(names)), col("check_no")) for names in zip(*checks)
    )
    return violations.groupBy(
        *DELIVERY_KEY,
        column_names.alias("column_name"),
        check_names.alias("check_name"),
    ).agg(
        F.sum("rows").alias("violations"),
        F.sum("valid_rows").alias("violations_in_valid"),
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric raw column per file to detect missing columns and implausible values."""
    return profile_columns(read_raw(spark, data_dir))


def file_month_mismatch(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Break down each file by pickup month to detect late-arriving rows and incorrect timestamps."""
    return count_by_file_and_month(read_raw(spark, data_dir), limits)


def vendor_quality_by_file(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Report data quality metrics for each meter vendor in each file."""
    return score_vendors(
        read_raw(spark, data_dir), read_input(spark, data_dir, "zones"), limits
    )


def check_constraints(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Check original and reissued deliveries against the trusted table's constraints before loading."""
    original = with_delivery_defaults(read_raw(spark, data_dir))
    reissued = read_input(spark, data_dir, "reissued_trips")
    return count_violations(
        original.unionByName(reissued, allowMissingColumns=True), limits
    )
