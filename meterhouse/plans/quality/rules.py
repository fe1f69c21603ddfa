"""Rejection counts and threshold sensitivity analysis for the validation rules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    broadcast,
    call_function,
    col,
    count,
    desc,
    expr,
    row_number,
    when,
)

from meterhouse.functions.clock import MICROS_PER_HOUR, elapsed_micros
from meterhouse.functions.exact import (
    from_hundredths,
    from_units,
    nan_to_null,
    percentage,
    rounded_ratio,
    total,
)
from meterhouse.operators.ordering import with_running_aggregate
from meterhouse.operators.rules import PASSED, RuleSet
from meterhouse.schemas import DROPOFF, PICKUP
from meterhouse.session import local_frame
from meterhouse.sources.inputs import read_raw
from meterhouse.trips import validity
from meterhouse.trips.cleaning import trusted_hundredths, trusted_values
from meterhouse.trips.validity import DEFAULT_LIMITS, Limits, TripRule, trip_rules

# The predicate and the trial values for each tunable field of Limits.
LIMIT_CONDITIONS = {
    "max_mph": validity.within_speed,
    "max_miles": validity.within_miles,
    "min_seconds": validity.lasts_at_least,
    "max_seconds": validity.lasts_at_most,
}
LIMIT_TRIALS = {
    "max_mph": (60, 80, 100, 150),
    "max_miles": (100, 500, 1000, 2000),
    "min_seconds": (1, 30, 60, 120),
    "max_seconds": (10_800, 21_600, 86_400, 172_800),
}


def count_first_failures(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the count and percentage of rows rejected per rule, attributing each to its first failed rule."""
    evaluated = df.select(rules.first_failure().alias("first_failure"))
    stack_args = [
        f"{rule_no}, count_if(first_failure = {rule_no})" for rule_no in rules.numbers
    ]
    stack_expr = (
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (rule_no, rejected_rows)"
    )
    rule_counts = evaluated.selectExpr("count(*) AS all_rows", stack_expr)
    rejected_pct = percentage(col("rejected_rows"), col("all_rows"))
    return rule_counts.select(
        "rule_no", "rejected_rows", rejected_pct.alias("rejected_pct")
    )


def count_failure_combinations(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Count rows for each combination of failed rules, formatted like ``2,6,8`` or ``none``."""
    counts = df.groupBy(rules.failure_mask().alias("mask")).agg(
        count("*").alias("row_count")
    )
    failed_rules = array_join(rules.numbers_in(col("mask")).cast("array<string>"), ",")
    return counts.select(
        when(col("mask") == 0, "none").otherwise(failed_rules).alias("failed_rules"),
        "row_count",
    )


def distance_funnel(raw: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the row count and median and maximum distance before validation and after each successive rule.

    Unrounded distances may all be distinct, so running counts are computed in parallel over distance ranges.
    Each stage's median is the distance at which its running count crosses the midpoint.
    """
    stages = [0, *rules.numbers]
    evaluated = raw.select(
        nan_to_null("trip_distance").alias("distance"),
        rules.first_failure().alias("failed"),
    )
    counts = evaluated.groupBy("distance").agg(
        *(
            expr(f"count_if(failed = {PASSED} OR failed > {stage}) AS rows_{stage}")
            for stage in stages
        )
    )
    running_counts = with_running_aggregate(
        counts, [asc_nulls_last("distance")], [f"rows_{stage}" for stage in stages]
    )
    stack_args = ", ".join(f"{stage}, rows_{stage}" for stage in stages)
    running_counts = running_counts.selectExpr(
        "distance", f"stack({len(stages)}, {stack_args}) AS (stage, rows)"
    )

    non_null_counts = running_counts.groupBy("stage").agg(
        expr("max(rows) FILTER (WHERE distance IS NOT NULL) AS measured")
    )

    def distance_at_rank(rank: str):
        return expr(f"min(distance) FILTER (WHERE rows >= greatest({rank}, 1))")

    metrics = (
        running_counts.join(broadcast(non_null_counts), "stage")
        .groupBy("stage")
        .agg(
            F.max("rows").alias("remaining_rows"),
            (
                distance_at_rank("(measured + 1) DIV 2") / 2
                + distance_at_rank("measured DIV 2 + 1") / 2
            ).alias("median_distance"),
            distance_at_rank("measured").alias("max_distance"),
        )
    )
    all_stages = local_frame(
        raw.sparkSession, {"stage": "int"}, [(stage,) for stage in stages]
    )
    return all_stages.join(metrics, "stage", "left").fillna(0, ["remaining_rows"])


def sweep_limits(
    raw: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    trials: Mapping[str, Sequence[int]] = LIMIT_TRIALS,
) -> DataFrame:
    """Return the valid row count and mean and maximum distance per trial value, varying one limit at a time.

    A single pass groups rows by the limit values they satisfy; every trial is computed from those groups.
    """
    variants = [
        (setting, value) for setting, values in trials.items() for value in values
    ]
    baseline = {setting: getattr(limits, setting) for setting in LIMIT_CONDITIONS}
    flag_names = {
        limit: f"meets_{i}"
        for i, limit in enumerate(dict.fromkeys([*variants, *baseline.items()]))
    }
    flag_cols = [
        LIMIT_CONDITIONS[setting](value).alias(name)
        for (setting, value), name in flag_names.items()
    ]

    fixed_rules = trip_rules(limits).without(
        TripRule.DISTANCE_CAP, TripRule.DURATION_RANGE, TripRule.SPEED_CAP
    )
    max_miles = max(value for setting, value in flag_names if setting == "max_miles")
    groups = (
        raw.filter(fixed_rules.passes() & validity.within_miles(max_miles))
        .select(*flag_cols, trusted_hundredths()["distance_mi"].alias("miles"))
        .groupBy(*flag_names.values())
        .agg(
            count("*").alias("rows"),
            F.sum("miles").alias("miles"),
            F.max("miles").alias("most"),
        )
    )

    stack_args = []
    for setting, value in variants:
        predicate = " AND ".join(
            flag_names[limit] for limit in (baseline | {setting: value}).items()
        )
        stack_args.append(f"'{setting}', {value:d}, {predicate}")
    evaluated = groups.selectExpr(
        "*",
        f"stack({len(variants)}, {', '.join(stack_args)}) AS (setting, limit_value, kept)",
    )
    metrics = (
        evaluated.filter("kept")
        .groupBy("setting", "limit_value")
        .agg(
            F.sum("rows").alias("kept_rows"),
            rounded_ratio(total("miles"), F.sum("rows"), 4, 12).alias("mean_mi"),
            from_hundredths(F.max("most")).alias("max_mi"),
        )
    )
    all_trials = local_frame(
        raw.sparkSession, {"setting": "string", "limit_value": "int"}, variants
    )
    return all_trials.join(metrics, ["setting", "limit_value"], "left").fillna(
        0, ["kept_rows"]
    )


def longest_speed_violations(
    raw: DataFrame, k: int = 20, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the top ``k`` records by distance among those that fail only the speed rule."""
    rules = trip_rules(limits)
    trusted_cols = trusted_values()
    violations = raw.filter(
        rules.without(TripRule.SPEED_CAP).passes() & rules[TripRule.SPEED_CAP].fails()
    )
    sort_keys = [desc("trip_distance"), PICKUP, DROPOFF, "total_amount"]

    duration_micros = elapsed_micros(PICKUP, DROPOFF)
    doubled_numerator = col("trip_distance").cast("decimal(23,16)") * (
        200 * MICROS_PER_HOUR
    )
    speed = from_units(
        call_function("div", doubled_numerator + duration_micros, duration_micros * 2),
        2,
        12,
    )
    return (
        violations.orderBy(*sort_keys)
        .limit(k)
        .select(
            row_number().over(Window.orderBy(*sort_keys)).alias("place"),
            *(
                trusted_cols[name]
                for name in ("pickup_ts", "distance_mi", "duration_min")
            ),
            speed.alias("speed_mph"),
            col("total_amount").cast("decimal(20,2)"),
        )
    )


def rejects_by_rule(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Count rejected rows by the first validation rule that they fail."""
    return count_first_failures(read_raw(spark, data_dir), trip_rules(limits))


def rule_overlap(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Count rows by their full set of failed rules, to show which rules reject rows that no other rule does."""
    return count_failure_combinations(read_raw(spark, data_dir), trip_rules(limits))


def cleaning_funnel(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Show how the row count and the median and maximum distance change as each rule is applied."""
    return distance_funnel(read_raw(spark, data_dir), trip_rules(limits))


def threshold_sensitivity(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Show whether a validation limit is too strict by varying one limit at a time."""
    return sweep_limits(read_raw(spark, data_dir), limits)


def speed_outliers(
    spark: SparkSession, data_dir: str, *, k: int = 20, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """List the longest trips that fail only the speed rule, with the total amount to cross-check the distance."""
    return longest_speed_violations(read_raw(spark, data_dir), k, limits)
