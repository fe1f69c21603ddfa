"""Iterative outlier removal (sigma clipping) that avoids rescanning the table on every iteration."""

import math
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit

from meterhouse.session import local_frame, materialize_as_table

MAX_GROUPS = 10_000

# Values within this fraction of the clipping radius form the core, which is aggregated rather than kept individually.
_CORE_SHARE = 0.5


@dataclass(frozen=True)
class _Bounds:
    """The bounds on a group's remaining values, and the core interval around its latest mean."""

    low: float = -math.inf
    high: float = math.inf
    centre: float = 0.0
    core_reach: float = math.inf


def clip_outliers(
    df: DataFrame, group_col: str, value_col: str, num_stddevs: float
) -> DataFrame:
    """Drop values more than ``num_stddevs`` sample standard deviations from their group's mean, until convergence.

    Returns, per group, the initial count ``rows``, the final count ``kept_rows``, and the final limits ``low`` and
    ``high``, which are null for a single-row group. Supports up to ``MAX_GROUPS`` groups.

    Iterations run on partial aggregates: each group's tail values plus one summary row for its core.
    The table is rescanned only when a limit falls inside a core, which typically means two scans in total.
    """
    spark = df.sparkSession
    key_type = dict(df.dtypes)[group_col]
    values_df = df.select(
        col(group_col).alias("key"), col(value_col).alias("x")
    ).dropna()
    bounds: dict[object, _Bounds] = {}

    def filter_to_bounds(input_df: DataFrame) -> DataFrame:
        schema = {
            "key": key_type,
            **dict.fromkeys(("low", "high", "centre", "core_reach"), "double"),
        }
        bounds_df = local_frame(
            spark, schema, [(key, *astuple(limits)) for key, limits in bounds.items()]
        )
        return input_df.join(broadcast(bounds_df), "key").filter(
            "x BETWEEN low AND high"
        )

    initial_stats_df = _partial_aggregates(
        values_df.withColumn("tail", lit(None).cast("double"))
    )
    groups = _merge_moments(initial_stats_df.withColumn("centre", col("x")))
    initial_counts = {group.key: group.size for group in groups}
    partials_df = None
    while True:
        bounds = {
            group.key: _tighten_bounds(
                bounds.get(group.key, _Bounds()), group, num_stddevs
            )
            for group in groups
        }
        if not any(
            _exceeds_bounds(bounds[group.key], group.least, group.most)
            for group in groups
        ):
            break
        if any(
            _exceeds_bounds(bounds[group.key], group.core_least, group.core_most)
            for group in groups
        ):
            tagged_df = filter_to_bounds(values_df).withColumn(
                "tail", expr("IF(abs(x - centre) > core_reach, x, NULL)")
            )
            partials_df = materialize_as_table(_partial_aggregates(tagged_df))
        groups = _merge_moments(filter_to_bounds(partials_df))

    results = [
        (
            group.key,
            initial_counts[group.key],
            group.size,
            *(_clip_limits(group, num_stddevs) if group.size > 1 else (None, None)),
        )
        for group in groups
    ]
    schema = {
        group_col: key_type,
        "rows": "bigint",
        "kept_rows": "bigint",
        "low": "double",
        "high": "double",
    }
    return local_frame(spark, schema, results)


def _partial_aggregates(values_df: DataFrame) -> DataFrame:
    """Aggregate to one row per group and tail value, plus one with a null ``tail`` for the group's core."""
    return values_df.groupBy("key", "tail").agg(
        count("*").alias("size"),
        expr("IF(min(x) = max(x), min(x), avg(x))").alias("x"),
        expr("var_pop(x) * count(*)").alias("squares"),
        F.min("x").alias("least"),
        F.max("x").alias("most"),
    )


def _merge_moments(partials_df: DataFrame) -> list[Row]:
    """Merge partial aggregates into per-group moments. Shifting by ``centre`` avoids catastrophic cancellation."""
    moments_df = partials_df.groupBy("key").agg(
        F.sum("size").alias("size"),
        expr("max(centre) + sum(size * (x - centre)) / sum(size)").alias("mean"),
        expr(
            "sum(squares + size * pow(x - centre, 2)) - pow(sum(size * (x - centre)), 2) / sum(size)"
        ).alias("squares"),
        F.min("least").alias("least"),
        F.max("most").alias("most"),
        expr("min(least) FILTER (WHERE tail IS NULL)").alias("core_least"),
        expr("max(most) FILTER (WHERE tail IS NULL)").alias("core_most"),
    )
    groups = moments_df.take(MAX_GROUPS + 1)
    if len(groups) > MAX_GROUPS:
        raise ValueError(f"Clipping is meant for up to {MAX_GROUPS} groups.")
    return groups


def _clip_limits(group: Row, num_stddevs: float) -> tuple[float, float]:
    radius = num_stddevs * math.sqrt(max(group.squares, 0.0) / (group.size - 1))
    return group.mean - radius, group.mean + radius


def _tighten_bounds(previous: _Bounds, group: Row, num_stddevs: float) -> _Bounds:
    """Narrow the bounds, never readmitting dropped values. Values that differ only by rounding error are all kept."""
    if math.isclose(group.least, group.most, rel_tol=1e-12):
        return _Bounds(previous.low, previous.high, group.mean)
    low, high = _clip_limits(group, num_stddevs)
    return _Bounds(
        max(low, previous.low),
        min(high, previous.high),
        group.mean,
        (high - group.mean) * _CORE_SHARE,
    )


def _exceeds_bounds(
    bounds: _Bounds, min_value: float | None, max_value: float | None
) -> bool:
    return min_value is not None and (min_value < bounds.low or max_value > bounds.high)
