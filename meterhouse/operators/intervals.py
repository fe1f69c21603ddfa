"""Sweep-line counting of overlapping time intervals, without a self-join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

from meterhouse.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    epoch_micros,
    from_epoch_micros,
)


def daily_peak_overlap(intervals: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Return the maximum concurrent intervals (``peak``) per ``day`` and when it is first reached (``peak_ts``).

    Intervals use wall-clock time and are end-exclusive. Each emits a +1 and a -1 event, plus a +1 event at
    every midnight it spans, so that days are independent. Events are summed within each minute and then
    across a day's 1,440 minutes, so no window partition exceeds one minute's distinct timestamps.
    """
    spans = intervals.filter(col(start_col) < col(end_col)).select(
        epoch_micros(start_col).alias("opens"), epoch_micros(end_col).alias("closes")
    )
    day_starts = (
        f"sequence(opens - pmod(opens, {MICROS_PER_DAY}), closes - 1, {MICROS_PER_DAY})"
    )
    daily_spans = spans.selectExpr("*", f"explode({day_starts}) AS day")
    events = (
        daily_spans.selectExpr(
            "day", "stack(2, greatest(opens, day), 1, closes, -1) AS (instant, step)"
        )
        .filter(f"instant < day + {MICROS_PER_DAY}")
        .groupBy("instant")
        .agg(F.sum("step").alias("step"))
        .withColumn("minute", expr(f"instant - pmod(instant, {MICROS_PER_MINUTE})"))
    )

    # max(struct) picks the highest concurrency, breaking ties by earliest timestamp.
    minute_window = (
        Window.partitionBy("minute")
        .orderBy("instant")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    minute_peaks = (
        events.withColumn("level", F.sum("step").over(minute_window))
        .groupBy("minute")
        .agg(
            F.sum("step").alias("net"),
            expr("max(struct(level, -instant AS earliness))").alias("top"),
        )
        .withColumn("day", expr(f"minute - pmod(minute, {MICROS_PER_DAY})"))
    )
    prior_window = (
        Window.partitionBy("day")
        .orderBy("minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    peaks = (
        minute_peaks.withColumn(
            "level", zeroifnull(F.sum("net").over(prior_window)) + col("top.level")
        )
        .groupBy("day")
        .agg(expr("max(struct(level, top.earliness AS earliness))").alias("top"))
    )
    peak_ts = from_epoch_micros(-col("top.earliness"))
    return peaks.select(
        peak_ts.cast("date").alias("day"),
        col("top.level").alias("peak"),
        peak_ts.alias("peak_ts"),
    )
