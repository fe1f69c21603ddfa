"""Operations that need a total order, without a window over the whole table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    zeroifnull,
)

from meterhouse.operators.joins import join_lookup
from meterhouse.session import pin, materialize_as_table

PARTITION_ID = "_slice"
PARTITION_ROW = "_slice_row"


def salted_sort(
    df: DataFrame, order_by: Sequence[Column | str], *, shuffled: bool = False
) -> DataFrame:
    """Sort ``df``, salting ties by input position so that a hot sort key spreads across partitions.

    The salt must be stable across task retries. Set ``shuffled`` if the rows may have been shuffled since they were
    read: their order within a partition is then nondeterministic, so only the partition ID is used.
    """
    # Set the count explicitly: duplicates compress so well that Spark would coalesce their partitions by byte size.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = spark_partition_id() if shuffled else monotonically_increasing_id()
    partitioned = df.withColumn("_tie", salt).repartitionByRange(
        num_partitions, *order_by, "_tie"
    )
    return partitioned.drop("_tie").sortWithinPartitions(*order_by)


def sort_with_partition_index(
    df: DataFrame, order_by: Sequence[Column | str], *, shuffled: bool = False
) -> DataFrame:
    """Apply ``salted_sort`` and add ``PARTITION_ID`` and ``PARTITION_ROW``, the row's index in its partition."""
    return _with_partition_index(salted_sort(df, order_by, shuffled=shuffled))


def _with_partition_index(sorted_df: DataFrame) -> DataFrame:
    """Add the index columns and materialize, since range boundaries are sampled and vary between evaluations."""
    # The ID is (partition ID << 33) + row index, so subtracting works for any number of rows.
    row_index = monotonically_increasing_id() - shiftleft(
        spark_partition_id().cast("bigint"), 33
    )
    return materialize_as_table(
        sorted_df.withColumns(
            {PARTITION_ID: spark_partition_id(), PARTITION_ROW: row_index}
        )
    )


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    *,
    shuffled: bool = False
) -> DataFrame:
    """Prepend a consecutive 1-based row number ordered by ``order_by``, using a single ``salted_sort``."""
    indexed = sort_with_partition_index(df, order_by, shuffled=shuffled)
    partition_offsets = pin(
        _aggregate_prior_partitions(indexed.withColumn(name, lit(1)), [name], F.sum)
    )
    row_number = zeroifnull(name) + col(PARTITION_ROW) + 1
    return join_lookup(indexed, partition_offsets, [PARTITION_ID]).select(
        row_number.alias(name), *df.columns
    )


def with_running_aggregate(
    df: DataFrame,
    order_by: Sequence[Column | str],
    columns: Sequence[str],
    agg_fn: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Replace ``columns`` with their running aggregates ordered by ``order_by``, including the current row.

    ``agg_fn`` must be able to merge its own partial results, as a sum or a sketch union can. Pre-aggregate rows
    that tie in ``order_by``. Each partition starts from a seed row that aggregates all preceding partitions.
    """
    indexed = _with_partition_index(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    )
    seeds = _aggregate_prior_partitions(indexed, columns, agg_fn).withColumn(
        PARTITION_ROW, lit(-1)
    )
    running_window = (
        Window.partitionBy(PARTITION_ID)
        .orderBy(PARTITION_ROW)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    seeded = indexed.unionByName(seeds, allowMissingColumns=True)
    running = seeded.withColumns(
        {name: agg_fn(name).over(running_window) for name in columns}
    )
    return running.filter(col(PARTITION_ROW) >= 0).select(*df.columns)


def _aggregate_prior_partitions(
    df: DataFrame, columns: Sequence[str], agg_fn: Callable[[str], Column]
) -> DataFrame:
    """Aggregate ``columns`` over all preceding partitions. The global window has only one row per partition."""
    prior_window = Window.orderBy(PARTITION_ID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_partition = df.groupBy(PARTITION_ID).agg(
        *(agg_fn(name).alias(name) for name in columns)
    )
    return per_partition.withColumns(
        {name: agg_fn(name).over(prior_window) for name in columns}
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    name: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` Spark applies the limit before the
    shuffle as well, so each input partition sends at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(col(name) <= k)
