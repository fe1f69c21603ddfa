"""Reproducible sampling of rows that have no primary key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    log1p,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from meterhouse.operators.distribution import WEIGHT, value_counts
from meterhouse.operators.joins import join_lookup
from meterhouse.operators.ordering import top_k_per_group
from meterhouse.session import pin


def file_row_position(df: DataFrame) -> Column:
    """Identify each row by its source Parquet file and row index, which distinguishes even duplicate rows."""
    metadata = df.metadataColumn("_metadata")
    return struct(metadata["file_name"], metadata["file_size"], metadata["row_index"])


def sample_per_group(
    df: DataFrame, group_cols: Sequence[str], size: int, id_col: str, seed: int
) -> DataFrame:
    """Sample ``size`` rows from each group, uniformly and without replacement.

    Adds ``draw_no`` and the exact group size ``group_rows``, and drops ``id_col``, which must be unique.
    The rows with the lowest seeded hashes of ``id_col`` are selected, so the sample is independent of
    partitioning and stable across task retries. A first pass builds a log-scale histogram of the hashes
    to find each group's cutoff; the second shuffles only the few rows within that cutoff.
    """
    row_hash = shiftrightunsigned(xxhash64(lit(seed), id_col), 1)
    hashed = df.withColumns({"_ticket": row_hash, "_magnitude": floor(log1p(row_hash))})

    window = Window.partitionBy(*group_cols).orderBy("_magnitude")
    counts = value_counts(hashed, *group_cols, "_magnitude").withColumn(
        "lower", F.sum(WEIGHT).over(window) - col(WEIGHT)
    )
    cutoffs = counts.groupBy(*group_cols).agg(
        F.sum(WEIGHT).alias("group_rows"),
        F.max(when(col("lower") < size, col("_magnitude"))).alias("_cut"),
    )
    candidates = join_lookup(hashed, pin(cutoffs), group_cols, nulls_match=True).filter(
        "_magnitude <= _cut"
    )
    other_cols = [name for name in df.columns if name not in (*group_cols, id_col)]
    return top_k_per_group(candidates, group_cols, ["_ticket"], size, "draw_no").select(
        *group_cols, "draw_no", "group_rows", *other_cols
    )
