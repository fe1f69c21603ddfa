"""Map-side operations on a task's Arrow batches, applied before any shuffle."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from meterhouse.operators.joins import unique_column_name

# Pickle this module's functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_BYTES = 64 * 1024**2


def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine the input into batches of about ``BATCH_BYTES``, preserving row order."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming ``dropDuplicates`` does no map-side aggregation, so without this every duplicate of a
    record would be shuffled to the same task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def repartition_and_sort(
    df: DataFrame, num_partitions: int, partition_id: Column, sort_cols: Sequence[str]
) -> DataFrame:
    """Repartition by ``partition_id`` and sort each partition by the low-cardinality ``sort_cols``.

    Rows with the same partition id and sort key are shuffled and sorted as one compressed block, so a task needs about
    as much memory as its partition takes on disk. Sorting individual rows takes over ten times that.
    """
    partition_col, block_col = (
        unique_column_name(name, df) for name in ("_part", "_block")
    )
    key_cols = [partition_col, *sort_cols]
    data_cols = df.columns

    def serialize_batch(batch: pa.RecordBatch) -> bytes:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            indexed = (
                pa.table(batch)
                .select(key_cols)
                .append_column(block_col, pa.array(np.arange(len(batch))))
            )
            groups = indexed.group_by(key_cols, use_threads=False).aggregate(
                [(block_col, "list")]
            )
            blocks = [
                serialize_batch(batch.select(data_cols).take(row_ids.values))
                for row_ids in groups[f"{block_col}_list"]
            ]
            yield from groups.select(key_cols).append_column(
                block_col, pa.array(blocks, pa.binary())
            ).to_batches()

    def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch[block_col]:
                yield from pa.ipc.open_stream(
                    block.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
                )

    keyed_df = df.withColumn(partition_col, partition_id)
    blocks_df = keyed_df.mapInArrow(
        pack_blocks,
        keyed_df.select(*key_cols, lit(None).cast("binary").alias(block_col)).schema,
    )
    return (
        blocks_df.repartitionById(num_partitions, partition_col)
        .sortWithinPartitions(*key_cols)
        .mapInArrow(unpack_blocks, df.schema)
    )
