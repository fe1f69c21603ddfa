"""Small-file compaction for an existing warehouse between runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from meterhouse.session import local_frame, pin, materialize_in_small_tasks
from meterhouse.sources.tables import FILE_BYTES
from meterhouse.warehouse.layer import BATCH_COLUMN, Layer
from meterhouse.warehouse.layout import Location, Warehouse


def compact_layers(
    spark: SparkSession, location: Location, *, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Compact the small data files written by streams and incremental loads. Run only while no stream is active.

    The target file size is ``file_bytes``, and already compact partitions are skipped. Row IDs and batch IDs
    are preserved, so a stopped stream resumes normally. Returns one row per rewritten partition.
    """
    warehouse = Warehouse.existing(spark, location)
    rewritten = []
    for layer in (warehouse.raw, warehouse.trusted, warehouse.quarantine):
        compacted_partitions = layer.table.with_columns(BATCH_COLUMN).compact(
            file_bytes
        )
        layer.entry.sync()
        rewritten += [
            (layer.entry.name, *partition)
            for partition in sorted(compacted_partitions.items())
        ]
    return local_frame(
        spark,
        {"table_name": "string", "file_group": "string", "files_before": "bigint"},
        rewritten,
    )


def compact_trusted_table(
    spark: SparkSession, location: Location, *, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Compact only the trusted table, then read it back to report trip and data file statistics per source file."""
    layer = Warehouse.existing(spark, location).trusted
    file_stats_before = pin(
        _data_files(layer).selectExpr("source_file", "files AS files_before")
    )
    layer.table.with_columns(BATCH_COLUMN).compact(file_bytes)
    layer.entry.sync()

    trip_stats = (
        layer.read()
        .groupBy("source_file")
        .agg(
            count("*").alias("trips"),
            count_distinct("trip_id").alias("distinct_trip_ids"),
            F.sum("total_amount").alias("revenue"),
        )
    )
    trip_stats = materialize_in_small_tasks(trip_stats, layer.read().count())
    file_stats_after = _data_files(layer).toDF(
        "source_file", "files_after", "bytes_after"
    )
    return trip_stats.join(file_stats_before, "source_file").join(
        file_stats_after, "source_file"
    )


def _data_files(layer: Layer) -> DataFrame:
    """Return the count (``files``) and total size (``bytes``) of the data files containing each source file's rows."""
    data_files = (
        layer.table.read_with_files()
        .select("source_file", "file_path", "file_size")
        .distinct()
    )
    return data_files.groupBy("source_file").agg(
        count("*").alias("files"), F.sum("file_size").alias("bytes")
    )
