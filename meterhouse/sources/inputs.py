"""Readers for the input tables in a data directory. Each is a Parquet file or directory named ``<name>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterhouse.schemas import RAW_COLUMNS, TRIP_COLUMNS, Columns, ddl
from meterhouse.trips.cleaning import measured_trips
from meterhouse.trips.validity import DEFAULT_LIMITS, Limits

INPUT_TABLES: dict[str, Columns] = {
    "raw_trips": RAW_COLUMNS,
    "reissued_trips": {
        **TRIP_COLUMNS,
        "source_file": "string",
        "revision": "int",
        "delivered_at": "timestamp",
    },
    "published_files": {
        "file_name": "string",
        "http_status": "int",
        "content": "binary",
    },
    "landed_files": {
        "file_name": "string",
        "size_bytes": "bigint",
        "modified_at": "timestamp",
    },
    "zones": {"location_id": "bigint", "zone_name": "string", "district": "string"},
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(ddl(INPUT_TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_raw(
    spark: SparkSession, data_dir: str, source_files: Sequence[str] | None = None
) -> DataFrame:
    """Read raw records, including invalid ones, optionally filtered to the given source files."""
    raw_df = read_input(spark, data_dir, "raw_trips")
    return (
        raw_df
        if source_files is None
        else raw_df.filter(raw_df.source_file.isin(list(source_files)))
    )


def read_trips(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Read and clean raw records into trusted trips, including the fixed-point (hundredths) columns."""
    return measured_trips(read_raw(spark, data_dir), limits)


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up new Parquet files as they are added."""
    reader = spark.readStream.schema(ddl(INPUT_TABLES[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a plain path to a single file, but accepts a glob that matches only that file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
