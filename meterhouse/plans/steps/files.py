"""Ingestion steps that turn published files into raw records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, map_from_arrays, zeroifnull

from meterhouse.plans.quality.files import find_schema_drift, with_format
from meterhouse.schemas import PICKUP, PUBLISHED_NAMES, TRIP_COLUMNS
from meterhouse.sources.inputs import read_input
from meterhouse.sources.landing import land
from meterhouse.sources.trip_files import describe_contents, read_landed, verify_landed
from meterhouse.warehouse.layout import Location, Warehouse


def detect_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each published file's format from its magic bytes, without decoding it."""
    published = with_format(read_input(spark, data_dir, "published_files"))
    return published.select("file_name", "size_bytes", "signature", "file_format")


def unwrap_gzip(
    spark: SparkSession, data_dir: str, *, location: Location = None
) -> DataFrame:
    """Land only the files detected as gzip, and report which ones decompress successfully."""
    published = read_input(spark, data_dir, "published_files")
    gzip_files = (
        with_format(published).filter("file_format = 'gzip'").select(*published.columns)
    )
    return land(gzip_files, Warehouse.at(spark, location).landing)


def scan_parquet(
    spark: SparkSession, data_dir: str, *, location: Location = None
) -> DataFrame:
    """Land and fully scan each file, returning its row and row group counts or its read error."""
    landing_dir = Warehouse.at(spark, location).landing
    return verify_landed(
        land(read_input(spark, data_dir, "published_files"), landing_dir), landing_dir
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each column name in the readable files to its raw-layer name, or null if the load drops it."""
    files = describe_contents(read_input(spark, data_dir, "published_files"))
    rename_map = map_from_arrays(
        lit([PUBLISHED_NAMES.get(name, name) for name in TRIP_COLUMNS]),
        lit(list(TRIP_COLUMNS)),
    )
    source_columns = files.select(
        explode("columns.name").alias("published_name"), "row_count"
    )
    return source_columns.groupBy(
        "published_name", rename_map[col("published_name")].alias("raw_name")
    ).agg(count("*").alias("files"), F.sum("row_count").alias("row_count"))


def fill_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each expected column, count the files where it is missing and must be filled with nulls."""
    missing = find_schema_drift(read_input(spark, data_dir, "published_files")).filter(
        "finding = 'missing'"
    )
    return missing.groupBy("column_name").agg(count("*").alias("files"))


def project_to_schema(
    spark: SparkSession, data_dir: str, *, location: Location = None
) -> DataFrame:
    """Project the rows of all readable files to the raw schema, without storing them."""
    warehouse = Warehouse.at(spark, location)
    files = scan_parquet(spark, data_dir, location=warehouse)
    return read_landed(
        files, warehouse.landing, files.agg(zeroifnull(F.sum("input_rows"))).first()[0]
    )


def tag_source_file(
    spark: SparkSession, data_dir: str, *, location: Location = None
) -> DataFrame:
    """Return the row count and pickup time range for each source file."""
    return (
        project_to_schema(spark, data_dir, location=location)
        .groupBy("source_file")
        .agg(
            count("*").alias("row_count"),
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
        )
    )
