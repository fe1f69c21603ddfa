"""Pre-ingestion format, integrity and schema checks for the published files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    lower,
    octet_length,
    sha2,
    substring,
    when,
)

from meterhouse.operators.joins import join_lookup
from meterhouse.schemas import PUBLISHED_NAMES, TRIP_COLUMNS
from meterhouse.session import pin
from meterhouse.sources.inputs import read_input
from meterhouse.sources.landing import (
    GZIP_SIGNATURE,
    PARQUET_SIGNATURE,
    with_source_file,
)
from meterhouse.sources.trip_files import describe_contents


def with_format(published_files: DataFrame) -> DataFrame:
    """Add each file's ``size_bytes``, its magic bytes as ``signature``, and the detected ``file_format``."""
    content = coalesce("content", lit(b""))
    signature = lower(F.hex(substring(content, 1, len(PARQUET_SIGNATURE))))
    file_format = (
        when(signature.startswith(GZIP_SIGNATURE.hex()), "gzip")
        .when(signature == PARQUET_SIGNATURE.hex(), "parquet")
        .otherwise("unknown")
    )
    size = octet_length(content).cast("bigint")
    return published_files.withColumns(
        {"size_bytes": size, "signature": signature, "file_format": file_format}
    )


def audit_files(published_files: DataFrame) -> DataFrame:
    """Report each file's format, whether it is fully readable, and the first file by name that it duplicates.

    File contents are read once and never shuffled; duplicates are detected by SHA-256 digest.
    """
    digest = when(col("size_bytes") > 0, sha2("content", 256))
    files = pin(
        describe_contents(
            with_format(published_files).withColumn("digest", digest)
        ).drop("columns")
    )
    originals = files.groupBy("digest").agg(
        F.min("file_name").alias("original"), count("*").alias("copies")
    )
    return join_lookup(
        files, pin(originals.filter("copies > 1")), ["digest"], "left"
    ).selectExpr(
        "file_name",
        "size_bytes",
        "signature",
        "file_format",
        "reason IS NULL AS readable",
        "row_count",
        "nullif(original, file_name) AS copy_of",
    )


def find_schema_drift(published_files: DataFrame) -> DataFrame:
    """Return one row for each ``missing``, ``unknown`` or ``retyped`` column in each readable file."""
    map_args = ", ".join(
        f"'{PUBLISHED_NAMES.get(name, name)}', '{dtype}'"
        for name, dtype in TRIP_COLUMNS.items()
    )
    readable_files = describe_contents(with_source_file(published_files)).filter(
        "reason IS NULL"
    )
    columns = readable_files.withColumn(
        "expected", expr(f"map({map_args})")
    ).selectExpr(
        "*", "explode(array_union(map_keys(expected), columns.name)) AS column_name"
    )
    expected_type = expr("try_element_at(expected, column_name)")
    actual_type = expr(
        "get(columns.type, CAST(array_position(columns.name, column_name) AS int) - 1)"
    )
    finding = (
        when(actual_type.isNull(), "missing")
        .when(expected_type.isNull(), "unknown")
        .when(actual_type != expected_type, "retyped")
    )
    findings = columns.select(
        "source_file",
        "column_name",
        finding.alias("finding"),
        actual_type.alias("found_type"),
    )
    return findings.filter("finding IS NOT NULL")


def audit_file_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each published file's format, whether it can be loaded, and whether it is a duplicate."""
    return audit_files(read_input(spark, data_dir, "published_files"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that a load would fill with nulls, drop or cast in each published file."""
    return find_schema_drift(read_input(spark, data_dir, "published_files"))
