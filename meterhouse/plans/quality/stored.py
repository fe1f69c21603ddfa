"""Constraint checks on stored tables. Parquet enforces no constraints, so any writer may have violated them."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from meterhouse.session import materialize_in_small_tasks
from meterhouse.trips.cleaning import REQUIRED_COLUMNS
from meterhouse.warehouse.layout import Location, Warehouse
from meterhouse.warehouse.refined import DAILY_SERIES

REQUIRED_RAW_COLUMNS = ("source_file", "ingested_at")


def count_violations(
    df: DataFrame, required_cols: Sequence[str], key: str | None = None
) -> DataFrame:
    """Count nulls in ``required_cols`` and ``key``, and duplicate keys beyond the first occurrence, in one scan.

    Returns ``column_name``, ``check_name`` (not_null or unique), the table's ``row_count`` and ``violations``.
    """
    checks = {
        (name, "not_null"): count_if(isnull(name))
        for name in filter(None, [key, *required_cols])
    }
    if key:
        checks[key, "unique"] = count(key) - count_distinct(key)
    results = (
        struct(
            lit(column).alias("column_name"),
            lit(check).alias("check_name"),
            count("*").alias("row_count"),
            violations.alias("violations"),
        )
        for (column, check), violations in checks.items()
    )
    counts = df.agg(array(*results).alias("results")).select(inline("results"))
    return materialize_in_small_tasks(counts, df.count()) if key else counts


def audit_warehouse(spark: SparkSession, location: Location) -> DataFrame:
    """Count nulls in required columns and duplicate trip ids and report dates in an existing warehouse.

    The audit is read-only and reports every check. A table that was never written is treated as empty.
    """
    warehouse = Warehouse.existing(spark, location)
    layers = {
        "raw": count_violations(warehouse.raw.read(), REQUIRED_RAW_COLUMNS),
        "trusted": count_violations(
            warehouse.trusted.read(), REQUIRED_COLUMNS, "trip_id"
        ),
        "refined": count_violations(
            warehouse.report(DAILY_SERIES).table.read(), [], DAILY_SERIES.key
        ),
    }
    return reduce(
        DataFrame.union,
        (
            checks.select(lit(name).alias("layer"), "*")
            for name, checks in layers.items()
        ),
    )
