"""Not-null and primary key constraints, which Parquet tables do not enforce."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, raise_error, when

from meterhouse.session import materialize_in_small_tasks


class ConstraintError(ValueError):
    """Raised when stored or incoming rows violate a constraint."""


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a lazy check that fails the job when a row with a null in any of ``columns`` is written."""
    has_null = expr(" OR ".join(f"`{name}` IS NULL" for name in columns))
    null_error = raise_error(f"None of {', '.join(columns)} may be null.")
    return df.withColumn(
        columns[0], when(has_null, null_error).otherwise(col(columns[0]))
    )


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return the null or duplicate values of ``key`` with their ``row_count``."""
    counts = df.groupBy(key).agg(F.count("*").alias("row_count"))
    return counts.filter(col(key).isNull() | (col("row_count") > 1))


def require_primary_key(df: DataFrame, key: str) -> None:
    """Raise ``ConstraintError`` unless ``key`` is unique and never null."""
    violations = materialize_in_small_tasks(
        find_key_violations(df, key).limit(5), df.count()
    ).collect()
    if violations:
        details = ", ".join(f"{value} ({count} rows)" for value, count in violations)
        raise ConstraintError(f"{key} must be unique and not null; found {details}")
