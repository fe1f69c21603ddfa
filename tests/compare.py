"""Helpers for comparing results."""

import io
import math
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from meterhouse.crosscheck import get_job_sql, with_trip_ctes
from meterhouse.sources.inputs import INPUT_TABLES


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples. Using Arrow avoids time zone conversion of wall-clock timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a query in DuckDB with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def select(data_dir: str, sql: str) -> list[tuple]:
    """Run a query that may reference the ``raw`` and ``trips`` CTEs, and return its rows."""
    return collect_tuples(run_sql(data_dir, with_trip_ctes(sql)))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert multiset equality, comparing floats to 12 significant digits and all other values exactly."""

    def normalize(value):
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else float(f"{value:.12g}")
        return value

    actual_counts, expected_counts = (
        Counter(tuple(map(normalize, row)) for row in rows)
        for rows in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert (
        not extra and not missing
    ), f"surplus: {extra[:3]!s:.1500}\nmissing: {missing[:3]!s:.1500}"


def assert_matches_sql(result_df: DataFrame, job, data_dir: str) -> None:
    """Assert that the result matches the job's reference SQL, comparing only the columns the query returns."""
    expected = run_sql(data_dir, get_job_sql(job))
    assert [
        name for name in result_df.columns if name in expected.column_names
    ] == expected.column_names
    assert_same_rows(
        collect_tuples(result_df.select(*expected.column_names)),
        collect_tuples(expected),
    )
