"""Reference SQL queries for cross-checking job results on a second engine.

Each query lives at ``sql/<job>.sql`` in the job's package. It is written for DuckDB, reads the input
tables as views, assumes default parameters and shares no code with the Spark implementation. Columns with
unspecified values, such as ids and computation times, are omitted.
"""

from collections.abc import Callable
from importlib.resources import files


def get_job_sql(job: Callable) -> str | None:
    """Return the full reference query for a job, or None if its result cannot be expressed in SQL."""
    sql_file = files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
    return with_trip_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def with_trip_ctes(query: str) -> str:
    """Prepend ``raw``, ``trips`` and the other shared CTEs to a query."""
    cte_file = files("meterhouse.trips") / "sql" / "trusted_trips.sql"
    return f"{cte_file.read_text('utf-8')}SELECT * FROM (\n{query}\n)"
