"""Helpers for parsing trip file names."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    crc32,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
)

# Files are named yellow_tripdata_YYYY-MM.parquet, or yellow_tripdata_YYYY-MM_NNNNNN.parquet for a month's
# part files, and are published with a .gz suffix.
FILE_PREFIX = "yellow_tripdata_"
ALL_MONTHS = tuple(range(1, 13))

OTHER_GROUPS = 256


def month_prefixes(year: int, months: Iterable[int]) -> list[str]:
    """Return the file name prefixes for the given months. Raises ValueError for a month outside 1 to 12."""
    months = list(months)
    invalid_months = [month for month in months if month not in ALL_MONTHS]
    if invalid_months:
        raise ValueError(f"Months must lie between 1 and 12, not {invalid_months}.")
    return [f"{FILE_PREFIX}{year:04d}-{month:02d}" for month in sorted(set(months))]


def in_months(file_name: Column, year: int, months: Iterable[int]) -> Column:
    """Check whether a file name matches one of the given months."""
    condition = lit(False)
    for prefix in month_prefixes(year, months):
        condition |= file_name.startswith(prefix)
    return condition


def landing_file_name(published_name: Column | str) -> Column:
    """Strip the ``.gz`` suffix from a published file name to get the name used for landing and loading."""
    return regexp_replace(published_name, r"\.gz\z", "")


def file_month(file_name: Column | str) -> Column:
    """Return the first day of the month in a file name, or null if it contains no valid month."""
    month = regexp_extract(file_name, rf"^{FILE_PREFIX}((?!0000)\d{{4}}-\d{{2}})", 1)
    return concat(month, lit("-01")).try_cast("date")


def file_group(file_name: Column | str) -> Column:
    """Return the partition value for a file's rows, which is always safe as a directory name.

    A full-month file gets its own partition. Part files are grouped by month and by blocks of 1,000 part
    numbers, so millions of small files create neither millions of directories nor a single partition that
    is rewritten for every new part. All other names are hashed into buckets.
    """
    partition_pattern = (
        rf"^{FILE_PREFIX}(\d{{4}}-\d{{2}}(?:(?=\.)|_\d{{1,12}}(?=\d{{3}}\.)))"
    )
    return coalesce(
        nullif(regexp_extract(file_name, partition_pattern, 1), lit("")),
        concat(lit("other_"), pmod(crc32(file_name), lit(OTHER_GROUPS))),
    )
