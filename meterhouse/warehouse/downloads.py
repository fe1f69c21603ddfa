"""Download files from an unreliable publisher, with retries and a journal of every request."""

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, replace, url_encode, zeroifnull

from meterhouse.schemas import Columns
from meterhouse.session import pin
from meterhouse.sources.landing import (
    FETCH_TIMEOUT_SECONDS,
    land_with_overwrite,
    filter_not_in_folder,
)
from meterhouse.sources.tables import Table
from meterhouse.warehouse.layer import LOGGED_FILES, RETRIES, LoadError
from meterhouse.warehouse.layout import Warehouse

REQUEST_COLUMNS: Columns = {
    "file_name": "string",
    "run_no": "int",
    "attempt_no": "int",
    "http_status": "int",
    "outcome": "string",
    "landed_bytes": "bigint",
    "landed_sha256": "string",
}

# Maps file names to a download listing that holds either a URL per file or the publisher's responses.
Publisher = Callable[[DataFrame], DataFrame]


class DownloadError(LoadError):
    """Raised when files are still missing after the last attempt. All other files were downloaded."""


@dataclass(frozen=True)
class Patience:
    """The delay between attempts and the timeout for an unresponsive connection."""

    pause_seconds: float = 120
    timeout_seconds: float = FETCH_TIMEOUT_SECONDS


def url_publisher(base_url: str) -> Publisher:
    """Return a publisher that maps each file name to a URL under ``base_url``."""
    encoded_name = replace(url_encode("file_name"), lit("+"), lit("%20"))
    return lambda files: files.withColumn(
        "url", concat(lit(f"{base_url.rstrip('/')}/"), encoded_name)
    )


def request_journal(warehouse: Warehouse) -> Table:
    """Return the audit table of all download requests, with the ``reason`` for each failure."""
    return warehouse.table("audit/requests", {**REQUEST_COLUMNS, "reason": "string"})


def download(
    warehouse: Warehouse,
    files: DataFrame,
    publisher: Publisher,
    policy: Patience = Patience(),
) -> None:
    """Download each ``file_name`` not yet in the landing folder, then raise ``DownloadError`` if any failed.

    HTTP errors, corrupt content, connection errors and timeouts are all retried twice. Each attempt covers all
    pending files, so the retry delay applies once per round and does not block an executor.
    """
    journal = request_journal(warehouse)
    run_no = journal.read().agg(zeroifnull(F.max("run_no"))).first()[0] + 1
    missing = pin(
        filter_not_in_folder(files.select("file_name"), warehouse.landing).select(
            "file_name"
        )
    )
    for attempt_no in range(1, RETRIES + 2):
        if missing.isEmpty():
            return
        if attempt_no > 1:
            time.sleep(policy.pause_seconds)
        outcomes = land_with_overwrite(
            publisher(missing.select("file_name")),
            warehouse.landing,
            policy.timeout_seconds,
        )
        journal.append(
            outcomes.withColumns({"run_no": lit(run_no), "attempt_no": lit(attempt_no)})
        )
        missing = outcomes.filter("reason IS NOT NULL")

    if failures := missing.orderBy("file_name").take(LOGGED_FILES):
        details = "; ".join(f"{file.file_name}: {file.reason}" for file in failures)
        raise DownloadError(
            f"{missing.count()} files are missing, all listed in {journal.path}: {details}"
        )
