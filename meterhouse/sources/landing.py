"""Copy published files into a landing directory as plain Parquet, on the executors.

A listing of published files has a ``file_name`` and either the publisher's response (``http_status`` and
``content``) or a ``url`` to fetch it from. The format is detected from magic bytes; the file extension is ignored.
"""

import gzip
import http.client
import io
import sys
import urllib.error
import urllib.request
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meterhouse.functions.file_names import landing_file_name, month_prefixes
from meterhouse.operators.joins import join_lookup, anti_join_known
from meterhouse.schemas import Columns, ddl
from meterhouse.session import local_frame, pin
from meterhouse.sources.folders import TaskFolder
from meterhouse.sources.tables import path_exists

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Magic bytes of the two formats that the publisher uses.
GZIP_SIGNATURE = b"\x1f\x8b"
PARQUET_SIGNATURE = b"PAR1"

GZIP_ERRORS = (gzip.BadGzipFile, EOFError, zlib.error)
FETCH_TIMEOUT_SECONDS = 300

LANDING_COLUMNS: Columns = {
    "file_name": "string",
    "source_file": "string",
    "outcome": "string",
    "landed_bytes": "bigint",
    "landed_sha256": "string",
    "reason": "string",
}

_RESPONSE_COLUMNS: Columns = {**LANDING_COLUMNS, "http_status": "bigint"}
_CHUNK_BYTES = 4 * 1024**2


class _ConnectionLost(Exception):
    """Raised when the publisher is unreachable or stops responding."""


def monthly_files(spark: SparkSession, year: int, months: Iterable[int]) -> DataFrame:
    """Return the published ``file_name`` of the full-month file for each month."""
    file_names = [(f"{prefix}.parquet.gz",) for prefix in month_prefixes(year, months)]
    return local_frame(spark, {"file_name": "string"}, file_names)


def with_source_file(published_df: DataFrame) -> DataFrame:
    """Add ``source_file``, the name of each published file in the landing directory."""
    return published_df.withColumn("source_file", landing_file_name("file_name"))


def filter_not_landed(
    published_df: DataFrame, landed_df: DataFrame, target_location: str | None = None
) -> DataFrame:
    """Return the published files whose ``source_file`` matches no ``file_name`` in ``landed_df``.

    Listed files that exist in ``target_location`` are kept, because the run that landed them there may have been
    interrupted before loading them.
    """
    landed_names_df = landed_df.select(col("file_name").alias("source_file"))
    if target_location and path_exists(published_df.sparkSession, target_location):
        landed_names_df = pin(
            landed_names_df.subtract(
                _find_existing_files(landed_names_df, target_location)
            )
        )
    return anti_join_known(
        with_source_file(published_df), landed_names_df, ["source_file"]
    )


def filter_not_in_folder(published_df: DataFrame, location: str) -> DataFrame:
    """Return the published files that are missing from the landing directory."""
    published_df = with_source_file(published_df)
    if not path_exists(published_df.sparkSession, location):
        return published_df
    return anti_join_known(
        published_df, pin(_find_existing_files(published_df, location)), ["source_file"]
    )


def filter_by_source_files(published_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the published files whose ``source_file`` is in ``files_df``, which must be stored or materialized."""
    return join_lookup(
        with_source_file(published_df),
        files_df.select("source_file"),
        ["source_file"],
        "semi",
        salts=1,
    )


def land(
    published_df: DataFrame, location: str, landed_df: DataFrame | None = None
) -> DataFrame:
    """Eagerly land the published files and return one materialized row of ``LANDING_COLUMNS`` per file.

    Files already in the directory or listed in ``landed_df`` are skipped without being fetched or shuffled.
    They are identified before anything is written, so a retried task reports the same outcomes.
    """
    published_df = with_source_file(published_df)
    existing_dfs = (
        []
        if landed_df is None
        else [landed_df.select(col("file_name").alias("source_file"))]
    )
    if path_exists(published_df.sparkSession, location):
        existing_dfs.append(_find_existing_files(published_df, location))
    if not existing_dfs:
        return land_with_overwrite(published_df, location).select(*LANDING_COLUMNS)

    names_df = published_df.select("file_name", "source_file")
    skipped_df = pin(
        names_df.join(reduce(DataFrame.union, existing_dfs), "source_file", "semi")
    )
    outcomes_df = land_with_overwrite(
        anti_join_known(
            published_df, skipped_df.select("source_file"), ["source_file"]
        ),
        location,
    )
    skipped_df = skipped_df.withColumn("outcome", lit("skipped"))
    return outcomes_df.unionByName(skipped_df, allowMissingColumns=True).select(
        *LANDING_COLUMNS
    )


def land_with_overwrite(
    published_df: DataFrame, location: str, timeout: float = FETCH_TIMEOUT_SECONDS
) -> DataFrame:
    """Eagerly land every published file, overwriting existing copies whose content differs.

    Returns materialized ``LANDING_COLUMNS`` plus ``http_status``. A bad response or connection error is reported as
    an outcome with a ``reason`` and leaves any existing copy in place; a storage error fails the task.
    """

    def land_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = TaskFolder(location)
        folder.create()
        schema = pa.schema(
            (name, pa.int64() if dtype == "bigint" else pa.string())
            for name, dtype in _RESPONSE_COLUMNS.items()
        )
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [row | _land_file(row, folder, timeout) for row in batch.to_pylist()],
                schema,
            )

    return pin(
        with_source_file(published_df).mapInArrow(land_batches, ddl(_RESPONSE_COLUMNS))
    )


def _find_existing_files(files_df: DataFrame, location: str) -> DataFrame:
    def filter_existing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = TaskFolder(location)
        for batch in batches:
            yield batch.filter(
                pa.array(folder.holds(batch.column(0).to_pylist()), pa.bool_())
            )

    return files_df.select("source_file").mapInArrow(
        filter_existing, "source_file string"
    )


def _land_file(row: dict, folder: TaskFolder, timeout: float) -> dict:
    status = row.get("http_status")
    try:
        status, response = (
            _fetch(row["url"], timeout)
            if "url" in row
            else (status, io.BytesIO(row["content"]))
        )
        if status >= 400:
            return {
                "http_status": status,
                "outcome": "http_error",
                "reason": f"HTTP status {status}",
            }
        return {"http_status": status} | _store_response(
            response, row["source_file"], folder
        )
    except _ConnectionLost as error:
        return {
            "http_status": status,
            "outcome": "connection_error",
            "reason": f"connection lost: {error}",
        }


def _store_response(response: BinaryIO, file_name: str, folder: TaskFolder) -> dict:
    with io.BufferedReader(response) as stream:
        with _wrap_connection_errors():
            signature = stream.peek(len(PARQUET_SIGNATURE))[: len(PARQUET_SIGNATURE)]
        if signature.startswith(GZIP_SIGNATURE):
            outcome, payload = "unwrapped", gzip.GzipFile(fileobj=stream, mode="rb")
        elif signature == PARQUET_SIGNATURE:
            outcome, payload = "copied", stream
        else:
            signature_hex = signature.hex() or "none"
            return {
                "outcome": "unknown_format",
                "reason": f"unknown format, leading bytes: {signature_hex}",
            }
        try:
            size, digest = folder.write(file_name, _chunks(payload, response))
        except GZIP_ERRORS as error:
            return {"outcome": "broken_archive", "reason": f"broken archive: {error}"}
    return {"outcome": outcome, "landed_bytes": size, "landed_sha256": digest}


def _fetch(url: str, timeout: float) -> tuple[int, BinaryIO]:
    """Open a URL and return its HTTP status and body stream. A missing ``file:`` URL is treated as a 404."""
    with _wrap_connection_errors():
        try:
            return http.HTTPStatus.OK.value, urllib.request.urlopen(
                url, timeout=timeout
            )
        except urllib.error.HTTPError as error:
            return error.code, io.BytesIO()
        except urllib.error.URLError as error:
            if isinstance(error.reason, FileNotFoundError):
                return http.HTTPStatus.NOT_FOUND.value, io.BytesIO()
            raise


def _chunks(payload: BinaryIO, response: BinaryIO) -> Iterator[bytes]:
    with _wrap_connection_errors():
        yield from iter(lambda: payload.read(_CHUNK_BYTES), b"")
        # Reading in chunks does not raise if the connection closes early, so check for truncation explicitly.
        if remaining_bytes := getattr(response, "length", None):
            raise http.client.IncompleteRead(b"", remaining_bytes)


@contextmanager
def _wrap_connection_errors() -> Iterator[None]:
    """Re-raise connection errors as ``_ConnectionLost`` to distinguish them from corrupt data and storage errors."""
    try:
        yield
    except GZIP_ERRORS:
        raise
    except (OSError, http.client.HTTPException) as error:
        raise _ConnectionLost(repr(error)) from error
