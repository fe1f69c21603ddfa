"""Write pages as WARC archives with revisit records for duplicate payloads, and read archives back.

Tasks stream the files directly, so the directory must be accessible to PyArrow.
"""

import base64
import gzip
import hashlib
import itertools
import urllib.parse
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    length,
    lit,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from meterhouse.llm.salvage import MAX_RECORD_BYTES, Entry, recover_records
from meterhouse.llm.texts import SLICE_BYTES, slice_by_bytes
from meterhouse.operators.joins import join_lookup, unique_column_name
from meterhouse.session import materialize_as_table
from meterhouse.sources.folders import TaskFolder
from meterhouse.sources.tables import qualified_path

ENTRY_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "member_offset": pa.int64(),
        "damage": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_id": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)

# The profile that WARC 1.1 defines for a revisit with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Characters that need no percent-encoding in a URI, besides letters, digits and "-._~".
_URI_CHARACTERS = "!#$%&'()*+,/:;=?@[]"


def write_archives(
    pages: DataFrame,
    location: str,
    *,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1024**3,
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Eagerly write one gzip member per page (``page_id``, ``url``, ``html``) and list the archives created.

    Among pages that share a payload of at least ``min_revisit_bytes``, the one with the largest id is a response
    and the others are revisits of it, without the payload. Null html becomes an empty payload, a null URL becomes
    ``about:blank``, and identical rows produce identical records. Pages are shuffled only if there are too many
    duplicate payload digests to broadcast.

    The result has ``path`` and ``length``. Files are written atomically, and a retried task overwrites its own output.
    """
    location = qualified_path(pages.sparkSession, location)
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    run_id = uuid.uuid4().hex[:12]

    payload = coalesce("html", lit("")).cast("binary")
    # Small payloads use the page id as their join key, so that the many empty ones don't create a hot key.
    content_hash = when(length(payload) >= min_revisit_bytes, unhex(sha2(payload, 256)))
    fallback_key = col("page_id").cast("string").cast("binary")
    hashed_df = pages.select(
        "page_id", "url", payload.alias("payload"), content_hash.alias("content")
    )
    grouped = hashed_df.where("content IS NOT NULL").groupBy("content")
    duplicates_df = (
        grouped.agg(F.max("page_id").alias("original"), count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    keyed_df = hashed_df.withColumn("content", coalesce("content", fallback_key))
    records_df = join_lookup(
        keyed_df, materialize_as_table(duplicates_df), ["content"], "left"
    ).drop("content")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = TaskFolder(location)
        folder.create()
        chunks = (chunk for batch in batches for chunk in slice_by_bytes(batch))
        members = (
            _build_gzip_member(date=date, **page)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for file_idx, first_member in enumerate(members):
            name = (
                f"{run_id}-{TaskContext.get().partitionId():06d}-{file_idx:04d}.warc.gz"
            )
            size, _ = folder.write(
                name,
                _take_until_bytes(
                    archive_bytes, itertools.chain([first_member], members)
                ),
            )
            yield pa.record_batch({"path": [f"{location}/{name}"], "length": [size]})

    return materialize_as_table(
        records_df.mapInArrow(write_partition, "path string, length bigint")
    )


def _take_until_bytes(limit: int, members: Iterator[bytes]) -> Iterator[bytes]:
    for member in members:
        yield member
        limit -= len(member)
        if limit <= 0:
            return


def _build_gzip_member(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
    date: str,
) -> bytes:
    digest = _digest(payload)
    is_revisit = original not in (None, page_id)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block += b"" if is_revisit else payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": urllib.parse.quote(url or "about:blank", _URI_CHARACTERS),
        "WARC-Refers-To": _record_id(original, digest, date) if is_revisit else None,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _digest(block),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n",
        compresslevel=6,
        mtime=0,
    )


def _digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    """Build a deterministic record id, so that a revisit can derive its response's id without a lookup."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {date}')}>"


def list_archives(spark: SparkSession, location: str) -> DataFrame:
    """List the ``path`` and ``length`` of the ``.warc`` and ``.warc.gz`` files in a directory."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(location)
    )
    return files_df.select("path", "length")


def read_archives(
    archives: DataFrame, *, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the listed archives into one ``ENTRY_SCHEMA`` row per valid record or corrupt byte range.

    Archives may be uncompressed, compressed per record, compressed as a whole, or any mixture. A corrupt range has the
    first failed check as its ``damage`` and null record columns; reading resumes at the next valid member or version
    line. ``offset`` and ``length`` count file bytes, except inside a multi-record gzip member, where they count
    decompressed bytes and ``member_offset`` identifies the member. An empty file produces no rows.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            location, _, name = path.rpartition("/")
            with TaskFolder(location).open(name) as file:
                rows, buffered_bytes = [], 0
                for entry in recover_records(file, max_record_bytes):
                    rows.append(_row(path, entry))
                    buffered_bytes += max(entry.length, len(entry.block))
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, ENTRY_SCHEMA)
                        rows, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, ENTRY_SCHEMA)

    num_partitions = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    paths_df = archives.select("path").dropna().repartition(num_partitions, "path")
    return paths_df.mapInArrow(read_partition, from_arrow_schema(ENTRY_SCHEMA))


def _row(path: str, entry: Entry) -> dict:
    position = {
        "archive": path,
        "offset": entry.offset,
        "length": entry.length,
        "member_offset": entry.member_offset,
    }
    if entry.damage:
        return position | {"damage": entry.damage}
    http_head, payload = entry.head_and_payload()
    return position | {
        "record_type": entry.headers["warc-type"],
        "record_id": entry.headers["warc-record-id"],
        "refers_to_id": entry.headers.get("warc-refers-to"),
        "page_id": entry.headers.get("page-id"),
        "url": entry.headers.get("warc-target-uri"),
        "headers": entry.headers,
        "http_head": http_head,
        "payload": payload,
    }


def quarantine_corrupt_ranges(entries: DataFrame, log_location: str) -> DataFrame:
    """Eagerly append the corrupt byte ranges to a Parquet log, and return the valid records.

    The entries are materialized so that the archives are read only once; drop unneeded columns first.
    """
    materialized_df = materialize_as_table(entries)
    corrupt_df = materialized_df.where("damage IS NOT NULL").select(
        "archive", "offset", "length", "member_offset", "damage"
    )
    corrupt_df.write.mode("append").parquet(log_location)
    return materialized_df.where("damage IS NULL").drop("damage")


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``original``, a struct of the given columns from the response that a revisit refers to.

    It is null for other record types, and for a revisit whose response is missing. The input should be materialized.
    """
    records = records.drop("original")
    join_key = unique_column_name("_target", records)
    referenced_ids_df = (
        records.where("record_type = 'revisit'")
        .select(col("refers_to_id").alias("record_id"))
        .distinct()
    )
    responses_df = records.where("record_type = 'response'").join(
        referenced_ids_df, "record_id", "semi"
    )
    originals_df = responses_df.groupBy(col("record_id").alias(join_key)).agg(
        first(struct(*columns)).alias("original")
    )
    is_revisit = col("record_type") == "revisit"
    keyed_df = records.withColumn(
        join_key, when(is_revisit, col("refers_to_id")).otherwise(col("record_id"))
    )
    joined_df = join_lookup(
        keyed_df, materialize_as_table(originals_df), [join_key], "left"
    ).drop(join_key)
    return joined_df.withColumn("original", when(is_revisit, col("original")))
