"""Round-trip tests for WARC archives. All corruption is synthetic."""

import gzip
import hashlib
import io
import time
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from meterhouse.llm.salvage import recover_records
from meterhouse.llm.warc import (
    list_archives,
    quarantine_corrupt_ranges,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tests.compare import assert_same_rows, records, collect_tuples
from tests.llm.samples import prose

PAGE_COLUMNS = "page_id bigint, url string, html string"


def record(number: int, block: bytes | None = None) -> bytes:
    block = prose(number, 30).encode() if block is None else block
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID:\r\n <urn:test:{number}>\r\nWARC-Date: 2022-01-01\r\n"
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}\r\ncontent-length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def checked_scan(content: bytes) -> list:
    """Return each entry's record number or corruption reason.

    Also assert that the entries cover every byte, unless any has an offset within a gzip member.
    """
    entries = list(recover_records(io.BytesIO(content)))
    if all(entry.member_offset is None for entry in entries):
        offsets = accumulate((entry.length for entry in entries), initial=0)
        assert [*(entry.offset for entry in entries), len(content)] == list(offsets)
    return [
        entry.damage or entry.headers["warc-record-id"][len("<urn:test:") : -1]
        for entry in entries
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.booleans(),
    st.integers(0, 2500),
    st.integers(0, 500),
    st.sampled_from([b"", b"\0" * 9, b"\x1f\x8b\x08"]),
)
def test_recovers_all_records_outside_corrupt_range(
    compressed, start, length, replacement
):
    parts = [
        gzip.compress(record(n), mtime=0) if compressed else record(n) for n in range(8)
    ]
    content = b"".join(parts)
    offsets = list(accumulate(map(len, parts), initial=0))
    recovered = checked_scan(content[:start] + replacement + content[start + length :])
    intact = [
        str(n)
        for n in range(8)
        if offsets[n + 1] <= start or offsets[n] >= start + length
    ]
    assert [number for number in recovered if number in intact] == intact


@pytest.mark.parametrize(
    "middle, damage",
    [
        (b"noise WARC/1.1\r\n noise", "no version line"),
        (record(1, b"text").replace(b"text\r", b"test\r"), "wrong block digest"),
        (
            record(1, b"text").replace(b"length: 4", b"length: 9"),
            "record does not end where its length says",
        ),
        (
            record(1, b"text").replace(b"length: 4", b"length: 99999"),
            "record cut short",
        ),
        (
            record(1, b"text").replace(b"length: 4", b"length: 99999999999"),
            "unusable content length",
        ),
        (record(1).replace(b"WARC-Date", b"WARC-Data"), "mandatory field missing"),
        (record(1)[:80], "malformed header field"),
        (
            gzip.compress(record(1, b"text").replace(b"text\r", b"test\r")),
            "wrong block digest",
        ),
        (gzip.compress(record(1))[:-8] + bytes(8), "broken gzip member"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_each_check_quarantines_only_the_corrupt_record(middle, damage):
    before, reason, after = checked_scan(gzip.compress(record(0)) + middle + record(2))
    assert (before, after) == ("0", "2") and reason.startswith(damage)


def test_archive_nested_in_payload_is_not_parsed_as_records():
    assert checked_scan(
        record(0, record(7) + gzip.compress(record(8))) + record(1)
    ) == ["0", "1"]


def test_recovers_records_from_single_member_gzip_file():
    content = gzip.compress(record(0) + b"noise" + b"".join(map(record, range(1, 400))))
    assert checked_scan(content) == ["0", "no version line", *map(str, range(1, 400))]
    *recovered, reason = checked_scan(content[: len(content) // 2])
    assert len(recovered) > 150 and reason == "broken gzip member: cut short"


def test_finds_record_start_across_read_boundary():
    for size in range(1024**2 - 12, 1024**2 + 1, 3):
        assert checked_scan(bytes(size) + record(0)) == ["no version line", "0"]
    assert checked_scan(b"") == []


@pytest.mark.parametrize(
    "false_start, damage",
    [
        (b"WARC/1.1\r\n", "malformed header field"),
        (
            record(1, bytes(1000)).replace(b"length: 1000", b"length: 400000000"),
            "record cut short",
        ),
    ],
    ids=["version lines", "huge lengths"],
)
def test_repeated_invalid_headers_form_one_corrupt_range_without_rescanning(
    false_start, damage
):
    start_time = time.process_time()
    assert checked_scan(record(0) + false_start * 30_000 + record(2)) == [
        "0",
        damage,
        "2",
    ]
    assert time.process_time() - start_time < 10


def test_storage_error_is_raised_not_quarantined():
    class FailingStream(io.BytesIO):
        def read(self, size):
            raise ConnectionResetError

    with pytest.raises(ConnectionResetError):
        list(recover_records(FailingStream()))


def test_round_trip_handles_duplicates_null_ids_and_empty_input(spark, tmp_path):
    pages = spark.createDataFrame(
        [(1, "u", "x" * 2000)] * 2 + [(None, None, "y")], PAGE_COLUMNS
    )
    entries = read_archives(write_archives(pages, str(tmp_path / "some")))
    assert_same_rows(
        collect_tuples(entries.select("page_id", "url")),
        [("1", "u"), ("1", "u"), (None, "about:blank")],
    )
    assert (
        read_archives(write_archives(pages.limit(0), str(tmp_path / "none"))).collect()
        == []
    )


def test_corrupt_byte_drops_one_record_and_logs_its_range(spark, tmp_path):
    rows = [
        (n, f"http://a.example/{n}", prose(n if n % 3 else 0, 300)) for n in range(60)
    ]
    archive_dir = tmp_path / "web crawl"
    log_path = str(tmp_path / "log")
    archives = write_archives(
        spark.createDataFrame(rows, PAGE_COLUMNS).coalesce(2),
        str(archive_dir),
        archive_bytes=9000,
    )
    assert archives.count() == len(list(archive_dir.glob("*.warc.gz"))) > 2

    (target,) = records(read_archives(archives).filter("page_id = '57'"))
    archive_path = archive_dir / target["archive"].rpartition("/")[2]
    content = bytearray(archive_path.read_bytes())
    assert gzip.decompress(content).startswith(b"WARC/1.1\r\n")
    content[target["offset"] + 500] ^= 0xFF
    archive_path.write_bytes(content)

    valid_df = resolve_revisits(
        quarantine_corrupt_ranges(
            read_archives(list_archives(spark, str(archive_dir))), log_path
        ),
        ["page_id"],
    )
    assert sorted(int(row["page_id"]) for row in records(valid_df)) == [
        n for n in range(60) if n != 57
    ]
    assert (
        collect_tuples(valid_df.filter("record_type = 'revisit'").select("original"))
        == [(None,)] * 19
    )
    assert collect_tuples(spark.read.parquet(log_path).select("offset", "length")) == [
        (target["offset"], target["length"])
    ]
