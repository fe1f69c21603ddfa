"""Streaming WARC reader that recovers every valid record in a file and reports the corrupt byte ranges between them."""

import base64
import hashlib
import itertools
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO, NamedTuple

# A larger declared length is treated as corruption, so one wrong digit cannot exhaust a task's memory.
MAX_RECORD_BYTES = 512 * 1024**2

_CHUNK_BYTES = 64 * 1024
_INFLATE_BYTES = 8 * 1024
_MAX_HEADER_BYTES = 16 * 1024**2

# Start markers for a deflated gzip member and a WARC record, the header/record terminator, and the required fields.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r\n")
_BLANK_LINE = b"\r\n\r\n"
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")

_START_MARKER = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_MAX_MARKER_BYTES = 11
_LINE_CONTINUATION = re.compile(r"\r\n[ \t]+")
_FIELD = re.compile(r"([!-9;-~]+):(.*)")

# Valid header lines after a version line. A false record start is rejected at the first line that does not match.
_FIELD_LINES = re.compile(rb"(?:(?:[!-9;-~]+:|[ \t]).*\r\n)*")


class Entry(NamedTuple):
    """A record with lowercased header names and its block, or a corrupt byte range with the reason in ``damage``."""

    offset: int
    length: int
    headers: dict[str, str] | None = None
    block: bytes = b""
    damage: str | None = None
    member_offset: int | None = None

    def head_and_payload(self) -> tuple[bytes | None, bytes]:
        """Split the block into its HTTP header (None for non-HTTP blocks) and payload."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return None, self.block
        http_header, _, payload = self.block.partition(_BLANK_LINE)
        return http_header, payload


class _CorruptRecordError(Exception):
    pass


class _BufferedStream:
    """A buffered reader over byte chunks with arbitrary lookahead."""

    def __init__(self, chunks: Iterable[bytes], position: int = 0):
        self._chunks = iter(chunks)
        self._held = bytearray()
        self.position = position

    def peek(self, size: int, after: int = 0) -> bytes:
        while len(self._held) < after + size and self._fetch():
            pass
        return bytes(self._held[after : after + size])

    def skip(self, size: int) -> None:
        del self._held[:size]
        self.position += size

    def skip_to(self, pattern: re.Pattern) -> None:
        """Advance to the next match of ``pattern``, or to the end of the stream."""
        while not (match := pattern.search(self._held)):
            self.skip(max(0, len(self._held) - _MAX_MARKER_BYTES))
            if not self._fetch():
                break
        self.skip(match.start() if match else len(self._held))

    def _fetch(self) -> bool:
        chunk = next(self._chunks, None)
        self._held += chunk or b""
        return chunk is not None


def recover_records(
    file: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Entry]:
    """Yield a file's records and corrupt ranges in order. I/O errors propagate and are not treated as corruption."""

    def open_stream_at(position: int) -> _BufferedStream:
        file.seek(position)
        return _BufferedStream(
            iter(lambda: file.read(16 * _CHUNK_BYTES), b""), position
        )

    return _scan_entries(open_stream_at(0), max_record_bytes, open_stream_at)


def _scan_entries(
    stream: _BufferedStream,
    max_record_bytes: int,
    reopen: Callable[[int], _BufferedStream] | None = None,
) -> Iterator[Entry]:
    """Yield entries, resynchronizing at the next start marker after a validation failure.

    A corrupt range extends to the next entry that passes all checks. Gzip members are detected only at the file
    level, where ``reopen`` can seek backwards, and not inside another member.
    """
    corrupt_range = None
    while stream.peek(1):
        start = stream.position
        is_gzip_member = reopen and stream.peek(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        try:
            for entry in (
                _read_gzip_member(stream, max_record_bytes)
                if is_gzip_member
                else [_record(stream, max_record_bytes)]
            ):
                if corrupt_range:
                    yield corrupt_range._replace(length=start - corrupt_range.offset)
                    corrupt_range = None
                yield entry
        except zlib.error if is_gzip_member else _CorruptRecordError as error:
            corrupt_range = corrupt_range or Entry(
                start,
                0,
                damage=f"broken gzip member: {error}" if is_gzip_member else str(error),
            )
            if stream.position == start:
                stream.skip(1)
            else:
                stream = reopen(start + 1)
            stream.skip_to(_START_MARKER if reopen else _VERSION_LINE)
    if corrupt_range:
        yield corrupt_range._replace(length=stream.position - corrupt_range.offset)


def _read_gzip_member(
    stream: _BufferedStream, max_record_bytes: int
) -> Iterator[Entry]:
    """Yield the entries in a gzip member. For a single-record member, the checksum is verified before yielding."""
    start = stream.position
    entries = _scan_entries(_BufferedStream(_inflate(stream)), max_record_bytes)
    lookahead = list(itertools.islice(entries, 3))
    if len(lookahead) == 1:
        yield lookahead[0]._replace(offset=start, length=stream.position - start)
    else:
        yield from (
            entry._replace(member_offset=start)
            for entry in itertools.chain(lookahead, entries)
        )


def _inflate(stream: _BufferedStream) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    while not decompressor.eof:
        compressed = stream.peek(_INFLATE_BYTES)
        if not compressed:
            raise zlib.error("cut short")
        decompressed = decompressor.decompress(compressed)
        stream.skip(len(compressed) - len(decompressor.unused_data))
        yield decompressed


def _record(stream: _BufferedStream, max_record_bytes: int) -> Entry:
    """Read and validate one record. If it is corrupt, raise without advancing the stream."""
    headers, header_size = _parse_header(stream)
    content_length = headers["content-length"]
    if (
        not re.fullmatch(r"[0-9]{1,18}", content_length)
        or int(content_length) > max_record_bytes
    ):
        raise _CorruptRecordError("unusable content length")
    record_size = header_size + int(content_length) + len(_BLANK_LINE)
    terminator = stream.peek(len(_BLANK_LINE), after=header_size + int(content_length))
    if len(terminator) < len(_BLANK_LINE):
        raise _CorruptRecordError("record cut short")
    if terminator != _BLANK_LINE:
        raise _CorruptRecordError("record does not end where its length says")

    entry = Entry(
        stream.position,
        record_size,
        headers,
        stream.peek(int(content_length), after=header_size),
    )
    if not _matches_digest(entry.block, headers.get("warc-block-digest")):
        raise _CorruptRecordError("wrong block digest")
    if headers["warc-type"] == "response" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        http_header, payload = entry.head_and_payload()
        # WARC writers disagree on whether the payload digest includes chunked transfer framing.
        is_chunked = b"chunked" in (http_header or b"").lower()
        if not is_chunked and not _matches_digest(
            payload, headers.get("warc-payload-digest")
        ):
            raise _CorruptRecordError("wrong payload digest")
    stream.skip(record_size)
    return entry


def _match_header_lines(stream: _BufferedStream) -> re.Match:
    """Match the header lines between the version line at the current position and the terminating blank line."""
    if not (version := _VERSION_LINE.match(stream.peek(_MAX_MARKER_BYTES))):
        raise _CorruptRecordError("no version line")
    peek_size = 1024
    while True:
        lookahead = stream.peek(peek_size)
        header_match = _FIELD_LINES.match(lookahead, version.end())
        if lookahead.startswith(b"\r\n", header_match.end()):
            return header_match
        if lookahead.find(b"\n", header_match.end()) >= 0:
            raise _CorruptRecordError("malformed header field")
        if len(lookahead) < peek_size or peek_size >= _MAX_HEADER_BYTES:
            raise _CorruptRecordError("head without an end")
        peek_size *= 4


def _parse_header(stream: _BufferedStream) -> tuple[dict[str, str], int]:
    """Return the next record's header fields and header size in bytes, including the version line and blank line."""
    header_match = _match_header_lines(stream)
    headers = {}
    for line in _LINE_CONTINUATION.sub(
        " ", header_match[0].decode(errors="replace")
    ).split("\r\n")[:-1]:
        field = _FIELD.fullmatch(line)
        name = field and field[1].lower()
        # A truncated header runs into the next record's header, which shows up as duplicate mandatory fields.
        if not field or (name in headers and name in _MANDATORY_FIELDS):
            raise _CorruptRecordError("malformed header field")
        headers[name] = ", ".join(filter(None, [headers.get(name), field[2].strip()]))
    if not headers.keys() >= set(_MANDATORY_FIELDS):
        raise _CorruptRecordError("mandatory field missing")
    return headers, header_match.end() + len(b"\r\n")


def _matches_digest(content: bytes, digest_header: str | None) -> bool:
    """Check content against a Base32 or hex digest such as ``sha1:...``. Missing or unsupported digests pass."""
    algorithm, _, expected = (digest_header or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, content).digest()
    return expected.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
