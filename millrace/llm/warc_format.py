"""Serialize WARC records, and recover all verifiable records from a corrupt archive."""

import base64
import hashlib
import re
import zlib
from collections.abc import Generator, Iterable, Iterator, Mapping
from typing import NamedTuple

# The largest binary value that a row can hold. Archives and gzip members may be of any size.
MAX_RECORD_BYTES = 2**31 - 2**20

_BLANK_LINE = b"\r\n\r\n"
_LINE_END = re.compile(rb"\r\n")
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_VERSION_BYTES = 10
_HEADER_FIELD_PATTERN = re.compile(r"([!-9;-~]+):[ \t]*([^\r\n]*)")
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_GZIP_WBITS = 31
_INFLATE_CHUNK_BYTES = 1 << 14


class Record(NamedTuple):
    """A parsed WARC record. `offset` points to the record or its gzip member. The keys of `fields` are lowercase."""

    offset: int
    fields: dict[str, str]
    http_headers: bytes
    payload: bytes


class CorruptRange(NamedTuple):
    """A corrupt byte range of an archive, with the first check that failed in it."""

    offset: int
    length: int
    reason: str


class _CorruptRecordError(Exception):
    pass


class _ChunkBuffer:
    """A buffer over a stream of chunks, addressed by absolute offset. Only bytes from `start` onward are retained."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = iter(chunks)
        self._held = bytearray()
        self.start = 0

    def read(self, start: int, length: int) -> bytes:
        """Read up to `length` bytes at `start`. A short read indicates the end of the stream."""
        while self._end < start + length and self._take_more():
            pass
        return bytes(
            memoryview(self._held)[start - self.start : start + length - self.start]
        )

    def find(self, pattern: re.Pattern, start: int, forgetting: bool = False) -> int:
        """Return the offset of the next match, or the end of the stream. Matches must not be longer than a version line."""
        while not (match := pattern.search(self._held, start - self.start)):
            start = max(start, self._end - _VERSION_BYTES)
            if forgetting:
                self.forget_before(start)
            if not self._take_more():
                return self._end
        return self.start + match.start()

    def forget_before(self, offset: int) -> None:
        del self._held[: offset - self.start]
        self.start = offset

    @property
    def _end(self) -> int:
        return self.start + len(self._held)

    def _take_more(self) -> bool:
        chunk = next(self._chunks, None)
        self._held += chunk or b""
        return chunk is not None


class _GzipMemberReader:
    """Decompress a gzip member in chunks. `end` is the current read offset, and `reason` the failure, if any."""

    def __init__(self, archive: _ChunkBuffer, start: int):
        self._archive = archive
        self.end = start
        self.reason: str | None = None

    def __iter__(self) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof and not self.reason:
            compressed = self._archive.read(self.end, _INFLATE_CHUNK_BYTES)
            try:
                content = decompressor.decompress(compressed)
            except zlib.error:
                self.reason = "bad_gzip"
            else:
                self.end += len(compressed) - len(decompressor.unused_data)
                self.reason = None if compressed else "truncated"
                yield content


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record with the given header fields, adding the block digest and content length."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in all_fields.items())]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def gzip_member(content: bytes) -> bytes:
    return zlib.compress(content, 1, _GZIP_WBITS)


def recover_records(
    chunks: Iterable[bytes], max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record | CorruptRange]:
    """Yield an archive's valid records and corrupt ranges in order. Records may be uncompressed or in gzip members.

    After a failed check, parsing resumes at the next gzip header or version line that starts a valid record. The
    search begins just after the start of the corrupt record, because its length cannot be trusted. A gzip member
    that contains corruption is reported as corrupt in its entirety, but its valid records are still returned.
    At most about two records are buffered, based on their declared lengths.
    """
    corrupt_range = None
    for entry in _scan_records(_ChunkBuffer(chunks), max_record_bytes):
        if isinstance(entry, CorruptRange):
            corrupt_range = (
                corrupt_range._replace(
                    length=entry.offset + entry.length - corrupt_range.offset
                )
                if corrupt_range
                else entry
            )
        else:
            yield from [corrupt_range, entry] if corrupt_range else [entry]
            corrupt_range = None
    if corrupt_range:
        yield corrupt_range


def _scan_records(
    archive: _ChunkBuffer,
    max_bytes: int,
    start_pattern: re.Pattern = _RECORD_START_PATTERN,
) -> Iterator[Record | CorruptRange]:
    """Yield records, and a corrupt range for each failed parse. Parsing resumes at the next `start_pattern` match."""
    offset = 0
    while magic := archive.read(offset, len(_GZIP_MAGIC)):
        archive.forget_before(offset)
        try:
            if start_pattern.fullmatch(magic):
                end = yield from _read_gzip_member(archive, offset, max_bytes)
            else:
                record, end = _read_record(archive, offset, max_bytes)
                yield record
        except _CorruptRecordError as error:
            end = archive.find(start_pattern, offset + 1, forgetting=True)
            yield CorruptRange(offset, end - offset, str(error))
        offset = end


def _read_gzip_member(
    archive: _ChunkBuffer, start: int, max_bytes: int
) -> Generator[Record | CorruptRange, None, int]:
    """Yield the records of a gzip member, and return the offset at which to resume.

    A member may contain many records, e.g. when a whole archive was compressed at once. No digest covers the header
    fields, so each record is buffered until the next record parses or the member's checksum is verified.
    """
    member = _GzipMemberReader(archive, start)
    pending = []
    reason = None
    valid_until = start
    for entry in _scan_records(_ChunkBuffer(member), max_bytes, _VERSION_LINE):
        if isinstance(entry, CorruptRange):
            reason = reason or entry.reason
            continue
        yield from pending
        archive.forget_before(valid_until)
        pending = [entry._replace(offset=start)]
        valid_until = max(member.end - _INFLATE_CHUNK_BYTES, start)
    if member.reason:
        end = archive.find(_RECORD_START_PATTERN, archive.start + 1, forgetting=True)
    else:
        end = member.end
        yield from pending
    if reason := member.reason or reason:
        yield CorruptRange(start, end - start, reason)
    return end


def _read_record(
    buffer: _ChunkBuffer, start: int, max_bytes: int
) -> tuple[Record, int]:
    if not _VERSION_LINE.match(buffer.read(start, _VERSION_BYTES)):
        raise _CorruptRecordError("no_version_line")
    fields, block_start = _read_header_fields(buffer, start + _VERSION_BYTES)
    if (length := int(fields["content-length"])) > max_bytes:
        raise _CorruptRecordError("too_large")
    block_end = block_start + length
    if (terminator := buffer.read(block_end, len(_BLANK_LINE))) != _BLANK_LINE:
        raise _CorruptRecordError(
            "truncated" if len(terminator) < len(_BLANK_LINE) else "bad_length"
        )
    payload = block = buffer.read(block_start, length)
    http_headers = b""
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_headers, _, payload = block.partition(_BLANK_LINE)
    if not _digest_matches(fields.get("warc-block-digest"), block):
        raise _CorruptRecordError("bad_block_digest")
    has_full_payload = (
        fields["warc-type"] != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & fields.keys()
    )
    if has_full_payload and not _digest_matches(
        fields.get("warc-payload-digest"), payload
    ):
        raise _CorruptRecordError("bad_payload_digest")
    return Record(start, fields, http_headers, payload), block_end + len(_BLANK_LINE)


def _read_header_fields(
    buffer: _ChunkBuffer, offset: int
) -> tuple[dict[str, str], int]:
    fields, name = {}, None
    while (
        raw_line := buffer.read(offset, buffer.find(_LINE_END, offset) + 2 - offset)
    ) != b"\r\n":
        if not raw_line.endswith(b"\r\n"):
            raise _CorruptRecordError("truncated")
        line = raw_line[:-2].decode(errors="replace")
        offset = offset + len(raw_line)
        if name and line[0] in " \t":
            fields[name] += " " + line.strip()
            continue
        match = _HEADER_FIELD_PATTERN.fullmatch(line)
        # A duplicate required field means that a truncated header has run into the next record's header.
        if (
            not match
            or (name := match[1].lower()) in fields
            and name in _REQUIRED_FIELDS
        ):
            raise _CorruptRecordError("bad_header")
        fields[name] = match[2].rstrip(" \t")
    if not (
        _REQUIRED_FIELDS <= fields.keys()
        and re.fullmatch("[0-9]{1,18}", fields["content-length"])
    ):
        raise _CorruptRecordError("bad_header")
    return fields, offset + 2


def _digest_matches(expected: str | None, content: bytes) -> bool:
    """Check a base32 or hex digest against `content`. A missing digest or an unknown algorithm passes the check."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    actual = hashlib.new(algorithm, content).digest()
    return value.rstrip("=") in (
        base64.b32encode(actual).decode().lower().rstrip("="),
        actual.hex(),
    )
