"""Write web pages as WARC archives, and read archives with recovery from corruption.

Both use Spark's built-in file sources, so they work on any file system that Spark supports, and task retries do
not produce duplicate output.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from millrace.files import Files, escape_glob
from millrace.llm import warc_format
from millrace.llm.warc_format import CorruptRange
from millrace.operators.relational import prepare_lookup

MAX_ARCHIVE_BYTES = 64 * 1024 * 1024
PAGE_URN_PREFIX = "urn:millrace:page:"

_SCAN_SCHEMA = """path string, offset long, record_type string, record_id string, refers_to string, target_uri string,
    date string, payload_digest string, http_headers string, payload binary, gap_bytes long, reason string"""
_HEADER_FIELDS = (
    "warc-type",
    "warc-record-id",
    "warc-refers-to",
    "warc-target-uri",
    "warc-date",
    "warc-payload-digest",
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BYTES_PER_BATCH = 4 * 1024 * 1024
_RECORD_OVERHEAD = 512


@dataclass(frozen=True)
class ArchiveReadResult:
    """Valid records and corrupt ranges, combined in `rows`. Persist `rows` to get both from a single scan."""

    rows: DataFrame

    @property
    def records(self) -> DataFrame:
        """`path`, `offset`, the main WARC fields, `http_headers` and `payload` of each valid record."""
        return self.rows.where(F.col("reason").isNull()).drop("gap_bytes", "reason")

    @property
    def gaps(self) -> DataFrame:
        """The quarantine log: `path`, `offset`, `gap_bytes` and `reason` of each corrupt byte range."""
        return self.rows.where(F.col("reason").isNotNull()).select(
            "path", "offset", "gap_bytes", "reason"
        )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = MAX_ARCHIVE_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of `page_id`, `url` and `html` to a new `output_dir`, each in its own gzip member.

    The payload is the UTF-8 encoded html, or empty if the html is null. Payloads of at least `min_revisit_bytes`
    are deduplicated: the page with the lowest id is written as a response, and the others as revisits that refer
    to it. Duplicate rows produce duplicate records. A row with a null id is always a response. Each task rolls over
    to a new archive after `archive_bytes`. Payloads are shuffled only if the duplicate lookup is too large to broadcast.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("binary"),
        payload.alias("payload"),
    )
    payloads = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    duplicates = (
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
    )
    original_id = F.when(F.col("first_id") < F.col("page_id"), F.col("first_id")).alias(
        "original"
    )
    annotated = payloads.join(prepare_lookup(duplicates), "content", "left").select(
        "page_id", "url", "payload", original_id
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    members = annotated.mapInArrow(
        partial(_encode_gzip_members, date, archive_bytes), "segment long, value binary"
    )
    lines = members.withColumn("value", F.col("value").cast("string"))
    lines.write.partitionBy("segment").text(
        output_dir, compression="none", lineSep="\0"
    )

    fs = Files(pages.sparkSession, output_dir)
    for part_file in fs.glob(f"{escape_glob(output_dir)}/segment=*/part-*.txt"):
        fs.rename(part_file, part_file.removesuffix(".txt") + ".warc.gz")


def read_archives(
    spark: SparkSession,
    input_dir: str,
    max_record_bytes: int = warc_format.MAX_RECORD_BYTES,
) -> ArchiveReadResult:
    """Read all `.warc` and `.warc.gz` files under `input_dir`, validating framing, lengths, checksums and digests.

    Only records affected by corruption are lost; see `warc_format.recover_records`. An empty file yields no rows.
    Each archive is streamed through a single task, so archives and their gzip members may be of any size. A record
    must fit in a row, however: one that declares more than `max_record_bytes` is logged as a corrupt range.
    """
    schema = DataType.fromDDL(_SCAN_SCHEMA)
    row_type = to_arrow_type(schema)

    def scan_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple]]:
        for path, chunks in groupby(_chunks(batches), itemgetter(0)):
            for entry in warc_format.recover_records(
                map(itemgetter(1), chunks), max_record_bytes
            ):
                if isinstance(entry, CorruptRange):
                    yield 0, (
                        path,
                        entry.offset,
                        *[None] * (len(_HEADER_FIELDS) + 2),
                        entry.length,
                        entry.reason,
                    )
                else:
                    fields = map(entry.fields.get, _HEADER_FIELDS)
                    headers = entry.http_headers.decode("latin-1")
                    yield len(entry.payload), (
                        path,
                        entry.offset,
                        *fields,
                        headers,
                        entry.payload,
                        None,
                        None,
                    )

    plain_df, gzip_df = (
        _read_raw_lines(spark, input_dir, suffix).mapInArrow(
            lambda batches: _to_record_batches(scan_archives(batches), row_type), schema
        )
        for suffix in (".warc", ".warc.gz")
    )
    return ArchiveReadResult(plain_df.union(gzip_df))


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by `write_archives`, or null if there is none."""
    return F.regexp_extract(record_id, f"^<{PAGE_URN_PREFIX}(-?[0-9]+):", 1).try_cast(
        "long"
    )


def _read_raw_lines(spark: SparkSession, input_dir: str, suffix: str) -> DataFrame:
    """Read raw file bytes split on line feeds, which is the only way to stream an arbitrary file in Spark.

    Hadoop's pass-through codec prevents Spark from decompressing a file or splitting it across tasks.
    """
    passthrough_options = {
        "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
        "io.compress.passthrough.extension": suffix,
        # The same option, under the name used by Spark's shaded Hadoop client.
        "org.apache.hadoop.shaded.io.compress.passthrough.extension": suffix,
    }
    reader = spark.read.options(
        pathGlobFilter=f"*{suffix}",
        recursiveFileLookup=True,
        lineSep="\n",
        **passthrough_options,
    )
    line = F.col("value").cast("binary").alias("line")
    return reader.text(escape_glob(input_dir)).select(
        "_metadata.file_path", "_metadata.file_size", line
    )


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Reassemble `_read_raw_lines` output into consecutive (path, chunk) pairs.

    The file size determines whether a file ends with a line feed.
    """
    current_path = None
    for batch in batches:
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["file_path"]).run_ends.to_pylist()]
        ):
            if (path := batch["file_path"][start].as_py()) != current_path:
                current_path = path
                remaining_bytes = batch["file_size"][start].as_py()
            chunk = b"\n".join([*batch["line"][start:end].to_numpy(False), b""])[
                :remaining_bytes
            ]
            remaining_bytes -= len(chunk)
            yield path, chunk


def _encode_gzip_members(
    date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each page as a gzip member, omitting the final zero byte that the text writer adds as line separator.

    That byte is the most significant byte of the member's size field. If it is nonzero, an empty member is appended.
    """

    def generate_rows() -> Iterator[tuple[int, tuple]]:
        bytes_written = 0
        for batch in batches:
            for page in zip(*batch.columns):
                member = warc_format.gzip_member(
                    _build_page_record(date, *(scalar.as_py() for scalar in page))
                )
                if member[-1]:
                    member += warc_format.gzip_member(b"")
                yield len(member), (bytes_written // archive_bytes, member[:-1])
                bytes_written += len(member)

    return _to_record_batches(
        generate_rows(), pa.struct([("segment", pa.int64()), ("value", pa.binary())])
    )


def _build_page_record(
    date: str,
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    original_id: int | None,
) -> bytes:
    digest = warc_format.digest(payload)
    uri = re.sub(
        r"[\x00-\x20\x7f]",
        lambda match: quote(match[0]),
        (url or b"about:blank").decode(errors="replace"),
    )
    page_key = warc_format.digest(uri.encode()) if page_id is None else page_id
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_URN_PREFIX}{page_key}:{digest}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original_id is None:
        return warc_format.serialize_record(fields, headers + payload)
    fields |= {
        "WARC-Refers-To": f"<{PAGE_URN_PREFIX}{original_id}:{digest}>",
        "WARC-Profile": _REVISIT_PROFILE,
    }
    return warc_format.serialize_record(fields, headers)


def _to_record_batches(
    sized_rows: Iterator[tuple[int, tuple]], row_type: pa.StructType
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for size, row in sized_rows:
        rows.append(row)
        buffered_bytes += size + _RECORD_OVERHEAD
        if buffered_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
