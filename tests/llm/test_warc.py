"""Tests that WARC archives round-trip exactly and only corrupt records are lost. All corruption is synthetic."""

import base64
import gzip
import hashlib
import random
import tracemalloc
import zlib
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm import jobs, warc
from millrace.llm.warc_format import (
    CorruptRange,
    Record,
    digest,
    gzip_member,
    serialize_record,
    recover_records,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    write_input_tables,
    sample_rows,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.landing import create_df

PAYLOADS = [
    b"first",
    b"",
    b"WARC/1.1\r\nno record\r\n\r\n\x1f\x8b\x08",
    bytes(range(256)),
    b"last",
]


def record(payload, **extra):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:test>",
        "WARC-Date": "2024-03-04T00:00:00Z",
    }
    return serialize_record(
        fields | {name.replace("_", "-"): value for name, value in extra.items()},
        payload,
    )


def recover_payloads_and_gaps(archive, **options):
    items = list(recover_records([archive], **options))
    assert (
        list(
            recover_records(
                (archive[i : i + 7] for i in range(0, len(archive), 7)), **options
            )
        )
        == items
    )
    return [item.payload for item in items if isinstance(item, Record)], [
        item for item in items if type(item) is CorruptRange
    ]


def pages(htmls, first_id=0):
    return [
        {"page_id": n, "url": f"http://example.org/{n}", "html": html}
        for n, html in enumerate(htmls, first_id)
    ]


@pytest.mark.parametrize("pack", [bytes, gzip_member], ids=["plain", "gzip"])
@given(st.integers(0, 4), st.floats(0.02, 0.95))
def test_truncated_record_yields_one_gap_and_others_are_recovered(
    pack, truncated_idx, keep_fraction
):
    parts = [pack(record(payload)) for payload in PAYLOADS]
    parts[truncated_idx] = parts[truncated_idx][
        : int(keep_fraction * len(parts[truncated_idx]))
    ]
    payloads, gaps = recover_payloads_and_gaps(b"".join(parts))
    assert payloads == PAYLOADS[:truncated_idx] + PAYLOADS[truncated_idx + 1 :]
    assert [gap[:2] for gap in gaps] == [
        (sum(map(len, parts[:truncated_idx])), len(parts[truncated_idx]))
    ]


@pytest.mark.parametrize(
    "damaged, reason",
    [
        (b"\x00junk\x1f\x8b\x08junk", "no_version_line"),
        (record(b"abc").replace(b"Length: 3", b"Length: 9"), "bad_length"),
        (record(b"abc").replace(b"Length: 3", b"Length: x"), "bad_header"),
        (record(b"abc").replace(b"abc", b"abd"), "bad_block_digest"),
        (record(b"abc", WARC_Payload_Digest=digest(b"other")), "bad_payload_digest"),
        (gzip_member(record(b"abc"))[:-8] + bytes(8), "bad_gzip"),
        (gzip_member(b"no record at all"), "no_version_line"),
        (gzip_member(record(bytes(9000))), "too_large"),
    ],
)
def test_corrupt_range_reports_failure_reason(damaged, reason):
    before = record(b"before")
    after = gzip_member(record(b"after"))
    result = recover_payloads_and_gaps(before + damaged + after, max_record_bytes=5000)
    assert result == (
        [b"before", b"after"],
        [CorruptRange(len(before), len(damaged), reason)],
    )


def test_recovers_records_from_single_member_gzip():
    payloads = [random.Random(seed).randbytes(2000) for seed in range(40)]
    archive = gzip.compress(b"".join(map(record, payloads)))
    assert recover_payloads_and_gaps(archive) == (payloads, [])
    recovered, (gap,) = recover_payloads_and_gaps(archive[:-9000])
    assert (
        recovered == payloads[: len(recovered)]
        and len(recovered) > 30
        and gap.reason == "truncated"
    )


@pytest.mark.parametrize("is_one_member", [False, True])
def test_reads_large_archive_in_bounded_memory(is_one_member):
    def generate_chunks():
        compressor = zlib.compressobj(0, wbits=31)
        for seed in range(400):
            part = record(random.Random(seed).randbytes(100_000))
            yield compressor.compress(part) if is_one_member else part
        yield compressor.flush() if is_one_member else b""
        yield from [bytes(100_000)] * 400

    tracemalloc.start()
    item_types = [type(item) for item in recover_records(generate_chunks())]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert item_types == [Record] * 400 + [CorruptRange] and peak < 2_000_000


def test_streams_whole_files_regardless_of_partition_and_batch_size(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "20000",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        }
    )
    payloads = [random.Random(seed).randbytes(1000) for seed in range(200)]
    archive = b"".join(map(record, payloads))
    for name, content in {
        "a.warc": archive,
        "b.warc.gz": gzip.compress(archive),
        "c.warc": archive + b"junk",
    }.items():
        (tmp_path / name).write_bytes(content)
    result = warc.read_archives(spark, str(tmp_path))
    assert sorted(row["payload"] for row in collect_rows(result.records)) == sorted(
        payloads * 3
    )
    assert [(gap["offset"], gap["gap_bytes"]) for gap in collect_rows(result.gaps)] == [
        (len(archive), 4)
    ]


def test_job_round_trips_pages(spark, tmp_path):
    rows = sample_rows("pages") + pages(
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, record(b"inner").decode(), "x" * 2**24],
        -40,
    )
    rows += [rows[-3], rows[-4], {"page_id": 10**15, "url": None, "html": "one"}]
    rows += [
        {
            "page_id": None,
            "url": "http://example.org/a b\r\nWARC-Type: evil",
            "html": "one",
        }
    ]
    expected = []
    for row in rows:
        payload = (row["html"] or "").encode()
        matching_ids = (
            other["page_id"]
            for other in rows
            if (other["html"] or "") == (row["html"] or "")
        )
        original_id = min(page_id for page_id in matching_ids if page_id is not None)
        is_revisit = row["page_id"] not in (None, original_id)
        expected.append(
            {
                "page_id": row["page_id"],
                "payload_bytes": len(payload),
                "payload_digest": base64.b32encode(
                    hashlib.sha1(payload).digest()
                ).decode(),
                "record_type": "revisit" if is_revisit else "response",
                "refers_to": original_id if is_revisit else None,
            }
        )
    assert_rows_equal(
        jobs.archived_pages(
            spark, write_input_tables(tmp_path, pages=rows), str(tmp_path / "crawl")
        ),
        expected,
    )
    assert (tmp_path / "crawl" / "_gaps" / "_SUCCESS").exists()


def test_archives_are_standard_gzip_and_corruption_is_reported(spark, tmp_path):
    rows = pages(
        [
            "tiny",
            "tiny",
            "a longer page",
            "a longer page",
            *(f"page {n}" for n in range(200)),
        ]
    )
    output_dir = tmp_path / "crawl [1]"
    pages_df = with_clashing_columns(
        create_df(spark, rows, TABLE_SCHEMAS["pages"]), "payload", "content", "original"
    )
    warc.write_archives(
        pages_df, str(output_dir), min_revisit_bytes=5, archive_bytes=4000
    )
    files = sorted(output_dir.glob("*/*.warc.gz"))
    assert max(file.stat().st_size for file in files) < 4500
    content = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert (
        content.count(b"WARC-Type: response"),
        content.count(b"WARC-Type: revisit"),
    ) == (203, 1)

    archive = bytearray(files[0].read_bytes())
    intact = list(recover_records([bytes(archive)]))
    archive[intact[2].offset + 40] ^= 0xFF
    corrupt_dir = tmp_path / "damaged"
    corrupt_dir.mkdir()
    (corrupt_dir / "a.warc.gz").write_bytes(archive)
    (corrupt_dir / "empty.warc").write_bytes(b"")
    result = warc.read_archives(spark, str(corrupt_dir))
    assert [row["payload"] for row in collect_rows(result.records)] == [
        item.payload for item in intact[:2] + intact[3:]
    ]
    (gap,) = collect_rows(result.gaps)
    assert list(accumulate([gap["offset"], gap["gap_bytes"]])) == [
        intact[2].offset,
        intact[3].offset,
    ]
