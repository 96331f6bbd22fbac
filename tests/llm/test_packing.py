"""Tests for chunking and sequence packing against the reference tokenizer and naive best-fit decreasing."""

import os
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millrace.llm import corpus, jobs, packing, tokens
from millrace.llm.best_fit import best_fit_decreasing
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    document,
    documents,
    write_input_tables,
    generate_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal, collect_rows


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def plain_and_fast(request):
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / request.param).read_text()
    return Tokenizer.from_str(tokenizer_json), tokens.BatchEncoder(tokenizer_json)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(corpus.get_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def reference_bin_fills(lengths, capacity):
    """Return the sorted bin fill levels from a naive best-fit decreasing packing."""
    fills = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, fill in enumerate(fills) if fill + length <= capacity
        ]
        if candidate_bins:
            fills[max(candidate_bins, key=fills.__getitem__)] += length
        else:
            fills.append(length)
    return sorted(fills)


def contiguous_bin_fills(placements):
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    return sorted(fills.values())


@given(st.lists(st.integers(1, 16) | st.integers(1, 5), max_size=120))
def test_plan_matches_reference_best_fit(lengths):
    placements = [
        (
            step.first_bin + i // step.per_bin,
            step.first_offset + i % step.per_bin * step.length,
            step.length,
        )
        for step in best_fit_decreasing(Counter(lengths), 16)
        for i in range(step.last_item - step.first_item + 1)
    ]
    assert Counter(length for *_, length in placements) == Counter(lengths)
    assert contiguous_bin_fills(placements) == reference_bin_fills(lengths, 16)


def test_plan_stays_small_for_billions_of_items():
    steps = best_fit_decreasing(
        {length: 10**10 // (length + 50) for length in range(1, 4097)}, 4096
    )
    assert len(steps) < 30_000


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"aJzÉßÿ.,!'<|> \n1̌ ", "'s", "the", "<|endoftext|>"])
        | st.characters()
    )
)
def test_batch_encoder_matches_reference_tokenizer(plain_and_fast, parts):
    tokenizer, encoder = plain_and_fast
    text = "".join(parts).encode(errors="replace")
    texts = [text, b"", text[::-1], text.upper()]
    expected = [
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
        for text in texts
    ]
    assert encoder.encode(pa.array([b"skipped", *texts])[1:]).to_pylist() == list(
        map(tokens.packed, expected)
    )


def test_job_matches_reference_chunking_and_packing(spark, tmp_path, ids_of):
    edge_cases = documents(
        [*EDGE_CASE_TEXTS, generate_text(1, 5000), "a " * 4095, "a " * 4096],
        first_id=-20,
    )
    rows = [
        *sample_rows("documents")[:300],
        *edge_cases,
        edge_cases[-1],
        document(None, "no id"),
    ]
    result = jobs.packed_pieces(spark, write_input_tables(tmp_path, documents=rows))

    expected = []
    for row in rows:
        ids = ids_of(row["text"])
        for i, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            crc = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            expected.append(
                dict(
                    doc_id=row["doc_id"],
                    piece=i,
                    start=start,
                    length=len(chunk),
                    ids_crc32=crc,
                )
            )
    assert_rows_equal(result.drop("sequence_id", "offset"), expected)
    fills = contiguous_bin_fills(
        result.select("sequence_id", "offset", "length").collect()
    )
    assert fills == reference_bin_fills(
        [chunk_row["length"] for chunk_row in expected], 4096
    )


def test_packing_round_trips_documents_regardless_of_partitioning(
    spark, spark_as_if_huge, ids_of
):
    rows = documents([None, *(generate_text(seed, seed % 9 * 3) for seed in range(60))])

    def chunk_and_pack(docs):
        chunks = packing.tokenize_and_chunk(
            with_clashing_columns(docs, "ids", "piece"),
            corpus.get_tokenizer_path(),
            1,
            32,
        )
        return packing.pack(with_clashing_columns(chunks, "_key", "part", "offset"), 32)

    spark_no_coalesce = spark_as_if_huge.newSession()
    spark_no_coalesce.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    first = chunk_and_pack(create_docs_df(spark, rows))
    second = chunk_and_pack(
        create_docs_df(spark_no_coalesce, rows[::-1]).repartition(3)
    )
    assert_rows_equal(first, second)
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_rows(packing.build_sequences(first))
    }
    restored = defaultdict(bytes)
    for chunk in collect_rows(first.orderBy("piece")):
        restored[chunk["doc_id"]] += sequences[chunk["sequence_id"]][
            4 * chunk["offset"] :
        ][: 4 * chunk["length"]]
    assert restored == {
        row["doc_id"]: tokens.packed(ids_of(row["text"])) for row in rows
    }
