"""Tests that window packing matches a naive best-fit reference and preserves every document's token IDs."""

import random
import zlib
from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millrace.llm import corpus, jobs
from millrace.llm.tokens import packed
from millrace.llm.window_packing import (
    WindowCapacityTree,
    chunk_documents,
    pack_windows,
    build_padded_sequences,
)
from tests.brute_force.values import group_by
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
from tests.support.landing import create_df


def reference_best_fit(lengths, capacity):
    """Return each chunk's offset and the sorted window fill levels from a naive best-fit packing."""
    offsets, levels = [], []
    for length in lengths:
        offsets.append(
            max((used for used in levels if used + length <= capacity), default=0)
        )
        if offsets[-1]:
            levels.remove(offsets[-1])
        levels.append(offsets[-1] + length)
    return offsets, sorted(levels)


def fill_levels(placements):
    """Return the sorted window fill levels, asserting that each window's chunks are contiguous."""
    levels = []
    for chunks in group_by(
        sorted(placements, key=lambda row: row["offset"]),
        lambda row: row["sequence_id"],
    ).values():
        *starts, end = accumulate((row["length"] for row in chunks), initial=0)
        assert starts == [row["offset"] for row in chunks]
        levels.append(end)
    return sorted(levels)


@given(
    st.integers(1, 33).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=60)
        )
    )
)
def test_capacity_tree_matches_reference_best_fit(case):
    capacity, lengths = case
    tree = WindowCapacityTree(capacity)
    placements = [
        dict(zip(("sequence_id", "offset"), tree.place(length)), length=length)
        for length in lengths
    ]
    assert (
        [row["offset"] for row in placements],
        fill_levels(placements),
    ) == reference_best_fit(lengths, capacity)


def test_job_packs_every_token_exactly_once(spark, tmp_path):
    boundary_texts = ["a " * n for n in (4094, 4095, 4096, 8191)]
    rows = sample_rows("documents") + documents(
        [*EDGE_CASE_TEXTS, *boundary_texts, generate_text(0, 30_000)], -40
    )
    rows += [
        rows[-1],
        rows[0] | {"text": "same id"},
        document(None, "no id", None, None),
    ]
    tokenizer = Tokenizer.from_file(corpus.get_tokenizer_path())
    expected = []
    for row in rows:
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        for start in range(0, len(ids), 4096):
            chunk = ids[start : start + 4096]
            metadata = {
                "length": len(chunk),
                "ids_crc32": zlib.crc32(packed(chunk)),
                "doc_tokens": len(ids),
            }
            expected.append({"doc_id": row["doc_id"], "start": start} | metadata)

    placements = collect_rows(
        jobs.filled_windows(spark, write_input_tables(tmp_path, documents=rows))
    )

    assert_rows_equal(
        ({name: row[name] for name in expected[0]} for row in placements), expected
    )
    assert (
        fill_levels(placements)
        == reference_best_fit(
            sorted((row["length"] for row in placements), reverse=True), 4096
        )[1]
    )


def test_shards_are_balanced_and_densely_packed_despite_duplicate_rows(
    spark_as_if_huge,
):
    lengths = [*random.Random(0).choices(range(1, 101), k=4000), *[30] * 2000]
    chunks = create_df(
        spark_as_if_huge,
        [{"doc_id": 1, "length": length} for length in lengths],
        "doc_id int, length int",
    )
    extra_columns = "piece", "turn", "shard", "place", "_place"
    placements = collect_rows(
        pack_windows(
            with_clashing_columns(chunks, "offset", *extra_columns),
            256,
            shard_pieces=1000,
        )
    )
    levels = fill_levels(placements)
    assert (
        sum(levels) == sum(lengths)
        and levels[-1] <= 256
        and 256 * len(levels) < 1.01 * sum(lengths)
    )
    assert max(Counter(row["sequence_id"] % 6 for row in placements).values()) < 1150
    assert {row[name] for row in placements for name in extra_columns} == {"extra"}


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_windows(create_df(spark, [{"length": length}], "length long"), 8)


@pytest.mark.parametrize(
    "n_words, last_window", [(11, "aaa|"), (10, "aa|_____"), (8, "|")]
)
def test_window_is_padded_unless_length_is_power_of_two(spark, n_words, last_window):
    symbol_to_id = {
        "a": Tokenizer.from_file(corpus.get_tokenizer_path()).token_to_id("a</w>"),
        "|": 2,
        "_": 7,
    }
    docs = create_docs_df(spark, documents(["a " * n_words, "a " * 5, "a"]))
    chunks = chunk_documents(
        with_clashing_columns(docs, "start", "all_ids"),
        corpus.get_tokenizer_path(),
        2,
        capacity=8,
    )
    windows = collect_rows(
        build_padded_sequences(pack_windows(chunks, 8), pad_id=7, capacity=8).orderBy(
            "sequence_id"
        )
    )
    expected = [
        ("aaaaaaaa", [0], [0]),
        ("aaaaa|a|", [1, 2], [0, 6]),
        (last_window, [0], [0]),
    ]
    assert [(row["ids"], row["doc_ids"], row["offsets"]) for row in windows] == [
        (packed([symbol_to_id[symbol] for symbol in symbols]), *boundaries)
        for symbols, *boundaries in expected
    ]
