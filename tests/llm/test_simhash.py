"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force, all-pairs reference."""

import random
import re

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm import jobs, simhash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    document,
    documents,
    write_input_tables,
    least_connected,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal, collect_rows


def reference_fingerprint(text, width=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + width] for i in range(max(len(words) - width + 1, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(rows, max_distance=3):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in rows
        if row["doc_id"] is not None
    }
    return least_connected(
        fingerprints,
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )


def generate_near_duplicates(seed, count):
    rng = random.Random(seed)
    words = generate_text(seed, 300).split()
    return [
        " ".join([*words[:i], "changed", *words[i + 1 :]])
        for i in rng.sample(range(300), count)
    ]


@given(st.text("aAbÉ \n "), st.integers(1, 4))
def test_fingerprint_matches_reference(text, width):
    assert simhash.fingerprint(text.encode(), width) % 2**64 == reference_fingerprint(
        text, width
    )


def test_job_groups_duplicates_near_duplicates_and_edge_cases(spark, tmp_path):
    texts = [
        *generate_near_duplicates(1, 25),
        *EDGE_CASE_TEXTS,
        generate_text(2, 20_000),
        *[generate_text(3, 80)] * 3,
        generate_text(3, 80).upper(),
        generate_text(4, 80),
    ]
    rows = documents(texts, first_id=-3)
    rows += [rows[0], document(None, texts[0])]
    component_ids = reference_groups(rows)
    expected = [
        {
            "doc_id": row["doc_id"],
            "fingerprint": f"{reference_fingerprint(row['text']):016x}",
            "component_id": component_ids.get(row["doc_id"]),
        }
        for row in rows
    ]
    assert len(set(component_ids.values())) < len(
        {row["fingerprint"] for row in expected}
    )
    assert_rows_equal(
        jobs.simhash_duplicates(spark, write_input_tables(tmp_path, documents=rows)),
        expected,
    )


@pytest.mark.parametrize("distance", [1, 3])
def test_splitting_oversized_buckets_preserves_groups(spark, distance):
    rows = documents(generate_near_duplicates(5, 120))
    groups = simhash.find_near_duplicate_groups(
        create_docs_df(spark, rows), max_distance=distance, bucket_rows=6
    )
    assert {
        row["doc_id"]: row["component_id"] for row in collect_rows(groups)
    } == reference_groups(rows, distance)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = documents(
        [generate_text(1, 60), generate_text(2, 60), generate_text(1, 60), None, ""]
    )
    rows += [rows[1], document(None, generate_text(1, 60))]
    docs = with_clashing_columns(
        create_docs_df(spark, rows), "fingerprint", "component_id", "leads", "n"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        0,
        1,
        3,
        None,
    ]


def test_different_texts_with_same_doc_id_do_not_merge_groups(spark):
    first, second, third = (generate_text(seed, 60) for seed in range(3))
    rows = [(1, first), (7, first), (7, second), (7, third), (7, third), (8, second)]
    docs = with_clashing_columns(
        create_docs_df(spark, [document(*row) for row in rows]), "fingerprint"
    )
    groups = simhash.find_near_duplicate_groups(docs).select("doc_id", "component_id")
    assert sorted(groups.collect()) == [(1, 1), (7, 1), (7, 7), (7, 7), (7, 7), (8, 7)]
    deduplicated_df = simhash.drop_near_duplicates(docs).select("doc_id", "text")
    assert sorted(deduplicated_df.collect()) == sorted(
        [(1, first), (7, second), (7, third)]
    )
