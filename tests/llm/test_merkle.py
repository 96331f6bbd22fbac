"""Test that manifests match the reference for every tree shape and that verification flags exactly the changed rows."""

import pytest

from millrace.llm import jobs
from millrace.llm.merkle import Layout, verify_against_manifest, build_manifest
from tests.llm import plain_merkle
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    document,
    documents,
    write_input_tables,
    sample_rows,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal, collect_rows


def entries(rows, fanout=2):
    return [entry for _, entry in plain_merkle.manifest(rows, fanout)]


def test_job_matches_reference_on_edge_case_rows(spark, tmp_path):
    rows = (
        sample_rows("documents")
        + documents([*EDGE_CASE_TEXTS, "x" * 2**22], -30)
        + documents(["filler"] * 500, 10**12)
    )
    rows += [
        document(7, "other shard", lang)
        for lang in (None, None, "", "Z", "é", "￿", "😀")
    ]
    rows += [
        rows[0],
        rows[0],
        rows[1] | {"text": "same id"},
        dict.fromkeys(rows[0]),
        document(None, "-", source="1:-"),
    ]
    assert_rows_equal(
        jobs.dataset_manifest(spark, write_input_tables(tmp_path, documents=rows)),
        entries(rows),
    )


@pytest.mark.parametrize("fanout, tile_nodes", [(2, 4), (3, 9), (5, 2)])
def test_manifest_matches_reference_across_tree_widths_tiles_and_partitions(
    spark, configure, fanout, tile_nodes
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        document(n % 7, "text", f"width {width}")
        for width in range(1, 29)
        for n in range(width)
    ]
    docs_df = with_clashing_columns(
        create_docs_df(spark, rows), "tree", "key", "node", "position", "leaf", "root"
    )
    assert_rows_equal(
        build_manifest(docs_df, Layout(fanout=fanout, tile_nodes=tile_nodes)),
        entries(rows, fanout),
    )


def test_single_row_leaf_hash_equals_root(spark):
    (entry,) = collect_rows(build_manifest(create_docs_df(spark, documents(["only"]))))
    assert entry["leaf"] == entry["subroot"] == entry["root"] and entry["proof"] == []


def test_verification_detects_changed_moved_and_missing_rows(spark):
    rows = [
        *documents(["a", "b", "c", None, "e", "f"]),
        document(5, "same id"),
        document(None, "no id"),
    ]
    changed_rows = [
        rows[1] | {"text": "B"},
        rows[2] | {"lang": "de"},
        rows[3] | {"text": ""},
    ]
    modified_df = with_clashing_columns(
        create_docs_df(spark, [rows[0], rows[0], *changed_rows, *rows[5:]]),
        "leaf",
        "key",
    )
    manifest_df = with_clashing_columns(
        build_manifest(create_docs_df(spark, rows)), "_change", "verified"
    )
    result = collect_rows(verify_against_manifest(modified_df, manifest_df))

    failed = {row["doc_id"]: row for row in result if not row["verified"]}
    assert (
        len(result) == len(rows)
        and sorted(failed) == [1, 2, 3, 4]
        and failed[4]["folded_root"] is None
    )
    for row in changed_rows:
        entry = failed[row["doc_id"]]
        assert entry["folded_root"] == plain_merkle.fold(
            plain_merkle.leaf(row), entry["proof"]
        )
