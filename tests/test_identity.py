"""Messages are deduplicated at a cost independent of history size, and other producers' records stay distinct."""

import random

import pytest

from millrace.intake import unseen
from millrace.seen import BUCKETS_PER_LOAD, SeenIds, collect_buckets
from millrace.sinks.tables import Load
from millrace.sinks.workspace import Output
from tests.brute_force import topics
from tests.support.ahead import concurrently
from tests.support.compare import collect_rows
from tests.support.faults import find_unneeded_files, unreadable
from tests.support.landing import create_df, local


def get_unseen_ids(workspace, load_key, ids):
    df = create_df(
        workspace.spark, [{"msg_id": msg_id} for msg_id in ids], "msg_id long"
    )
    with unseen(
        df, "msg_id", Output(workspace, Load("consumer", load_key))
    ) as unseen_df:
        return sorted(row["msg_id"] for row in collect_rows(unseen_df))


@concurrently
def test_lookup_of_old_duplicate_reads_only_one_bucket(spark, workspace):
    for load_index in range(5):
        ids = [*range(4096 * load_index, 4096 * (load_index + 1), 2)]
        assert get_unseen_ids(workspace, str(load_index), ids) == ids
    seen_index = SeenIds(spark, f"{workspace.root}/intake/consumer/seen")
    incoming_ids = [4100, 4101, 30_000, 30_001]
    input_files = seen_index.near(
        collect_buckets(spark.createDataFrame(zip(incoming_ids), "_id long"))
    ).inputFiles()
    assert {file.split("/")[-2] for file in input_files} == {"bucket=1"}
    with unreadable(
        find_unneeded_files(local(seen_index.path), lambda row: row["_id"] // 4096 == 1)
    ):
        for _ in range(2):
            assert (
                get_unseen_ids(workspace, "replayed", incoming_ids) == incoming_ids[1:]
            )
        assert get_unseen_ids(workspace, "next", incoming_ids) == []


@concurrently
def test_sparse_and_extreme_ids_are_deduplicated_with_bounded_bucket_count(workspace):
    sparse_ids = [1_700_000_000_000_000 + 5_000_000 * window for window in range(3000)]
    extreme_ids = [-(2**63), -1, 0, 2**63 - 1]
    assert get_unseen_ids(workspace, "few", [*extreme_ids[:2], sparse_ids[7]]) == [
        *extreme_ids[:2],
        sparse_ids[7],
    ]
    assert (
        get_unseen_ids(workspace, "sparse", sparse_ids)
        == sparse_ids[:7] + sparse_ids[8:]
    )
    assert get_unseen_ids(
        workspace, "mixed", [*extreme_ids, sparse_ids[9], sparse_ids[9] + 1]
    ) == [0, sparse_ids[9] + 1, extreme_ids[-1]]
    assert len(list(local(workspace.root).glob("**/bucket=*"))) <= BUCKETS_PER_LOAD + 6
