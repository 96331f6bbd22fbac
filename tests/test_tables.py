"""Tests that table loads are idempotent and atomic."""

import pytest
from pyspark.sql import functions as F

from millrace import cli
from millrace.sinks.tables import Load
from millrace.sinks.topics import from_kafka, to_kafka
from millrace.sources.messages import deduplicate_messages
from millrace.streaming.state import StateStore
from tests.support.compare import assert_rows_equal
from tests.support.faults import SimulatedCrash, stop_before_commit

_DAILY_SCHEMA = "key string, kind string, day int, id int"


def ids(table):
    return sorted(row.id for row in table.read().collect())


def compacted_ids(table):
    table.compact()
    (load,) = table.loads()
    return sorted(
        row.id for row in table.spark.read.parquet(table.folder_of(load)).collect()
    )


def test_duplicate_load_is_skipped(spark, workspace):
    table = workspace.table("numbers")
    for start, load_key in ((0, "a"), (2, "b"), (0, "a")):
        table.write(spark.range(start, start + 2), Load("writer", load_key))
    assert ids(table) == [0, 1, 2, 3]


def test_complete_load_overwrites_only_loads_from_same_writer(spark, workspace):
    table = workspace.table("numbers")
    table.write(spark.range(9, 10), Load("other", "a"))
    for row_id, load_key in ((1, "a"), (2, "b"), (1, "a")):
        table.write(
            spark.range(row_id, row_id + 1), Load("writer", load_key, complete=True)
        )
        assert ids(table) == [row_id, 9]


def test_uncommitted_load_is_not_visible_and_can_be_retried(spark, workspace):
    table = workspace.table("numbers")
    table.write(spark.range(1), Load("writer", "a", complete=True))
    with stop_before_commit(workspace, "numbers"), pytest.raises(SimulatedCrash):
        table.write(spark.range(5, 7), Load("writer", "b", complete=True))
    assert ids(table) == [0]
    table.write(spark.range(5, 7), Load("writer", "b", complete=True))
    assert ids(table) == [5, 6]


def test_empty_partitioned_load_preserves_schema(spark, workspace):
    table = workspace.table("numbers", partition_by=["part"])
    table.write(
        spark.range(0).select(F.lit("1").alias("part"), "id"), Load("writer", "a")
    )
    assert (
        table.read().dtypes == [("part", "string"), ("id", "bigint")]
        and table.read().isEmpty()
    )


def test_upserts_keep_highest_version_before_and_after_compaction(spark, workspace):
    table = workspace.keyed_table("current", key=["key"], version=["version"])
    loads = [
        "('a', 1, 10), ('a', 2, 11), ('b', 5, 12), ('c', 1, 13)",
        "('a', 2, 20), ('b', 4, 21), ('d', 1, 22)",
    ]
    for load_id, values_sql in enumerate(loads):
        table.write(
            spark.sql(f"SELECT * FROM VALUES {values_sql} AS t(key, version, id)"),
            Load("writer", str(load_id)),
        )
    assert ids(table) == [12, 13, 20, 22]
    table.compact()
    assert ids(table) == [12, 13, 20, 22] and len(table.loads()) == 1
    assert table.has(Load("writer", "1"))


def test_compacted_load_contains_full_table_as_plain_parquet(spark, workspace):
    table = workspace.keyed_table("current", key=["key"], partition_by=["kind", "day"])

    def upsert(load_id, *days):
        df = spark.createDataFrame(
            [("k", "a/b [c]", day, 10 * load_id + day) for day in days], _DAILY_SCHEMA
        )
        table.write(df, Load("writer", str(load_id)))

    upsert(1, 1, 2, 3)
    upsert(2, 3, 4)
    assert compacted_ids(table) == ids(table) == [11, 12, 23, 24]
    upsert(3, 1)
    upsert(4, 5)
    upsert(5)
    assert compacted_ids(table) == ids(table) == [12, 23, 24, 31, 45]
    assert table.read().filter("day = 2").collect() == [("k", "a/b [c]", 2, 12)]


def test_compaction_breaks_ties_between_writers_by_latest_load(spark, workspace):
    table = workspace.keyed_table("current", key=["key"])
    for load_id, writer in enumerate(["early", "early", "late"]):
        table.write(
            spark.range(load_id, load_id + 1).withColumn("key", F.lit("k")),
            Load(writer, str(load_id)),
        )
    table.compact()
    assert ids(table) == [2]


def test_unkeyed_table_compaction_preserves_rows_and_load_idempotency(spark, workspace):
    table = workspace.table("numbers")
    for load_ids, expected in (((1, 2), [1, 1, 2, 2]), ((2, 3), [1, 1, 2, 2, 3, 3])):
        for load_id in load_ids:
            table.write(
                spark.range(2).select(F.lit(load_id).alias("id")),
                Load("writer", str(load_id)),
            )
        assert compacted_ids(table) == ids(table) == expected


def test_interrupted_compaction_leaves_table_unchanged(spark, workspace):
    table = workspace.table("numbers", partition_by=["part"])
    for start in (0, 3):
        table.write(
            spark.range(start, start + 3).selectExpr("id", "id div 2 AS part"),
            Load("writer", str(start)),
        )
    with stop_before_commit(workspace, "numbers"), pytest.raises(SimulatedCrash):
        table.compact()
    assert ids(table) == [*range(6)] and len(table.loads()) == 2
    table.compact()
    assert (
        sorted(table.read().collect()) == [(row_id, row_id // 2) for row_id in range(6)]
        and len(table.loads()) == 1
    )


def test_cli_compacts_quarantine_by_writer(spark, workspace, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    for load_id, writer in enumerate("aabb"):
        workspace.quarantine().write(
            spark.range(load_id, load_id + 1), Load(writer, str(load_id))
        )
    assert cli.main(["compact", workspace.root]) == 0
    assert [load.writer for load in workspace.quarantine().loads()] == ["a", "b"]
    assert ids(workspace.quarantine()) == [0, 1, 2, 3]


def test_state_store_drops_only_outdated_versions_from_current_run(spark, tmp_path):
    StateStore(spark, str(tmp_path), 0).save("rows", spark.range(1))
    written_versions = {}
    for batch_id in range(1, 5):
        state = StateStore(spark, str(tmp_path), batch_id, written_versions)
        state.save("rows", state.load("rows").selectExpr("id + 1 AS id"))
        state.drop_outdated()
    assert sorted(
        Load.of_folder(folder.name).key for folder in (tmp_path / "rows").iterdir()
    ) == ["0", "3", "4"]
    assert StateStore(spark, str(tmp_path), 5).load("rows").first().id == 4
    with pytest.raises(RuntimeError, match="lacks the state"):
        StateStore(spark, str(tmp_path), 9).load("rows")


def test_kafka_round_trip_preserves_message_id(spark):
    sent_df = spark.sql(
        "SELECT 77L AS msg_id, 't' AS topic, 'k' AS msg_key, '{}' AS payload"
    )
    kafka_metadata = {
        "partition": F.lit(1),
        "offset": F.explode(F.lit([3, 9])),
        "timestamp": F.now(),
    }
    kafka_df = to_kafka(sent_df).withColumns(
        kafka_metadata | {"value": F.col("value").cast("binary")}
    )
    assert_rows_equal(
        deduplicate_messages(from_kafka(kafka_df)).select(*sent_df.columns), sent_df
    )


def test_external_records_are_deduplicated_by_partition_and_offset_and_ordered_by_timestamp(
    spark,
):
    kafka_metadata = [
        (0, 7, 2),
        (1, 7, 2),
        (512, 7, 2),
        (0, 8, 2),
        (2, 900, 1),
        (1, 7, 2),
        (3, 0, 3),
    ]
    kafka_df = spark.createDataFrame(
        kafka_metadata, "partition int, offset long, millis long"
    ).selectExpr(
        "*",
        "'t' AS topic",
        "binary(NULL) AS key",
        "binary('{}') AS value",
        "timestamp_millis(millis) AS timestamp",
        "cast(NULL AS array<struct<key: string, value: binary>>) AS headers",
    )
    actual_df = (
        deduplicate_messages(from_kafka(kafka_df))
        .orderBy("msg_id", "partition_no")
        .select("partition_no", "record_offset")
    )
    assert actual_df.collect() == [(2, 900), (0, 7), (512, 7), (0, 8), (1, 7), (3, 0)]
