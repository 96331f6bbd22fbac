"""Physical plans use scans, shuffles and join strategies that scale to large datasets."""

import re

import pytest
from pyspark.sql import functions as F

from millrace.jobs import anonymization, downsampling, history, messages
from millrace.operators import large_groups
from millrace.operators.relational import (
    BROADCAST_BYTES_SETTING,
    prepare_lookup,
    expand_range,
)
from millrace.session import get_shared_dir


@pytest.fixture
def plan_of(capsys, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (anonymization.bin_uniform, 0),
        (anonymization.threshold_delete_mean, 1),
        (downsampling.window_features, 1),
        (downsampling.window_methods, 1),
        (history.series_health, 1),
        (history.state_durations, 1),
        (messages.envelope_decode, 1),
    ],
)
def test_operators_run_in_jvm_and_share_shuffles(spark, plant, plan_of, job, shuffles):
    plan = plan_of(job(spark, plant.path))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("Python|Arrow|SinglePartition|Cartesian|NestedLoop", plan)


def test_time_windows_scan_history_once_after_computing_bounds(
    spark, plant, plan_of, monkeypatch
):
    monkeypatch.setattr(
        large_groups,
        "Ordering",
        lambda *_, **__: pytest.fail("the groups were measured again"),
    )
    assert (
        plan_of(downsampling.time_window(spark, plant.path)).count("FileScan parquet")
        == 1
    )


def test_each_payload_is_parsed_once(spark, plant, plan_of):
    assert plan_of(messages.envelope_decode(spark, plant.path)).count("parseJson") == 1


def test_history_scan_prunes_date_partitions(spark, plant, plan_of):
    filters = re.search(
        r"PartitionFilters: \[(.*?)\]", plan_of(history.history_scan(spark, plant.path))
    ).group(1)
    assert ">= 2024-03-04" in filters and "<= 2024-03-05" in filters


def test_lookup_above_broadcast_threshold_uses_skew_join(spark, configure, plan_of):
    df = spark.range(200_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, -1, id) AS key", "uuid() AS text"
    )
    counts_df = df.groupBy("key").count()
    assert "BroadcastHashJoin" in plan_of(df.join(prepare_lookup(counts_df), "key"))

    configure(
        {
            BROADCAST_BYTES_SETTING: "1000",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    joined_df = df.join(prepare_lookup(counts_df), "key").agg(
        F.max(F.concat("text", "count"))
    )
    joined_df.collect()
    assert "SortMergeJoin(skew=true)" in plan_of(joined_df)


def test_lookup_above_heap_budget_is_shuffled_unless_threshold_is_overridden(
    spark, configure, plan_of
):
    size_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory() // 60
    df = spark.range(10)
    lookup_df = spark.range(size_bytes // 10_000).select(
        "id", F.repeat(F.lit("x"), 10_000).alias("text")
    )
    assert "SortMergeJoin" in plan_of(df.join(prepare_lookup(lookup_df), "id"))

    configure({BROADCAST_BYTES_SETTING: str(2 * size_bytes)})
    assert "BroadcastHashJoin" in plan_of(df.join(prepare_lookup(lookup_df), "id"))


def test_large_gap_fill_is_distributed_across_partitions(spark):
    gap_df = spark.range(1).selectExpr("'device' AS key")
    filled_df = expand_range(gap_df, ["key"], F.lit(0), F.lit(1_999_999), "number")
    partition_sizes = [
        row["count"]
        for row in filled_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2_000_000 and max(partition_sizes) < 500_000


def test_cluster_without_shared_directory_raises_error(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default=None: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(spark)
