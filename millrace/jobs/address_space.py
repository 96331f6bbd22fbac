"""Jobs for analyzing exported OPC UA address spaces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.config import Settings
from millrace.jobs.ingest import DISCOVERY
from millrace.operators import hierarchy
from millrace.operators.hierarchy import NODE
from millrace.session import materialize_as_table
from millrace.sources import landed, opcua


def discover_nodes(
    spark: SparkSession, data_dir: str, discovery: Settings = DISCOVERY
) -> DataFrame:
    """Return the variable nodes eligible for subscription, with their browse paths."""
    return opcua.discover(
        landed.read(spark, data_dir, "opcua_nodes"),
        opcua.Discovery.from_config(discovery),
    )


def hierarchy_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes that are unreachable from any root, with the cause for each."""
    return hierarchy.faults(landed.read(spark, data_dir, "opcua_nodes"))


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate variable and change counts per subtree to show which areas and machines generate the load."""
    change_stats_df = (
        landed.read(spark, data_dir, "opcua_changes")
        .groupBy(*NODE)
        .agg(
            F.count_distinct("change_id").alias("n_changes"),
            F.max("source_ts").alias("last_change_ts"),
        )
    )
    nodes_df = (
        landed.read(spark, data_dir, "opcua_nodes")
        .select(
            *NODE,
            "parent_id",
            (F.col("node_class") == "Variable").cast("bigint").alias("n_variables")
        )
        .join(change_stats_df, NODE, "left")
        .fillna({"n_changes": 0})
    )
    aggregations = {"n_variables": F.sum, "n_changes": F.sum, "last_change_ts": F.max}
    rollup_df = hierarchy.trace(materialize_as_table(nodes_df), aggregations)
    return rollup_df.filter("rooted").select(
        *NODE, F.col("depth").cast("int"), *aggregations
    )
