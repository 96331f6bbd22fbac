"""Connected components of an edge list, computed either on the cluster or within a task for one bounded bucket."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.session import materialize_as_table


def connected_components(links: DataFrame) -> DataFrame:
    """Return `node` and `component_id`, the minimum reachable node, for every node except each component's minimum.

    `links` has two integer columns. Edge direction, duplicates, self-loops and edges with a null endpoint are ignored.

    Each node takes its smallest neighbour as its parent. Every iteration redirects parent edges to the grandparent
    and all other edges to the parents of their endpoints, until only star graphs remain. Path lengths halve in each
    iteration. To handle skew, a high-degree node's edges are aggregated before the shuffle, and joins run between
    materialized tables, which lets Spark split skewed partitions.
    """
    src, dst = (links[name] for name in links.columns)
    edges = _materialize_edges(links, src, dst, F.lit(True))
    while True:
        parents = materialize_as_table(
            edges.groupBy("node").agg(F.min("lower").alias("parent"))
        )
        joined_df = edges.join(parents, "node").join(
            parents.toDF("lower", "above"), "lower", "left"
        )
        is_parent_edge = F.col("lower") == F.col("parent")
        new_src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        edges = _materialize_edges(
            joined_df,
            new_src,
            F.coalesce("above", "lower"),
            ~is_parent_edge | F.col("above").isNotNull(),
        )
        if edges.filter("moved").isEmpty():
            return parents.toDF("node", "component_id")


def with_min_id(members: DataFrame) -> DataFrame:
    """Add `least`, the minimum `first_id` among members with the same `root`. The `root` key may be heavily skewed."""
    members = materialize_as_table(members)
    return members.join(
        materialize_as_table(
            members.groupBy("root").agg(F.min("first_id").alias("least"))
        ),
        "root",
    )


def _materialize_edges(
    df: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("lower")
    return materialize_as_table(
        df.filter(src != dst).groupBy(*endpoints).agg(F.bool_or(moved).alias("moved"))
    )


def local_connected_components(
    size: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return, for each index below `size`, the minimum index reachable through the edges (`left[i]`, `right[i]`).

    Emitting these labels instead of the edges limits a task's output to one row per node and preserves connectivity.
    """
    labels = np.arange(size)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, next_labels := labels[labels]):
            labels = next_labels
        is_unmerged = labels[left] != labels[right]
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
    return labels
