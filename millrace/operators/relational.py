"""Join and reshaping helpers shared by the other operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.session import get_driver_heap_bytes, materialize, get_shuffle_partitions

BROADCAST_BYTES_SETTING = "spark.millrace.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024
# The driver stores each broadcast as rows, a hash table and serialized blocks, and a job may hold many at once.
LOOKUPS_PER_DRIVER_HEAP = 64
EXPANSION_CHUNK = 10_000


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialize the small side of a join and broadcast it if its estimated size is within the threshold.

    Larger lookups use a sort-merge join. Materializing makes the lookup a plain scan, so adaptive query
    execution can split skewed join keys, which it cannot do for a join directly on top of an aggregate.
    """
    df = materialize(df)
    return broadcast_if_small(df, df.agg(estimate_lookup_bytes(df)).first()[0] or 0)


def estimate_lookup_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates a lookup's size in bytes."""
    return F.sum(
        F.octet_length(F.struct("*").cast("string")) + 16 * (len(df.columns) + 1)
    )


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Like `prepare_lookup`, for a materialized DataFrame whose `estimate_lookup_bytes` result is already known."""
    return (
        F.broadcast(df)
        if size_bytes <= _get_broadcast_threshold(df.sparkSession)
        else df.hint("merge")
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed JSON, so that they are evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it, but cannot inline generator
    output. Arrays built with higher-order functions should also be added this way before being exploded:
    only then does the explode use code generation and avoid copying the other columns for every element.
    """
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns),
        F.inline(F.array(struct_col)),
    )


def repartition_if_few_splits(
    df: DataFrame, source_df: DataFrame | None = None
) -> DataFrame:
    """Repartition `df` across all cores if `source_df` (default: `df`) has fewer partitions than there are cores.

    Spark sizes input splits by compressed bytes, a poor proxy for parsing cost. Large inputs are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if (source_df or df).rdd.getNumPartitions() < num_cores
        else df
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `version_cols`.

    Spark also applies the rank limit before the shuffle, so each task emits only one row for a hot key.
    """
    newest_first = Window.partitionBy(*key_cols).orderBy(
        *(F.col(name).desc() for name in version_cols)
    )
    return (
        df.withColumn("_rank", F.row_number().over(newest_first))
        .filter("_rank = 1")
        .drop("_rank")
    )


def expand_range(
    df: DataFrame, key_cols: Sequence[str], first: Column, last: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer from `first` to `last` inclusive, stored in `output_col`.

    Ranges are split into chunks and repartitioned, so a very large range neither builds a huge array
    nor runs in a single task.
    """
    chunks = (
        df.filter(first <= last)
        .withColumn("_last", last)
        .withColumn("_from", F.explode(F.sequence(first, last, F.lit(EXPANSION_CHUNK))))
        .repartition(get_shuffle_partitions(df.sparkSession), *key_cols, "_from")
    )
    chunk_end = F.least(F.col("_from") + (EXPANSION_CHUNK - 1), F.col("_last"))
    return chunks.withColumn(
        output_col, F.explode(F.sequence("_from", chunk_end))
    ).drop("_from", "_last")


def _get_broadcast_threshold(spark: SparkSession) -> int:
    configured = spark.conf.get(BROADCAST_BYTES_SETTING, None)
    return int(
        configured
        or min(
            DEFAULT_BROADCAST_BYTES,
            get_driver_heap_bytes(spark) // LOOKUPS_PER_DRIVER_HEAP,
        )
    )
