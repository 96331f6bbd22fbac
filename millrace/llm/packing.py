"""Best-fit decreasing packing of documents into training sequences, splitting only those longer than a sequence.

Packing is global rather than per shard. Spark sorts and indexes the chunks, a plan is computed from their length
histogram, and a join with the plan assigns each chunk its sequence and offset.
"""

from collections import Counter
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import tokens
from millrace.llm.best_fit import PlacementStep, best_fit_decreasing
from millrace.llm.columns import unique_column_name
from millrace.session import materialize_as_table

SEQUENCE_TOKENS = 4096
# monotonically_increasing_id() stores the row index in its lower 33 bits and the partition id in the upper bits.
_PARTITION_BIT = 33


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it into chunks of `capacity` tokens plus any remainder.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset), `length` and `ids` (little-endian
    uint32). A null or empty text yields only `eos_id`. Every row is chunked, including duplicates and rows with a
    null id. The file at `tokenizer_path` is read on the driver and shipped to executors with the tasks.
    """
    text_ids = tokens.encode_token_ids(
        F.col("text"), Path(tokenizer_path).read_text(encoding="utf-8")
    )
    tokenized = docs.select(
        "doc_id", F.concat(text_ids, F.lit(tokens.packed([eos_id]))).alias("whole")
    )
    chunk_bytes = capacity * tokens.TOKEN_ID_BYTES
    chunk_index = F.col("piece")
    exploded = tokenized.withColumn(
        "piece",
        F.explode(
            F.sequence(F.lit(0), ((F.length("whole") - 1) / chunk_bytes).cast("int"))
        ),
    )
    ids = F.substring("whole", chunk_index * chunk_bytes + 1, chunk_bytes)
    start = chunk_index.cast("long") * capacity
    length = (F.length(ids) / tokens.TOKEN_ID_BYTES).cast("long")
    return exploded.select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        ids.alias("ids"),
    )


def pack(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk a zero-based `sequence_id` and an `offset` within it. Sequences are contiguous from 0.

    Ties on `length` are broken by `doc_id` and `piece`, so the result does not depend on the partitioning.
    Duplicate rows are each packed separately.
    """
    spark = chunks.sparkSession
    key_col_name = unique_column_name(chunks, "_key")
    placement_col_name = unique_column_name(chunks, "_place")
    keyed_chunks = materialize_as_table(
        chunks.withColumn(key_col_name, F.monotonically_increasing_id())
    )
    sorted_chunks = materialize_as_table(
        keyed_chunks.orderBy(F.desc("length"), "doc_id", "piece", key_col_name).select(
            F.col(key_col_name).alias("key"),
            "length",
            F.spark_partition_id().alias("part"),
            (F.monotonically_increasing_id() % (1 << _PARTITION_BIT)).alias("row"),
        )
    )
    histogram, partition_sizes = Counter(), Counter()
    # Sorted partitions hold disjoint length ranges, so this collects fewer rows than partitions + distinct lengths.
    for partition_id, length, count in (
        sorted_chunks.groupBy("part", "length").count().collect()
    ):
        histogram[length] += count
        partition_sizes[partition_id] += count
    partition_ids = sorted(partition_sizes)
    partition_offsets = list(
        zip(
            partition_ids,
            accumulate(
                (partition_sizes[partition_id] for partition_id in partition_ids),
                initial=0,
            ),
        )
    )
    global_index = F.col("part_start") + F.col("row")
    index_in_step = global_index - F.col("first_item")
    sequence_id = F.col("first_bin") + F.call_function(
        "div", index_in_step, F.col("per_bin")
    )
    offset = F.col("first_offset") + index_in_step % F.col("per_bin") * F.col("length")
    placements = (
        sorted_chunks.join(
            _create_broadcast_df(spark, partition_offsets, ("part", "part_start")),
            "part",
        )
        .join(
            _create_broadcast_df(
                spark, best_fit_decreasing(histogram, capacity), PlacementStep._fields
            ),
            "length",
        )
        .filter(global_index.between(F.col("first_item"), F.col("last_item")))
        .select(
            F.col("key").alias(key_col_name),
            F.struct(sequence_id.alias("sequence_id"), offset.alias("offset")).alias(
                placement_col_name
            ),
        )
    )
    packed_chunks = keyed_chunks.join(placements.hint("shuffle_hash"), key_col_name)
    return packed_chunks.withColumns(
        {name: F.col(placement_col_name)[name] for name in ("sequence_id", "offset")}
    ).drop(key_col_name, placement_col_name)


def build_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Assemble training sequences: `sequence_id`, unpadded `ids`, and `doc_ids` and `offsets` for attention masks."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _create_broadcast_df(
    spark: SparkSession, rows: list[tuple], column_names: tuple[str, ...]
) -> DataFrame:
    records = pa.array(rows, pa.struct([(name, pa.int64()) for name in column_names]))
    return F.broadcast(spark.createDataFrame(pa.Table.from_struct_array(records)))
