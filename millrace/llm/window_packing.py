"""Pack documents into context windows with best-fit decreasing, and pad the windows for training.

Documents longer than a window are first split into full-window chunks and a remainder. Chunks are hash-partitioned
into shards, so each shard has the same length distribution as the corpus. A task streams a shard's chunks, longest
first, and assigns each to the open window with the least free space that fits it. Chunks are shuffled once, and the
only prior pass is a count. Compared with packing the whole corpus at once, each shard adds about half a window of
padding.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import floor_div
from millrace.llm import tokens
from millrace.llm.columns import unique_column_name
from millrace.session import materialize_as_table

WINDOW_TOKENS = 4096
PIECES_PER_SHARD = 8192


class WindowCapacityTree:
    """Segment tree that indexes the windows of one shard by free space.

    Leaf r counts the windows with exactly r free tokens, and each internal node holds the sum of its leaves.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._first_leaf)
        self._by_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fit window, opening a new one if none fits. Return the window and offset."""
        if free_space := self._least_room(length):
            window = self._by_room[free_space].pop()
            self._count(free_space, -1)
        else:
            window, free_space = self._opened, self._capacity
            self._opened += 1
        if free_space > length:
            self._by_room[free_space - length].append(window)
            self._count(free_space - length, 1)
        return window, self._capacity - free_space

    def _least_room(self, length: int) -> int | None:
        """Return the smallest free space that fits `length`, or None if no open window fits.

        Searches up and right from the leaf for `length`, then descends to the leftmost non-empty leaf.
        """
        node = self._first_leaf + length
        while not self._counts[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._first_leaf:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        return node - self._first_leaf

    def _count(self, free_space: int, delta: int) -> None:
        node = self._first_leaf + free_space
        while node:
            self._counts[node] += delta
            node //= 2


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = WINDOW_TOKENS
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the ids into full-window chunks and a remainder.

    Returns `doc_id`, `doc_tokens`, `start` (the chunk's token offset in the document), `length` and `ids`, encoded as
    little-endian uint32. Null or empty text yields only `end_id`. Every row is chunked, including duplicates and rows
    with a null id, and other columns are dropped. A task holds all of a document's ids in memory.
    """
    encoded = tokens.encode_token_ids(
        F.col("text"), Path(tokenizer_path).read_text(encoding="utf-8")
    )
    tokenized = docs.select(
        "doc_id", F.concat(encoded, F.lit(tokens.packed([end_id]))).alias("all_ids")
    )
    with_counts = tokenized.withColumn(
        "doc_tokens", floor_div(F.length("all_ids"), tokens.TOKEN_ID_BYTES)
    )
    start = F.col("start")
    doc_tokens = F.col("doc_tokens")
    chunks = with_counts.withColumn(
        "start", F.explode(F.sequence(F.lit(0), doc_tokens - 1, F.lit(capacity)))
    )
    ids = F.substring(
        "all_ids",
        (start * tokens.TOKEN_ID_BYTES + 1).cast("int"),
        capacity * tokens.TOKEN_ID_BYTES,
    )
    return chunks.withColumns(
        {"length": F.least(doc_tokens - start, F.lit(capacity)), "ids": ids}
    ).drop("all_ids")


def pack_windows(
    chunks: DataFrame,
    capacity: int = WINDOW_TOKENS,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Add each chunk's window as `sequence_id` and its `offset` in that window. Chunks are contiguous from offset 0.

    Only `length` is read, and it must be between 1 and `capacity`. Input position determines the shard and breaks
    ties, so duplicate rows are distributed like any others and the same input files produce the same windows.
    """
    indexed = materialize_as_table(
        chunks.select(F.struct("*"), F.monotonically_increasing_id()).toDF(
            "piece", "turn"
        )
    )
    length = F.col("piece.length")
    n_chunks, n_valid = indexed.agg(
        F.count("*"), F.count_if(length.between(1, capacity))
    ).first()
    if n_valid < n_chunks:
        raise ValueError(f"lengths must be from 1 to {capacity}")
    n_shards = max(math.ceil(n_chunks / shard_pieces), 1)

    def assign_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = None
        for batch in batches:
            placements = []
            for shard, size in zip(
                batch["shard"].to_pylist(), batch["piece"].field("length").to_pylist()
            ):
                if shard != current_shard:
                    current_shard = shard
                    tree = WindowCapacityTree(capacity)
                window, offset = tree.place(size)
                placements.append((window * n_shards + shard, offset))
            yield pa.record_batch(
                {
                    "piece": batch["piece"],
                    "place": pa.array(placements, pa.list_(pa.int64())),
                }
            )

    sharded = indexed.withColumn(
        "shard", F.pmod(F.xxhash64("turn"), n_shards)
    ).repartition("shard")
    sorted_chunks = sharded.sortWithinPartitions("shard", length.desc(), "turn")
    packed = sorted_chunks.mapInArrow(
        assign_windows, indexed.select("piece", F.array("turn").alias("place")).schema
    )
    temp_col = unique_column_name(chunks, "_place")
    flattened = packed.select("piece.*", F.col("place").alias(temp_col))
    return flattened.withColumns(
        {"sequence_id": F.col(temp_col)[0], "offset": F.col(temp_col)[1]}
    ).drop(temp_col)


def build_padded_sequences(
    packed_chunks: DataFrame, pad_id: int, capacity: int = WINDOW_TOKENS
) -> DataFrame:
    """Return one row per window: `sequence_id`, `n_tokens`, the `doc_ids` and `offsets` of its chunks, and its `ids`.

    `ids` is right-padded with `pad_id` according to `padding_length`.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    windows = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), chunks.alias("held")
    )
    padding_bytes = padding_length(F.col("n_tokens"), capacity) * tokens.TOKEN_ID_BYTES
    padding = F.substring(F.lit(tokens.packed([pad_id] * capacity)), 1, padding_bytes)
    ids = F.aggregate(
        F.array_append("held.ids", padding), F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    boundaries = F.col("held.doc_id").alias("doc_ids"), F.col("held.offset").alias(
        "offsets"
    )
    return windows.select("sequence_id", "n_tokens", *boundaries, ids.alias("ids"))


def padding_length(n_tokens: Column, capacity: int = WINDOW_TOKENS) -> Column:
    """Return the number of padding tokens a window needs.

    Windows with a power-of-two length are batched with others of the same length, so they need none.
    """
    return (
        F.when(F.bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens).cast("int")
    )
