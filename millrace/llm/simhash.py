"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Fingerprints within Hamming distance k match on at least one of any k + 1 disjoint bit blocks, so only those that
share a block value are compared. Oversized buckets are split recursively on the same principle, using the bits
that still vary within the bucket. No matching pair is missed, and comparisons are limited to one small bucket
at a time.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.columns import (
    evaluate_once,
    apply_text_udf,
    unique_column_name,
    with_struct_fields,
)
from millrace.llm.components import (
    connected_components,
    local_connected_components,
    with_min_id,
)
from millrace.operators.relational import union_all
from millrace.session import materialize_as_table

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
MAX_BUCKET_ROWS = 1024
HASH_SEED = 42
_BUCKET_KEY = ["mask", "block"]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash of a text: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased. A text shorter than a shingle forms a single shingle; one with no words gives zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`; `bucket_rows` only affects how
    the work is partitioned. Null and empty texts have fingerprint zero and are matched like any other. Duplicate
    rows get the same result, and different texts that share an id are handled independently. Rows with a null id
    are never matched and get a null `component_id`. A task needs memory of about 30 times the size of its longest
    text.
    """
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "a shingle needs a word, and the distance must be from 0 to 63"
        )
    fingerprints_df = materialize_as_table(
        docs.select(*_id_and_fingerprint_columns(shingle_words))
    )
    distinct_df = materialize_as_table(
        fingerprints_df.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    )
    components_df = connected_components(
        _build_similarity_edges(
            distinct_df.select("fingerprint"), max_distance, bucket_rows
        )
    )
    roots_df = components_df.select(
        F.col("component_id").alias("node"), "component_id"
    ).distinct()
    duplicates_df = with_min_id(
        distinct_df.join(
            components_df.union(roots_df).toDF("fingerprint", "root"),
            "fingerprint",
            "left",
        )
        .filter((F.col("copies") > 1) | F.col("root").isNotNull())
        .select(
            "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
        )
    )
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id"))
    return fingerprints_df.join(duplicates_df, "fingerprint", "left").select(
        "doc_id", "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Deduplicate `docs`, keeping one copy of the document with the minimum id in each near-duplicate group.

    Rows with a null id are kept. An id shared by different texts keeps one row for each of its fingerprints whose
    group has that id as its minimum.
    """
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance).dropna()
    is_canonical = F.bool_or(F.col("doc_id") == F.col("component_id"))
    duplicate_ids_df = materialize_as_table(
        groups_df.groupBy("doc_id")
        .agg(is_canonical.alias("leads"), F.count("*").alias("n"))
        .filter("not leads or n > 1")
    )
    unique_df = docs.join(
        duplicate_ids_df.hint("shuffle_hash"),
        docs.doc_id == duplicate_ids_df.doc_id,
        "left_anti",
    )
    repeated_ids_df = duplicate_ids_df.filter("leads")
    if repeated_ids_df.isEmpty():
        return unique_df
    key_col = unique_column_name(docs, "_key")
    repeated_docs_df = docs.join(
        repeated_ids_df, docs.doc_id == repeated_ids_df.doc_id, "left_semi"
    )
    deduplicated_df = with_struct_fields(
        repeated_docs_df,
        F.struct(F.struct(*_id_and_fingerprint_columns(shingle_words)).alias(key_col)),
    ).dropDuplicates([key_col])
    canonical_keys_df = (
        groups_df.filter("doc_id = component_id")
        .select(F.struct("doc_id", "fingerprint").alias(key_col))
        .distinct()
    )
    return unique_df.union(
        deduplicated_df.join(canonical_keys_df, key_col, "left_semi").drop(key_col)
    )


def _id_and_fingerprint_columns(shingle_words: int) -> list[Column]:
    fingerprint_col = apply_text_udf(
        partial(fingerprint, shingle_words=shingle_words), "long"
    )
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        fingerprint_col.alias("fingerprint"),
    ]


def _build_similarity_edges(
    fingerprints_df: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return edges that connect, directly or transitively, all distinct fingerprints within `max_distance`."""
    num_blocks = max_distance + 1
    masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    members_df = fingerprints_df.withColumn(
        "mask", F.explode(F.lit(np.array(masks, np.uint64).view(np.int64)))
    )
    edge_dfs = []
    while True:
        bucketed_df = members_df.withColumn(
            "block", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        oversized_df = materialize_as_table(
            bucketed_df.groupBy(_BUCKET_KEY)
            .agg(F.count("*").alias("n"), varying_bits.alias("varying"))
            .filter((F.col("n") > bucket_rows) & (F.bit_count("varying") >= num_blocks))
            .select(*_BUCKET_KEY, _refine_bucket_masks(num_blocks).alias("finer"))
        )
        if oversized_df.isEmpty():
            return union_all(
                [*edge_dfs, _verify_candidate_pairs(bucketed_df, max_distance)]
            )
        edge_dfs.append(
            _verify_candidate_pairs(
                materialize_as_table(
                    bucketed_df.join(oversized_df, _BUCKET_KEY, "left_anti")
                ),
                max_distance,
            )
        )
        split_df = bucketed_df.join(oversized_df, _BUCKET_KEY).select(
            "fingerprint", F.explode("finer").alias("mask")
        )
        members_df = materialize_as_table(split_df.distinct())


def _refine_bucket_masks(num_blocks: int) -> Column:
    """Return `num_blocks` masks, each extending the bucket's mask with a disjoint subset of its varying bits."""
    single_bits = F.lit(np.left_shift(np.int64(1), np.arange(64)))
    varying_bits = F.filter(
        single_bits, lambda bit: F.col("varying").bitwiseAND(bit) != 0
    )

    def extend_mask(bits: Column, block: int) -> Column:
        block_bits = F.filter(bits, lambda _, i: i % num_blocks == block)
        return F.aggregate(
            block_bits, F.col("mask"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return evaluate_once(
        varying_bits,
        lambda bits: F.array(
            *(extend_mask(bits, block) for block in range(num_blocks))
        ),
    )


def _verify_candidate_pairs(members_df: DataFrame, max_distance: int) -> DataFrame:
    """Check pairwise Hamming distances in each bucket and link each fingerprint to its local component's minimum."""

    def build_spanning_forests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch.column(0)
            nodes = buckets.flatten().to_numpy()
            offsets = (buckets.offsets.to_numpy() - buckets.offsets[0].as_py()).tolist()
            roots = nodes.copy()
            for start, end in zip(offsets, offsets[1:]):
                fingerprints = nodes[start:end].view(np.uint64)
                left, right = np.nonzero(
                    np.bitwise_count(fingerprints[:, None] ^ fingerprints)
                    <= max_distance
                )
                if len(left) > len(fingerprints):
                    roots[start:end] = nodes[
                        start
                        + local_connected_components(len(fingerprints), left, right)
                    ]
            is_non_root = roots != nodes
            yield pa.record_batch(
                {"node": nodes[is_non_root], "leader": roots[is_non_root]}
            )

    buckets_df = members_df.groupBy(_BUCKET_KEY).agg(
        F.collect_list("fingerprint").alias("members")
    )
    candidate_buckets_df = buckets_df.filter(F.size("members") > 1).select(
        F.sort_array("members")
    )
    return candidate_buckets_df.mapInArrow(
        build_spanning_forests, "node long, leader long"
    )
