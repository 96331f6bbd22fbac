"""Deduplication of line blocks across documents using pairwise alignment.

A shared rare line is good evidence that two documents overlap, so each document containing it is paired with the
earliest one that does. Each pair is aligned with patience diff, and common blocks are removed from the later
document. Most frequent lines fall inside those blocks; only the remaining ones trigger a second alignment pass,
again against the earliest document containing them. A line shared by n documents therefore produces at most n - 1
pairs, so no frequency cap is needed. Only blocks found by comparing a pair are removed, and the same rule applies
regardless of line frequency.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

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
from millrace.llm.patience import HashedLines, find_aligned_blocks, find_moved_blocks
from millrace.operators.relational import latest_per_key
from millrace.session import materialize_as_table

_FINGERPRINT_SCHEMA = "hashes array<long>, sizes array<int>, n_lines int, anchors array<struct<anchor: long, line: int>>"
_NON_ALNUM_BYTES = bytes(code for code in range(128) if not chr(code).isalnum())
_BLOCK_COLUMNS = ("doc_id", "earlier_id", "first_line", "last_line")
_BLOCK_SCHEMA = pa.schema([(name, pa.int64()) for name in _BLOCK_COLUMNS])
_LINES_PER_GROUP = 1024


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for removing duplicate blocks. Sizes are UTF-8 bytes, excluding non-alphanumeric ASCII.

    A block must have at least `min_block_bytes` (about two words), whether it is aligned, moved or repeated. This
    preserves braces, horizontal rules and short replies no matter how many documents share them. A line is rare,
    and used in the first pairing pass, if it occurs in at most `rare_docs` documents.
    """

    min_block_bytes: int = 12
    rare_docs: int = 16


def remove_repeated_blocks(
    docs: DataFrame, rules: BlockRules = BlockRules()
) -> DataFrame:
    """Remove duplicate blocks from `text` and add `n_lines_removed`, keeping every row of `docs`.

    Texts are split on line feeds, and lines are compared with surrounding whitespace stripped. The document with
    the lower id counts as earlier. An exact copy of an earlier text becomes empty unless it is below the minimum
    block size. Rows with a null text or id are unchanged. Duplicate rows count as one document and get the same
    result. If an id has several distinct texts, only the one with the highest hash is processed.
    """
    removal_col_name = unique_column_name(docs, "_cut")
    fingerprints = _fingerprint_documents(docs, rules)
    removals = (
        _explode_block_lines(_find_duplicate_blocks(fingerprints, rules))
        .groupBy("doc_id")
        .agg(F.collect_set("line").alias("lines"))
        .join(fingerprints.select("doc_id", "text_hash"), "doc_id")
        .select(F.struct("*").alias(removal_col_name))
    )
    removal = F.col(removal_col_name)
    join_condition = (F.col("doc_id") == removal.doc_id) & (
        F.xxhash64("text") == removal.text_hash
    )
    joined = docs.join(
        materialize_as_table(removals).hint("shuffle_hash"), join_condition, "left"
    )
    text = F.when(removal.isNull(), F.col("text")).otherwise(
        _remove_lines(F.col("text"), removal.lines)
    )
    return joined.withColumns(
        {"text": text, "n_lines_removed": F.zeroifnull(F.array_size(removal.lines))}
    ).drop(removal_col_name)


def find_repeated_blocks(
    docs: DataFrame, rules: BlockRules = BlockRules()
) -> DataFrame:
    """Return the blocks that `remove_repeated_blocks` removes, with the earlier document each one duplicates.

    The columns are `doc_id`, `earlier_id`, and the zero-based `first_line` and `last_line`.
    """
    return _find_duplicate_blocks(_fingerprint_documents(docs, rules), rules)


def outline(text: bytes, min_block_bytes: int) -> tuple:
    """Fingerprint a text as its line hashes, line sizes, line count, and the first line number of each anchor.

    An anchor is the hash of a line, extended with the following lines if needed to reach `min_block_bytes`.
    Anchors and lines use different hash functions, so removing a line by mistake requires two collisions.
    """
    lines = [line.strip() for line in text.split(b"\n")]
    sizes = [len(line.translate(None, _NON_ALNUM_BYTES)) for line in lines]
    content_positions = [pos for pos, size in enumerate(sizes) if size]
    content_lines = [lines[pos] for pos in content_positions]
    anchors: dict[int, int] = {}
    end = window_size = 0
    for start, pos in enumerate(content_positions):
        while end < len(content_positions) and (
            window_size < min_block_bytes or end == start
        ):
            window_size = window_size + sizes[content_positions[end]]
            end = end + 1
        if window_size < min_block_bytes:
            break
        anchors.setdefault(
            xxhash.xxh3_64_intdigest(b"\n".join(content_lines[start:end])) - 2**63, pos
        )
        window_size -= sizes[pos]
    return (
        [xxhash.xxh64_intdigest(line) - 2**63 for line in lines],
        sizes,
        len(lines),
        list(anchors.items()),
    )


def find_blocks_to_delete(
    later: HashedLines, earlier: HashedLines, rules: BlockRules
) -> list[range]:
    aligned = [
        block
        for block in find_aligned_blocks(later, earlier)
        if later.size_of(block) >= rules.min_block_bytes
    ]
    moved = find_moved_blocks(
        later, earlier, {pos for block in aligned for pos in block}
    )
    return aligned + [
        block for block in moved if later.size_of(block) >= rules.min_block_bytes
    ]


def _fingerprint_documents(docs: DataFrame, rules: BlockRules) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")
    ).dropna()
    fingerprints = with_struct_fields(
        texts,
        apply_text_udf(
            partial(outline, min_block_bytes=rules.min_block_bytes), _FINGERPRINT_SCHEMA
        ),
    )
    return materialize_as_table(
        latest_per_key(fingerprints.drop("text"), ["doc_id"], ["text_hash"])
    )


def _find_duplicate_blocks(fingerprints: DataFrame, rules: BlockRules) -> DataFrame:
    anchors = fingerprints.select("doc_id", "n_lines", F.inline("anchors"))
    first_occurrences = materialize_as_table(
        anchors.groupBy("anchor")
        .agg(
            F.count("*").alias("holders"),
            F.min("doc_id").alias("earlier_id"),
            F.min_by("n_lines", "doc_id").alias("earlier_lines"),
        )
        .filter("holders > 1")
    )
    candidates = materialize_as_table(
        anchors.join(first_occurrences, "anchor")
        .filter("doc_id > earlier_id")
        .drop("anchor")
    )
    is_rare = F.col("holders") <= rules.rare_docs
    rare_line_blocks = materialize_as_table(
        _align_candidate_pairs(candidates.filter(is_rare), fingerprints, rules)
    )
    remaining_candidates = candidates.filter(~is_rare).join(
        _explode_block_lines(rare_line_blocks), ["doc_id", "line"], "left_anti"
    )
    return rare_line_blocks.union(
        _align_candidate_pairs(remaining_candidates, fingerprints, rules)
    )


def _align_candidate_pairs(
    candidates: DataFrame, fingerprints: DataFrame, rules: BlockRules
) -> DataFrame:
    """Align each distinct document pair in `candidates` once and return the duplicate blocks."""

    def align_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_rows = []
            for i in range(len(batch)):
                (group,) = batch.slice(i, 1).to_pylist()
                longer_doc = group["host"], HashedLines(group["hashes"], group["sizes"])
                for shorter_doc in group["guests"]:
                    pair = [
                        longer_doc,
                        (
                            shorter_doc["guest"],
                            HashedLines(shorter_doc["hashes"], shorter_doc["sizes"]),
                        ),
                    ]
                    (earlier_id, earlier), (doc_id, later) = sorted(
                        pair, key=lambda doc: doc[0]
                    )
                    blocks = find_blocks_to_delete(later, earlier, rules)
                    block_rows += [
                        (doc_id, earlier_id, block[0], block[-1]) for block in blocks
                    ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(block_rows, pa.struct(_BLOCK_SCHEMA))
            )

    return _group_pairs_by_longer_doc(candidates, fingerprints).mapInArrow(
        align_groups, ", ".join(f"{name} long" for name in _BLOCK_COLUMNS)
    )


def _group_pairs_by_longer_doc(
    candidates: DataFrame, fingerprints: DataFrame
) -> DataFrame:
    """Group pairs by their longer document (`host`), collecting the shorter ones (`guests`), with line data for both.

    A document with many pairs is salted into several groups, each with about as many lines from shorter documents
    as it has itself. This keeps rows small and avoids shuffling a copy of the long document for every pair.
    """
    pair_docs = [
        F.struct(F.col(line_count_col).alias("lines"), F.col(id_col).alias("id"))
        for id_col, line_count_col in (
            ("doc_id", "n_lines"),
            ("earlier_id", "earlier_lines"),
        )
    ]
    longer_doc = F.greatest(*pair_docs)
    shorter_doc = F.least(*pair_docs)
    load = shorter_doc.lines / F.greatest(longer_doc.lines, F.lit(_LINES_PER_GROUP))
    pairs = candidates.select(
        longer_doc.id.alias("host"), shorter_doc.id.alias("guest"), load.alias("load")
    ).distinct()
    skewed_docs = materialize_as_table(
        pairs.groupBy("host")
        .agg(F.ceil(F.sum("load")).alias("groups"))
        .filter("groups > 1")
    )
    doc_lines = fingerprints.select("doc_id", "hashes", "sizes")
    return (
        pairs.join(skewed_docs, "host", "left")
        .join(doc_lines.withColumnRenamed("doc_id", "guest"), "guest")
        .groupBy(
            "host",
            F.pmod(F.xxhash64("guest"), F.coalesce("groups", F.lit(1))).alias("group"),
        )
        .agg(F.collect_list(F.struct("guest", "hashes", "sizes")).alias("guests"))
        .join(doc_lines.withColumnRenamed("doc_id", "host"), "host")
    )


def _explode_block_lines(blocks: DataFrame) -> DataFrame:
    return blocks.select(
        "doc_id",
        F.explode(F.sequence("first_line", "last_line").cast("array<int>")).alias(
            "line"
        ),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return evaluate_once(F.split(text, "\n"), join_remaining_lines)
