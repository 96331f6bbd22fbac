"""Word and subword vocabulary for a language model, built from corpus-wide counts. It can encode any text."""

from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import materialize_as_table

NUM_NIBBLE_TOKENS = 16
_MAX_WORD_BYTES = 64
_MAX_SUBWORD_BYTES = 4
_SEGMENT_LENGTH = 256
_MAX_BATCH_BYTES = 8 * 1024 * 1024


class Vocabulary:
    """Tokenizer that splits text on ASCII whitespace, appends a space to each word and splits it into `pieces`.

    Words are not normalized. Piece ids start at `NUM_NIBBLE_TOKENS`. A byte that no piece covers falls back to two
    lower ids, one per nibble, so distinct words always have distinct encodings. Long words are tokenized in
    256-byte segments, and no piece crosses a segment boundary.
    """

    def __init__(self, counts: Mapping[bytes, int]):
        self.pieces = list(counts)
        self.counts = np.array([1] * NUM_NIBBLE_TOKENS + list(counts.values()))
        self._sizes = np.array([1] * NUM_NIBBLE_TOKENS + list(map(len, counts)))

    def read(self, text: bytes) -> np.ndarray:
        """Encode a text as token ids, using greedy longest-match from left to right."""
        return self.read_many(pa.array([text], pa.binary())).values.to_numpy()

    def read_many(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Apply `read` to a batch of non-null texts. Each distinct word is tokenized only once."""
        words_by_text = _split_words(texts)
        words = words_by_text.values.dictionary_encode()
        ids_by_word = self._cut(_append_word_delimiter(words.dictionary)).take(
            words.indices
        )
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words_by_text.offsets), ids_by_word.values
        )

    def _cut(self, words: pa.BinaryArray) -> pa.ListArray:
        """Tokenize words. Each iteration matches one piece in every segment, so even huge words need few iterations."""
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), b"")[
            0
        ].as_py()
        byte_values = np.frombuffer(joined, np.uint8)
        word_offsets = np.append(0, np.cumsum(pc.binary_length(words).to_numpy()))
        split_points = (
            np.arange(*word_offsets[i : i + 2], _SEGMENT_LENGTH)
            for i in np.flatnonzero(np.diff(word_offsets) > _SEGMENT_LENGTH)
        )
        segment_offsets = np.sort(
            np.concatenate([word_offsets, *split_points]), kind="stable"
        )
        id_by_position = np.full(len(byte_values), -1, np.int32)
        starts = segment_offsets[:-1]
        ends = segment_offsets[1:]
        while len(active := np.flatnonzero(starts < ends)):
            starts = starts.take(active)
            ends = ends.take(active)
            id_by_position[starts] = matched_ids = self._longest_pieces(
                byte_values, starts, ends
            )
            starts += self._sizes.take(matched_ids)
        positions = np.flatnonzero(id_by_position >= 0)
        ids = id_by_position.take(positions).astype("<u2")
        unmatched = np.flatnonzero(ids == 0)
        ids[unmatched], low_nibbles = np.divmod(
            byte_values.take(positions.take(unmatched)), NUM_NIBBLE_TOKENS
        )
        offsets = np.searchsorted(
            np.insert(positions, unmatched, positions.take(unmatched)), word_offsets
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.insert(ids, unmatched + 1, low_nibbles)
        )

    def _longest_pieces(
        self, byte_values: np.ndarray, positions: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the id of the longest piece at each position, or 0 if none, using a vectorized trie traversal."""
        children, longest_match = self._trie
        indices, nodes, deepest_nodes = (
            np.arange(len(positions)),
            0,
            np.zeros(len(positions), np.int32),
        )
        while len(indices):
            nodes = children.take(
                nodes * 256 + byte_values.take(positions, mode="clip").astype(np.intp)
            )
            active = np.flatnonzero((nodes > 0) & (positions < ends))
            indices, nodes, positions, ends = (
                values.take(active) for values in (indices, nodes, positions + 1, ends)
            )
            deepest_nodes[indices] = nodes
        return longest_match.take(deepest_nodes)

    @cached_property
    def _trie(self) -> tuple[np.ndarray, np.ndarray]:
        """Trie tables with one row per piece prefix: its children by next byte, and the longest piece it starts with."""
        ids = {
            piece: token_id
            for token_id, piece in enumerate(self.pieces, NUM_NIBBLE_TOKENS)
        }
        prefixes = sorted(
            {piece[: end + 1] for piece in ids for end in range(len(piece))}
        )
        nodes = {prefix: node for node, prefix in enumerate([b"", *prefixes])}
        children = np.zeros((len(nodes), 256), np.int32)
        longest_match = np.zeros(len(nodes), np.int32)
        for node, prefix in enumerate(prefixes, 1):
            parent = nodes[prefix[:-1]]
            children[parent, prefix[-1]], longest_match[node] = node, ids.get(
                prefix, longest_match[parent]
            )
        return children, longest_match


def iter_text_batches(texts: pa.BinaryArray) -> Iterator[pa.BinaryArray]:
    """Yield batches of a few megabytes without splitting any text. Nulls become empty texts."""
    texts = texts.fill_null(b"")
    batch_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _MAX_BATCH_BYTES
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(batch_ids)) + 1, len(texts)]
    ):
        yield texts[start:end].cast(pa.binary())


def build_vocabulary(docs: DataFrame, vocab_size: int) -> Vocabulary:
    """Build a vocabulary of at most `vocab_size` ids.

    Up to half go to the most frequent words, and the rest to the most frequent subwords of all other words. Ties
    are broken lexicographically. Words that occur only once or are very long contribute only subwords.
    """
    partial_counts = docs.select(F.col("text").cast("binary")).mapInArrow(
        _count_words, "piece binary, n long"
    )
    word_counts = materialize_as_table(
        partial_counts.filter(F.length("piece") > 0)
        .groupBy("piece")
        .agg(F.sum("n").alias("n"))
    )
    is_eligible = (F.col("n") > 1) & (F.length("piece") <= _MAX_WORD_BYTES + 1)
    top_words = _collect_most_frequent(
        word_counts.filter(is_eligible), (vocab_size - NUM_NIBBLE_TOKENS) // 2
    )
    top_words_df = F.broadcast(
        docs.sparkSession.createDataFrame(
            pa.table({"piece": pa.array(top_words, pa.binary())})
        )
    )
    subword_counts = word_counts.join(top_words_df, "piece", "left_anti").mapInArrow(
        _count_subwords, "piece binary, n long"
    )
    subword_counts = (
        subword_counts.groupBy("piece")
        .agg(F.sum("n").alias("n"))
        .join(top_words_df, "piece", "left_anti")
    )
    return Vocabulary(
        top_words
        | _collect_most_frequent(
            subword_counts, vocab_size - NUM_NIBBLE_TOKENS - len(top_words)
        )
    )


def _collect_most_frequent(counts: DataFrame, limit: int) -> dict[bytes, int]:
    top_rows = materialize_as_table(
        counts.orderBy(F.desc("n"), "piece").limit(limit)
    ).collect()
    return {
        bytes(piece): n
        for piece, n in sorted(top_rows, key=lambda row: (-row.n, row.piece))
    }


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_text_batches(batch.column(0)):
            words, counts = pc.value_counts(_split_words(texts).values).flatten()
            yield pa.record_batch({"piece": _append_word_delimiter(words), "n": counts})


def _split_words(texts: pa.BinaryArray) -> pa.ListArray:
    """Split each text on ASCII whitespace. Leading or trailing whitespace produces an empty word."""
    return pc.ascii_split_whitespace(texts.view(pa.string())).view(
        pa.list_(pa.binary())
    )


def _append_word_delimiter(words: pa.BinaryArray) -> pa.BinaryArray:
    return pc.if_else(
        pc.equal(words, b""), words, pc.binary_join_element_wise(words, b" ", b"")
    )


def _count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the byte n-grams of up to `_MAX_SUBWORD_BYTES` bytes within words, weighted by word frequency."""
    for batch in batches:
        words = batch["piece"].to_pylist()
        byte_values = np.frombuffer(b"".join(words), np.uint8)
        weights = np.repeat(batch["n"].to_numpy(), list(map(len, words)))
        ends = np.arange(len(byte_values))
        codes = np.zeros(len(byte_values), np.int64)
        for length in range(1, _MAX_SUBWORD_BYTES + 1):
            codes = codes << 8 | byte_values[ends]
            ngrams = pa.table({"code": codes, "n": weights[ends]})
            ngram_counts = ngrams.group_by("code", use_threads=False).aggregate(
                [("n", "sum")]
            )
            subwords = pa.array(
                [
                    code.to_bytes(length)
                    for code in ngram_counts["code"].to_numpy().tolist()
                ],
                pa.binary(),
            )
            yield pa.record_batch(
                {"piece": subwords, "n": ngram_counts["n_sum"].combine_chunks()}
            )
            within_word = byte_values[ends] != ord(" ")
            ends = ends[within_word] + 1
            codes = codes[within_word]
