"""Document scoring by masked pseudo-likelihood, using a bidirectional window network trained on the corpus.

Training masks every token of every distinct text once. Blocks of token ids are hash-partitioned into phases,
and each phase into shards of bounded size. Every shard trains a replica of the network, and Spark averages the
replicas before the next phase. Scoring masks every token in turn and sums the log-probabilities. The training corpus
is scored from the same blocks, so its texts are tokenized only once and duplicates are scored only once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.columns import with_struct_fields
from millrace.llm.vocabulary import (
    NUM_NIBBLE_TOKENS,
    Vocabulary,
    build_vocabulary,
    iter_text_batches,
)
from millrace.llm.window_network import Architecture, WindowNetwork
from millrace.session import materialize_as_table

_SCORE_SCHEMA = (
    "n_tokens long, n_unknown long, log_likelihood double, pseudo_perplexity double"
)
_BLOCK_TYPE = pa.struct(
    [
        ("digest", pa.binary()),
        ("key", pa.int64()),
        ("n", pa.int64()),
        ("ids", pa.binary()),
    ]
)
_WINDOWS_PER_BLOCK = 1024
_BLOCKS_PER_BATCH = 256
_MIN_BATCH_SIZE = 32
# Weight updates are summed as integer multiples of this unit, so the model does not depend on summation order.
_WEIGHT_UNIT = 2.0**-24


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each shard has about `shard_windows` windows and trains in up to `steps` batches."""

    architecture: Architecture = Architecture()
    phases: int = 4
    shard_windows: int = 1_000_000
    steps: int = 250
    learning_rate: float = 0.02
    seed: int = 0

    def __post_init__(self):
        if not NUM_NIBBLE_TOKENS < self.architecture.tokens < 2**16:
            raise ValueError(
                f"the vocabulary must have more than {NUM_NIBBLE_TOKENS} ids, which must fit in 16 bits"
            )


@dataclass(frozen=True)
class MaskedLanguageModel:
    vocabulary: Vocabulary
    network: WindowNetwork

    def score(self, texts: pa.BinaryArray) -> pa.StructArray:
        """Compute the `score_documents` metrics. Texts are concatenated, with padding between them, for inference."""
        architecture = self.network.architecture
        tokenized = self.vocabulary.read_many(texts)
        ids = tokenized.values.to_numpy()
        n_tokens = tokenized.value_lengths().to_numpy().astype(np.int64)
        text_indices = np.repeat(np.arange(len(texts)), n_tokens)
        positions = np.arange(len(ids)) + architecture.reach * text_indices
        padded_ids = np.full(
            len(ids) + architecture.reach * len(texts), architecture.tokens, ids.dtype
        )
        padded_ids[positions] = ids
        token_log_probs = self.network.log_probabilities(
            architecture.windows(padded_ids, positions)
        )
        log_likelihoods = np.bincount(text_indices, token_log_probs, len(texts)).astype(
            float
        )
        metrics = {
            "n_tokens": n_tokens,
            "n_unknown": np.bincount(
                text_indices[ids < NUM_NIBBLE_TOKENS], minlength=len(texts)
            ),
            "log_likelihood": log_likelihoods,
            "pseudo_perplexity": pa.array(
                np.exp(-log_likelihoods / np.maximum(n_tokens, 1)), mask=n_tokens == 0
            ),
        }
        return pa.record_batch(metrics).to_struct_array()


def score_documents(
    docs: DataFrame, model: MaskedLanguageModel | None = None
) -> DataFrame:
    """Add `n_tokens`, `n_unknown`, `log_likelihood` and `pseudo_perplexity` to `docs`.

    If `model` is omitted, one is trained on `docs`. `log_likelihood` is the sum, over all tokens, of the natural log
    of the token's probability given its left and right context. `pseudo_perplexity` is the exponential of the
    negated mean; lower values mean the text is more similar to the corpus. Tokens are words and subwords.
    `n_unknown` counts the nibble tokens that encode out-of-vocabulary bytes, which are predicted like any other token.

    Null and empty texts have a `log_likelihood` of zero and a null perplexity. Every row is scored, including
    duplicates and rows without an id. A task needs about twenty times the size of its longest text in memory.
    """
    model = model or train_model(docs)

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            model.score(texts)
            for batch in batches
            for texts in iter_text_batches(batch)
        )

    return with_struct_fields(
        docs, F.arrow_udf(score_batches, _SCORE_SCHEMA)(F.col("text").cast("binary"))
    )


def score_corpus(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on `docs` and return each row's `doc_id` and metrics. Cheaper than `score_documents` for the same metrics."""
    model, blocks_df = _train_model_with_blocks(docs, config)
    network = model.network

    def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            sub_batch
            for batch in batches
            for sub_batch in pa.table(batch).to_batches(_BLOCKS_PER_BATCH)
        ):
            windows, sizes = (
                _build_context_windows(
                    sub_batch["ids"].to_pylist(), network.architecture
                ),
                sub_batch["n"].to_numpy(),
            )
            token_metrics = {
                "n_unknown": windows[:, 0] < NUM_NIBBLE_TOKENS,
                "log_likelihood": network.log_probabilities(windows),
            }
            block_metrics = {
                name: np.add.reduceat(values, np.cumsum(sizes) - sizes)
                for name, values in token_metrics.items()
            }
            yield pa.record_batch(
                {"digest": sub_batch["digest"], "n_tokens": sizes, **block_metrics}
            )

    block_scores_df = blocks_df.mapInArrow(
        score_blocks,
        "digest binary, n_tokens long, n_unknown long, log_likelihood double",
    )
    metric_cols = block_scores_df.columns[1:]
    text_scores_df = materialize_as_table(
        block_scores_df.groupBy("digest")
        .sum(*metric_cols)
        .toDF(*block_scores_df.columns)
    )
    doc_scores_df = (
        docs.select("doc_id", _text_digest())
        .join(text_scores_df.hint("shuffle_hash"), "digest", "left")
        .fillna(0, metric_cols)
    )
    perplexity = F.exp(F.try_divide(-F.col("log_likelihood"), "n_tokens"))
    return doc_scores_df.select(
        "doc_id", *metric_cols, perplexity.alias("pseudo_perplexity")
    )


def train_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> MaskedLanguageModel:
    """Train a model on all texts. The result is deterministic regardless of partitioning and task retries."""
    return _train_model_with_blocks(docs, config)[0]


def _train_model_with_blocks(
    docs: DataFrame, config: TrainingConfig
) -> tuple[MaskedLanguageModel, DataFrame]:
    """Return the trained model and the materialized `_build_token_blocks` output it was trained on."""
    architecture = config.architecture
    vocabulary = build_vocabulary(docs, architecture.tokens)
    counts = np.pad(
        vocabulary.counts, (0, architecture.tokens - len(vocabulary.counts))
    )
    network = WindowNetwork.untrained(architecture, counts, config.seed)
    blocks_df = materialize_as_table(_build_token_blocks(docs, vocabulary, config))
    for phase, num_windows in sorted(blocks_df.groupBy("phase").sum("n").collect()):
        network = _train_and_average_shards(
            blocks_df.filter(F.col("phase") == phase), num_windows, network, config
        )
    return MaskedLanguageModel(vocabulary, network), blocks_df


def _text_digest() -> Column:
    return F.unhex(F.md5("text")).alias("digest")


def _build_token_blocks(
    docs: DataFrame, vocabulary: Vocabulary, config: TrainingConfig
) -> DataFrame:
    """Split texts into blocks whose `ids` hold `n` tokens plus their context.

    `digest` and `key` are derived from the text, so the blocks of identical texts are deduplicated.
    """
    context_size = config.architecture.reach
    padding = np.full(context_size, config.architecture.tokens, "<u2")

    def split_into_blocks(
        text: bytes, ids: np.ndarray, digest: bytes
    ) -> Iterator[tuple]:
        padded_ids = np.concatenate([padding, ids, padding])
        rng = np.random.default_rng(xxhash.xxh3_64_intdigest(text, config.seed))
        for start in range(0, len(ids), _WINDOWS_PER_BLOCK):
            block = padded_ids[start : start + _WINDOWS_PER_BLOCK + 2 * context_size]
            yield digest, rng.integers(2**63), len(
                block
            ) - 2 * context_size, block.tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = iter(batch["digest"].to_pylist())
            for texts in iter_text_batches(batch["text"]):
                tokenized = vocabulary.read_many(texts)
                ids = np.split(
                    tokenized.values.to_numpy(), tokenized.offsets.to_numpy()[1:]
                )
                rows = [
                    row
                    for text_blocks in map(
                        split_into_blocks, texts.to_pylist(), ids, digests
                    )
                    for row in text_blocks
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(rows, _BLOCK_TYPE))

    texts_df = docs.select(F.col("text").cast("binary"), _text_digest())
    blocks_df = texts_df.mapInArrow(
        tokenize_batches, "digest binary, key long, n long, ids binary"
    )
    return blocks_df.distinct().withColumn("phase", F.col("key") % config.phases)


def _build_context_windows(
    blocks: list[bytes], architecture: Architecture
) -> np.ndarray:
    """Return the context window of each token in the blocks. The ids at both ends of a block serve only as context."""
    context_size = architecture.reach
    ids = np.frombuffer(b"".join(blocks), "<u2")
    block_indices = np.repeat(
        np.arange(len(blocks)),
        [len(block) // ids.itemsize - 2 * context_size for block in blocks],
    )
    return architecture.windows(
        ids, np.arange(len(block_indices)) + context_size * (2 * block_indices + 1)
    )


def _train_and_average_shards(
    blocks_df: DataFrame,
    num_windows: int,
    network: WindowNetwork,
    config: TrainingConfig,
) -> WindowNetwork:
    """Train one replica of the network per shard and apply the mean of their updates, weighted by shard size."""
    num_shards = math.ceil(num_windows / config.shard_windows)

    def train_shard(shard: pa.Table) -> pa.Table:
        windows = _build_context_windows(
            shard.sort_by("key")["ids"].to_pylist(), network.architecture
        )
        windows = windows.take(
            np.random.default_rng(config.seed).permutation(len(windows)), axis=0
        )
        steps = min(config.steps, math.ceil(len(windows) / _MIN_BATCH_SIZE))
        delta = (
            network.trained(windows, steps, config.learning_rate).parameters
            - network.parameters
        )
        quantized_delta = np.rint(
            delta.astype(float)
            * (len(windows) * num_shards / num_windows)
            / _WEIGHT_UNIT
        ).astype(np.int64)
        return pa.table(
            {
                "index": np.arange(len(quantized_delta), dtype=np.int32),
                "units": quantized_delta,
            }
        )

    sharded_df = blocks_df.select(
        "key", "ids", F.pmod(F.xxhash64("key"), num_shards).alias("shard")
    )
    deltas_df = sharded_df.groupBy("shard").applyInArrow(
        train_shard, "index int, units long"
    )
    summed_deltas = (
        deltas_df.groupBy("index")
        .agg(F.sum("units").alias("units"))
        .toArrow()
        .sort_by("index")
    )
    mean_delta = summed_deltas["units"].to_numpy() * _WEIGHT_UNIT / num_shards
    return WindowNetwork(
        network.architecture, (network.parameters + mean_delta).astype(np.float32)
    )
