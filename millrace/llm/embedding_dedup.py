"""Near-duplicate vector detection using random-hyperplane LSH, exact cosine similarity and connected components.

In each of several hash tables, the signs of a vector's projections onto random hyperplanes determine its bucket. Only
a short sketch of additional sign bits is shuffled to every bucket. Full vectors are joined in where the sketch has a
close match, and are then compared exactly with one matrix product. A pair is counted only in the first table in which
it collides. Tasks return link counts and a spanning forest, so pairs are never materialized as rows. Three
optimizations keep dense clusters cheap and exact:

- Identical vectors are hashed once and weighted by their count.
- Vectors within half the threshold angle of a centroid are all linked to each other, so such a *clique* is counted
  without pairwise comparison. Centroids come from a sample; they affect the cost but not the verified links.
- A bucket that is still large is split into parts, and each pair of parts, a *tile*, is processed as its own group.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.columns import with_struct_fields
from millrace.llm.components import (
    connected_components,
    local_connected_components,
    with_min_id,
)
from millrace.operators.relational import prepare_lookup
from millrace.session import materialize_as_table

_BUCKET_KEYS = ["length", "table", "code"]
_TILE_KEYS = [*_BUCKET_KEYS, "low", "high"]
_SKETCH_BITS = 256
_NO_CLIQUE = -1
_MIN_SAMPLED_CLIQUE_SIZE = 4


@dataclass(frozen=True)
class LshConfig:
    """Similarity threshold and LSH tuning parameters.

    A pair exactly at `threshold` is missed with probability at most `miss_probability`, at any input size, and more
    similar pairs far less often. Each hash table uses enough hyperplanes for about `bucket_rows` unrelated vectors
    per bucket. A task compares about `tile_rows` by `tile_rows` vectors at once. About `sample_rows` vectors, and
    never more than twice that, are collected to the driver to find the centroids of dense clusters.
    """

    threshold: float = 0.9
    miss_probability: float = 1e-4
    bucket_rows: int = 256
    tile_rows: int = 1024
    sample_rows: int = 2048
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "the threshold and the miss probability must lie between 0 and 1"
            )

    def shape(self, num_vectors: int) -> tuple[int, int]:
        """Return the number of hash tables and the number of hyperplanes per table."""
        num_planes = max(
            4, math.ceil(math.log2(max(num_vectors, 1) / self.bucket_rows))
        )
        collision_probability = (1 - math.acos(self.threshold) / math.pi) ** num_planes
        return (
            math.ceil(
                math.log(0.99 * self.miss_probability)
                / math.log1p(-collision_probability)
            ),
            num_planes,
        )

    def codes(self, vectors: np.ndarray, table: int, num_planes: int) -> np.ndarray:
        normals = np.random.default_rng([self.seed, 0, table]).standard_normal(
            (vectors.shape[1], num_planes)
        )
        return (vectors @ normals > 0) @ (1 << np.arange(num_planes))

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        normals = np.random.default_rng([self.seed, 1]).standard_normal(
            (vectors.shape[1], _SKETCH_BITS)
        )
        return np.packbits(vectors @ normals > 0, axis=1)

    @property
    def sketch_distance(self) -> int:
        """The Hamming distance cutoff for sketches. Linked vectors exceed it with at most 1% of `miss_probability`."""
        flip_probability = math.acos(self.threshold) / math.pi
        tail_probability = 0.0
        for bits in range(_SKETCH_BITS, 0, -1):
            tail_probability += (
                math.comb(_SKETCH_BITS, bits)
                * flip_probability**bits
                * (1 - flip_probability) ** (_SKETCH_BITS - bits)
            )
            if tail_probability > 0.01 * self.miss_probability:
                return bits
        return 0

    @property
    def clique_cosine(self) -> float:
        """The cosine of half the threshold angle, with a margin for rounding error."""
        return math.cos(math.acos(self.threshold) / 2) + 1e-9


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: LshConfig = LshConfig()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each input row of `vec_id` and `embedding`.

    `n_links` counts the other vectors whose double-precision cosine similarity to this one meets the threshold.
    `component_id` is the minimum id in the connected component, and the vector with that id is marked as `kept`.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, nor are vectors
    of different lengths or rows without an id. Duplicate rows count as one vector, and each receives its result.
    Different vectors that share an id each get their own result.
    """
    vector = F.when(
        F.col("vec_id").isNotNull() & _is_finite_nonzero(F.col("embedding")),
        F.col("embedding"),
    )
    vectors_df = embeddings.select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    ).withColumn("digest", _vector_digest())
    ids = materialize_as_table(vectors_df.drop("vector"))
    distinct_df = _deduplicate_vectors(vectors_df, ids)
    count = distinct_df.count()
    num_tables, num_planes = config.shape(count)
    signatures = _compute_signatures(
        config,
        num_tables,
        num_planes,
        _find_cluster_centroids(distinct_df, count, config),
    )
    nodes_df = distinct_df.select(
        "node", "copies", "vector", F.size("vector").alias("length")
    )
    signed = materialize_as_table(
        with_struct_fields(nodes_df, signatures).drop("vector")
    )
    filtered_df = _filter_by_sketch_distance(
        _tiled(signed, config.tile_rows), config.sketch_distance
    )
    candidates_df = filtered_df.join(nodes_df.drop("length"), "node")
    links_df = materialize_as_table(
        _verify_candidate_links(candidates_df, config, num_planes).union(
            _build_clique_links(signed)
        )
    )
    component_id = F.coalesce("least", "vec_id")
    return ids.join(
        _get_linked_nodes(distinct_df.drop("vector"), links_df), "digest", "left"
    ).select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _vector_digest() -> Column:
    """Return a 128-bit hash of `vector`, used as a key to count duplicates and join results without shuffling vectors."""
    halves = (F.xxhash64(F.lit(half), "vector").alias(half) for half in ("high", "low"))
    return F.when(F.col("vector").isNotNull(), F.struct(*halves))


def _deduplicate_vectors(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return one row per `digest` with its `vector`, number of `copies`, their `first_id` and a `node` id."""
    ids_by_digest = ids.dropna().distinct().groupBy("digest")
    copies_df = ids_by_digest.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    vectors_df = df.groupBy("digest").agg(F.any_value("vector").alias("vector"))
    return materialize_as_table(
        vectors_df.join(copies_df, "digest").withColumn(
            "node", F.monotonically_increasing_id()
        )
    )


def _get_linked_nodes(nodes_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return nodes with links or exact duplicates, with their `links` count and minimum reachable id, `least`."""
    return with_min_id(
        nodes_df.join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(links_df.select("node", "leader")), "node", "left")
        .withColumns(
            {
                "links": F.zeroifnull("links") + F.col("copies") - 1,
                "root": F.coalesce("component_id", "node"),
            }
        )
        .filter("links > 0")
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return is_finite & F.exists(vector, lambda x: x != 0)


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaling each by a power of two to avoid overflow or underflow when squared."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])


def _unit_vectors_by_length(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by length and yield each group's indices and L2-normalized vectors."""
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        matrix = _to_scaled_matrix(vectors.take(indices))
        yield indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_cluster_centroids(
    distinct_df: DataFrame, count: int, config: LshConfig
) -> list[np.ndarray]:
    """Return the normalized centroids of dense clusters that are large enough to appear in a sample."""
    is_sampled = F.pmod(F.xxhash64("vector"), max(count, 1)) < config.sample_rows
    sample = (
        distinct_df.filter(is_sampled)
        .orderBy("vector")
        .limit(2 * config.sample_rows)
        .select("vector")
        .toArrow()
    )
    centroids = []
    for _, unit_vectors in _unit_vectors_by_length(sample.column(0).combine_chunks()):
        is_neighbour = unit_vectors @ unit_vectors.T >= config.clique_cosine
        is_unassigned = np.ones(len(unit_vectors), bool)
        for pivot in np.argsort(-is_neighbour.sum(axis=1), kind="stable"):
            in_cluster = is_neighbour[pivot] & is_unassigned
            if is_unassigned[pivot] and in_cluster.sum() >= _MIN_SAMPLED_CLIQUE_SIZE:
                mean_vector = unit_vectors[in_cluster].mean(axis=0)
                centroids.append(mean_vector / np.linalg.norm(mean_vector))
                is_unassigned &= ~in_cluster & (
                    unit_vectors @ centroids[-1] < config.clique_cosine
                )
    return centroids


def _compute_signatures(
    config: LshConfig, num_tables: int, num_planes: int, centroids: list[np.ndarray]
) -> Column:
    """Return a struct of each vector's bucket `codes` (one per hash table), `sketch` and `clique` id."""

    def hash_vectors(vectors: pa.Array) -> pa.Array:
        codes = np.zeros((len(vectors), num_tables), np.int64)
        sketches = np.zeros((len(vectors), _SKETCH_BITS // 8), np.uint8)
        cliques = np.full(len(vectors), _NO_CLIQUE, np.int32)
        for indices, unit_vectors in _unit_vectors_by_length(vectors):
            sketches[indices] = config.sketches(unit_vectors)
            for table in range(num_tables):
                codes[indices, table] = config.codes(unit_vectors, table, num_planes)
            if clique_ids := [
                i
                for i, centroid in enumerate(centroids)
                if len(centroid) == unit_vectors.shape[1]
            ]:
                in_clique = (
                    unit_vectors @ np.array([centroids[i] for i in clique_ids]).T
                    >= config.clique_cosine
                )
                cliques[indices] = np.where(
                    in_clique.any(axis=1),
                    np.take(clique_ids, in_clique.argmax(axis=1)),
                    _NO_CLIQUE,
                )
        code_lists = pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1, dtype=np.int32) * num_tables, codes.ravel()
        )
        fields = (
            code_lists,
            pa.array(map(bytes, sketches), pa.binary()),
            pa.array(cliques),
        )
        return pa.StructArray.from_arrays(fields, ["codes", "sketch", "clique"])

    return F.arrow_udf(hash_vectors, "codes array<long>, sketch binary, clique int")(
        "vector"
    )


def _build_clique_links(signed: DataFrame) -> DataFrame:
    """Count each member's links within its clique. The sample size bounds the number of cliques to broadcast."""
    members_df = signed.filter(F.col("clique") != _NO_CLIQUE)
    cliques_df = members_df.groupBy("clique").agg(
        F.sum("copies").alias("size"), F.min("node").alias("leader")
    )
    link_count = (F.col("size") - F.col("copies")).alias("links")
    return members_df.join(F.broadcast(cliques_df), "clique").select(
        "node", link_count, "leader"
    )


def _tiled(signed: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate each sketch per hash table and tile, adding its own `part` and the tile's parts `low` and `high`.

    The largest clique in an oversized bucket is its core. Core parts are paired with non-core (`loose`) parts but
    not with each other.
    """
    members_df = signed.select(
        "node",
        "sketch",
        "clique",
        "length",
        F.posexplode("codes").alias("table", "code"),
    )
    largest_clique = F.max(
        F.when(F.col("clique") != _NO_CLIQUE, F.struct("count", "clique"))
    )
    core_rows = F.coalesce("largest.count", F.lit(0))
    oversized_buckets_df = (
        members_df.groupBy(*_BUCKET_KEYS, "clique")
        .count()
        .groupBy(_BUCKET_KEYS)
        .agg(F.sum("count").alias("n"), largest_clique.alias("largest"))
        .filter(F.col("n") > tile_rows)
        .select(
            *_BUCKET_KEYS,
            F.col("largest.clique").alias("core"),
            F.ceil(core_rows / tile_rows).alias("core_parts"),
            F.ceil((F.col("n") - core_rows) / tile_rows).alias("loose_parts"),
        )
    )
    in_core = F.col("clique").eqNullSafe(F.col("core"))
    non_core_parts = F.coalesce("loose_parts", F.lit(1))
    core_parts = F.coalesce("core_parts", F.lit(0))
    salt = F.xxhash64("node", "table")
    part = F.when(in_core, non_core_parts + F.pmod(salt, core_parts)).otherwise(
        F.pmod(salt, non_core_parts)
    )
    num_tiles = F.when(in_core, non_core_parts).otherwise(non_core_parts + core_parts)
    return (
        members_df.join(prepare_lookup(oversized_buckets_df), _BUCKET_KEYS, "left")
        .filter(num_tiles > 0)
        .select(
            *members_df.columns,
            part.alias("part"),
            F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("other"),
        )
        .withColumns(
            {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
        )
        .drop("other")
    )


def _split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of a tile's two parts and a mask of unique pairs to compare, excluding same-clique pairs."""
    parts = tile["part"].to_numpy()
    cliques = tile["clique"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    rows = np.flatnonzero(parts == low)
    columns = np.flatnonzero(parts == high)
    pair_mask = (cliques[rows, None] != cliques[columns]) | (
        cliques[columns] == _NO_CLIQUE
    )
    return rows, columns, np.triu(pair_mask, 1) if low == high else pair_mask


def _filter_by_sketch_distance(tiled_df: DataFrame, max_distance: int) -> DataFrame:
    """Keep the rows of each tile whose sketch is within Hamming distance `max_distance` of another candidate's."""

    def filter_tile(tile: pa.Table) -> pa.Table:
        rows, columns, pair_mask = _split_tile(tile)
        words = np.frombuffer(b"".join(tile["sketch"].to_numpy()), np.uint64).reshape(
            len(tile), -1
        )
        distances = np.zeros(pair_mask.shape, np.uint16)
        for word in words.T:
            distances += np.bitwise_count(word[rows, None] ^ word[columns])
        pair_mask &= distances <= max_distance
        return tile.take(
            np.union1d(rows[pair_mask.any(axis=1)], columns[pair_mask.any(axis=0)])
        ).drop_columns("sketch")

    return tiled_df.groupBy(_TILE_KEYS).applyInArrow(
        filter_tile, tiled_df.drop("sketch").schema.toNullable()
    )


def _verify_candidate_links(
    candidates_df: DataFrame, config: LshConfig, num_planes: int
) -> DataFrame:
    """Return, per tile and linked vector, the number of `links` first found there and its local component's `leader`."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        matrix = _to_scaled_matrix(tile["vector"].combine_chunks())
        norms = np.linalg.norm(matrix, axis=1)
        rows, columns, pair_mask = _split_tile(tile)
        pair_mask &= (
            matrix[rows] @ matrix[columns].T / np.outer(norms[rows], norms[columns])
            >= config.threshold
        )
        left, right = np.nonzero(pair_mask)
        left, right = rows[left], columns[right]
        for earlier_table in range(tile["table"][0].as_py()):
            if len(left):
                codes = config.codes(matrix, earlier_table, num_planes)
                is_new_pair = codes[left] != codes[right]
                left = left[is_new_pair]
                right = right[is_new_pair]
        link_counts = np.zeros(len(nodes), np.int64)
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        leaders = nodes[local_connected_components(len(nodes), left, right)]
        return pa.table(
            {"node": nodes, "links": link_counts, "leader": leaders}
        ).filter(link_counts > 0)

    return candidates_df.groupBy(_TILE_KEYS).applyInArrow(
        verify_tile, "node long, links long, leader long"
    )
