"""Test embedding deduplication link counts and components against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from millrace.llm import embedding_dedup, jobs
from millrace.llm.embedding_dedup import LshConfig, find_near_duplicate_vectors
from tests.llm.support import (
    TABLE_SCHEMAS,
    write_input_tables,
    least_connected,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.landing import create_df

EMBEDDING_DIM = 32
EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0] * EMBEDDING_DIM,
    [0.0] * EMBEDDING_DIM,
    *([1.0, invalid] for invalid in (None, math.nan, math.inf) * 2),
]


def embeddings(vectors):
    as_floats = (
        vector.astype(np.float32).tolist() if isinstance(vector, np.ndarray) else vector
        for vector in vectors
    )
    return [
        {"vec_id": vec_id, "embedding": vector, "label": None}
        for vec_id, vector in enumerate(as_floats)
    ]


def generate_cluster(seed, count, noise):
    rng = np.random.default_rng(seed)
    return list(
        rng.normal(size=EMBEDDING_DIM) + noise * rng.normal(size=(count, EMBEDDING_DIM))
    )


def brute_force_dedup(rows):
    valid_vectors = {
        row["vec_id"]: np.array(row["embedding"], float)
        for row in rows
        if row["vec_id"] is not None
        and row["embedding"]
        and np.isfinite(np.array(row["embedding"], float)).all()
    }
    norms = {
        vec_id: np.linalg.norm(vector)
        for vec_id, vector in valid_vectors.items()
        if vector.any()
    }

    def is_similar(a, b):
        return (
            len(valid_vectors[a]) == len(valid_vectors[b])
            and valid_vectors[a] @ valid_vectors[b] / (norms[a] * norms[b]) >= 0.9
        )

    neighbors = {a: {b for b in norms if is_similar(a, b)} for a in norms}
    component_ids = least_connected(neighbors, lambda a, b: b in neighbors[a])
    for vec_id in (row["vec_id"] for row in rows):
        component_id = component_ids.get(vec_id, vec_id)
        n_links = len(neighbors.get(vec_id, set()) - {vec_id})
        yield {
            "vec_id": vec_id,
            "n_links": n_links,
            "component_id": component_id,
            "kept": component_id == vec_id,
        }


def test_job_matches_brute_force_on_duplicates_chains_and_edge_cases(spark, tmp_path):
    arc = [[math.cos(0.4 * step), math.sin(0.4 * step), 0.0] for step in range(8)]
    at_and_below_threshold = [
        [1.0, 0.0, 0.0, 0.0],
        [9.0, 3.0, 3.0, 1.0],
        [9.0, -3.0, -3.0, -1.01],
    ]
    vectors = [
        *generate_cluster(1, 30, 0.35),
        *generate_cluster(2, 4, 0),
        *generate_cluster(3, 60, 9),
        *arc,
        *at_and_below_threshold,
        *EDGE_CASE_VECTORS,
    ]
    rows = embeddings(vectors)
    rows += [rows[0], rows[1] | {"vec_id": None}]
    assert_rows_equal(
        jobs.embedding_duplicates(spark, write_input_tables(tmp_path, embeddings=rows)),
        brute_force_dedup(rows),
    )


def test_distinct_vectors_with_same_id_get_separate_results(spark):
    near_x_axis = ([1.0, 0.0], [1.0, 0.1], [1.0, 0.2])
    near_y_axis = ([0.0, 1.0], [0.1, 1.0])
    rows = [
        row | {"vec_id": vec_id}
        for vec_id, row in zip(
            (7, 1, 2, 7, 3), embeddings([*near_x_axis, *near_y_axis])
        )
    ]
    result = find_near_duplicate_vectors(
        create_df(spark, rows, TABLE_SCHEMAS["embeddings"])
    )
    assert sorted(map(tuple, result.collect())) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 1, 3, True),
        (7, 1, 3, False),
        (7, 2, 1, False),
    ]


def test_links_are_counted_once_across_cliques_and_tiles(spark):
    rows = embeddings(
        [
            *generate_cluster(4, 80, 0.05),
            *generate_cluster(4, 60, 0.3),
            *generate_cluster(4, 5, 0),
            *generate_cluster(5, 40, 9),
        ]
    )
    df = with_clashing_columns(
        create_df(spark, rows, TABLE_SCHEMAS["embeddings"]),
        "vector",
        "node",
        "n_links",
        "kept",
    )
    assert_rows_equal(
        find_near_duplicate_vectors(df, LshConfig(tile_rows=25)),
        brute_force_dedup(rows),
    )


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    row_counts = []
    original_tiled = embedding_dedup._tiled
    monkeypatch.setattr(
        embedding_dedup,
        "_tiled",
        lambda *args: row_counts.append(original_tiled(*args).count())
        or original_tiled(*args),
    )
    df = create_df(
        spark, embeddings(generate_cluster(6, 3000, 1e-5)), TABLE_SCHEMAS["embeddings"]
    )
    result = collect_rows(find_near_duplicate_vectors(df, LshConfig(tile_rows=100)))
    assert {(row["n_links"], row["component_id"]) for row in result} == {(2999, 0)}
    assert row_counts == [0]


@pytest.mark.parametrize("vectors", [0, 10**4, 10**7, 10**10])
def test_lsh_recall_at_threshold_holds_across_dataset_sizes(vectors):
    n_tables, n_planes = LshConfig().shape(vectors)
    rng = np.random.default_rng(0)
    angle = math.acos(0.9)
    normals = rng.normal(size=(300, n_tables, n_planes, 2))
    same_side = (normals[..., 0] > 0) == (
        normals @ [math.cos(angle), math.sin(angle)] > 0
    )
    assert same_side.all(axis=2).any(axis=1).mean() > 0.99


def test_sketch_filter_accepts_threshold_pairs_and_rejects_unrelated_pairs():
    config = LshConfig()
    bases = np.linalg.qr(np.random.default_rng(0).normal(size=(5000, 64, 2)))[0]

    def hamming_distances(cosine):
        left = bases[..., 0]
        right = bases @ [cosine, math.sqrt(1 - cosine**2)]
        return np.bitwise_count(config.sketches(left) ^ config.sketches(right)).sum(
            axis=1
        )

    assert (
        hamming_distances(0.9).max()
        <= config.sketch_distance
        < hamming_distances(0.2).min()
    )
