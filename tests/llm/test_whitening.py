"""Tests for PCA whitening against a direct covariance computation, with exact equality where it is guaranteed."""

import math

import numpy as np
import pytest

from millrace.llm import jobs
from millrace.llm.whitening import fit_whitening, identity_error, whiten
from tests.llm.support import (
    TABLE_SCHEMAS,
    write_input_tables,
    sample_rows,
    with_clashing_columns,
)
from tests.support.compare import collect_rows
from tests.support.landing import create_df


def table(spark, vectors):
    rows = [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in enumerate(vectors)
    ]
    return create_df(spark, rows, TABLE_SCHEMAS["embeddings"])


def exact_covariance(vectors):
    """Return the quantised, centred vectors scaled by n, and the covariance, using arbitrary-precision integers."""
    quantised = np.array(
        [
            [math.floor(1024 * entry) + 100_000 for entry in vector]
            for vector in vectors
        ],
        object,
    )
    centred = len(quantised) * quantised - quantised.sum(axis=0)
    return centred, (centred.T @ centred / len(quantised) ** 3).astype(float)


def test_job_matches_reference_whitening(spark, tmp_path):
    valid_rows = sample_rows("embeddings")
    valid_rows += [
        valid_rows[0],
        valid_rows[1] | {"vec_id": None, "label": None},
        {"vec_id": -1, "embedding": [0.0] * 64},
    ]
    invalid_vectors = [
        None,
        [],
        [0.5] * 3,
        *(
            [value, *[0.5] * 63]
            for value in (None, math.nan, math.inf, -math.inf, 1e30)
        ),
    ]
    rows = valid_rows + [
        {"vec_id": -9, "embedding": vector} for vector in invalid_vectors
    ]
    result = collect_rows(
        jobs.whitened_embeddings(spark, write_input_tables(tmp_path, embeddings=rows))
    )

    centred, covariance = exact_covariance([row["embedding"] for row in valid_rows])
    variances, axes = np.linalg.eigh(covariance)
    index_by_id = {row["vec_id"]: i for i, row in enumerate(valid_rows)}
    assert len(result) == 8 * len(valid_rows)
    for component in range(1, 9):
        component_rows = [row for row in result if row["component"] == component]
        aligned_vectors = centred[
            [index_by_id[row["vec_id"]] for row in component_rows]
        ]
        expected = (
            aligned_vectors.astype(float)
            / len(valid_rows)
            @ axes[:, -component]
            / math.sqrt(variances[-component])
        )
        whitened = np.array([row["whitened"] for row in component_rows])
        assert whitened * np.sign(whitened @ expected) == pytest.approx(
            expected, abs=1e-9
        )
        assert [row["deviation"] for row in component_rows] == (
            aligned_vectors**2
        ).sum(axis=1).tolist()
        ((n, explained, error),) = {
            (row["n"], row["explained"], row["identity_error"])
            for row in component_rows
        }
        assert (
            n == len(valid_rows)
            and explained == pytest.approx(variances[-component] / variances.sum())
            and error < 1e-10
        )


@pytest.mark.parametrize(
    "mean, spread", [(16_000, 0.01), (0, 1e8)], ids=["far from zero", "beyond 64 bits"]
)
def test_preserves_precision_for_large_values(spark, mean, spread):
    vectors = (
        np.random.default_rng(0)
        .normal(mean, spread, (2500, 3))
        .astype(np.float32)
        .tolist()
    )
    centred, covariance = exact_covariance(vectors)
    model = fit_whitening(table(spark, vectors))
    assert model.variances.tolist() == np.linalg.eigh(covariance)[0][::-1].tolist()
    deviations = (
        whiten(table(spark, vectors), model)
        .orderBy("vec_id")
        .select("deviation")
        .collect()
    )
    assert [row.deviation for row in deviations] == (centred**2).sum(axis=1).tolist()


def test_fit_is_independent_of_partitioning_and_whitens_held_out_vectors(
    spark, spark_as_if_huge
):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(6000, 4)) @ rng.normal(size=(4, 4)) + 3).tolist()
    model = fit_whitening(table(spark, vectors[:3000]))
    refit_model = fit_whitening(
        table(spark_as_if_huge, vectors[2999::-1]).repartition(5)
    )
    assert np.array_equal(model.axes, refit_model.axes) and np.array_equal(
        model.variances, refit_model.variances
    )
    assert 1e-4 < identity_error(whiten(table(spark, vectors[3000:]), model), 4) < 0.15


@pytest.mark.parametrize(
    "vectors, expected",
    [
        ([[1.0, 2.0]] * 2, [[None, None]] * 2),
        ([[0.0, 1.0], [2.0, 3.0]], [[-1, None], [1, None]]),
        ([[5.0]], [[None]]),
    ],
)
def test_zero_variance_component_is_null_and_other_columns_are_preserved(
    spark, vectors, expected
):
    df = with_clashing_columns(table(spark, vectors), "whitened", "_record", "sum")
    whitened = whiten(df, fit_whitening(df), 8)
    result = collect_rows(whitened.orderBy("vec_id"))
    assert [row["whitened"] for row in result] == [
        pytest.approx(row) for row in expected
    ]
    assert (
        all(row["_record"] == row["sum"] == "extra" for row in result)
        and identity_error(whitened, 8) < 1e-12
    )
