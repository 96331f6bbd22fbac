"""PCA whitening: project embeddings onto their principal axes and scale each axis to unit variance.

Values are quantized to integers, so all sums are exact and the fit is independent of partitioning and task
retries. Covariances are derived from variances using the polarization identity

    cov(a, b) = (var(a + b) - var(a) - var(b)) / 2.

The first pass computes the mean. The second computes the sum of squares of each centered dimension, and of the sum
of each pair of dimensions. Vectors are never shuffled, and only one number per pair is collected.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.columns import with_struct_fields

QUANTIZATION_SCALE = 1024
# With quantized values below this limit, the sum of squares over a trillion vectors still fits in 38 digits.
_MAX_QUANTIZED_VALUE = 2**40
_EXACT_DECIMAL_TYPE = pa.decimal128(38, 0)
_MAX_BATCH_ROWS = 1024


@dataclass(frozen=True)
class WhiteningModel:
    """Whitening parameters fitted on `n` vectors, in quantized units.

    `sums` holds the exact sum of each dimension. `variances` holds all eigenvalues of the covariance matrix in
    descending order. The columns of `axes` are their unit eigenvectors, each with its largest-magnitude entry positive.
    """

    steps_per_unit: int
    n: int
    sums: np.ndarray
    variances: np.ndarray
    axes: np.ndarray

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component, or zeros if the total variance is zero."""
        return (self.variances / (self.variances.sum() or 1)).tolist()


def fit_whitening(
    embeddings: DataFrame, scale: int = QUANTIZATION_SCALE
) -> WhiteningModel:
    """Fit a model on all valid vectors in the `embedding` column, quantizing each value c to floor(c * `scale`).

    A vector is invalid if it is null or empty, or has a value that is null, non-finite or at least 2^40 in magnitude
    after scaling. If lengths differ, only the most frequent length is used, with ties going to the longest.
    Duplicate rows are all counted. Covariances use the divisor n. With no valid vectors, the model has no components.
    """
    vectors = _filter_valid_embeddings(embeddings, scale).select("embedding")
    sums_by_length = _compute_exact_sums(
        vectors, scale, lambda points: np.append(len(points), points.sum(axis=0))
    )
    sum_arrays = sums_by_length.groupBy("length").agg(
        F.sort_array(F.collect_list(F.struct("place", "sum")))["sum"].alias("all")
    )
    most_common = sum_arrays.orderBy(F.col("all")[0].desc(), F.desc("length")).first()
    if most_common is None:
        return WhiteningModel(
            scale, 0, np.zeros(0, object), np.zeros(0), np.zeros((0, 0))
        )
    n, *sums = map(int, most_common.all)
    sums = np.array(sums, object)
    valid_df = vectors.where(F.size("embedding") == len(sums))
    variances, axes = np.linalg.eigh(_compute_covariance(valid_df, scale, n, sums))
    variances, axes = variances[::-1], axes[:, ::-1]
    tolerance = variances[0] * len(sums) * np.finfo(float).eps
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(sums))])
    return WhiteningModel(
        scale, n, sums, np.where(variances > tolerance, variances, 0), axes * signs
    )


def whiten(
    embeddings: DataFrame, model: WhiteningModel, num_components: int | None = None
) -> DataFrame:
    """Keep the rows with a valid vector of the model's length, and add `whitened` and `deviation` columns.

    `whitened` holds the coordinates on the first `num_components` axes (all by default). A coordinate is null if its
    axis has zero variance, e.g. when there are fewer vectors than dimensions. `deviation` is the exact squared
    distance from the mean in quantized units, multiplied by n squared; it is null if it exceeds 38 digits. Other
    columns pass through unchanged, including null ids.
    """
    n, scale = model.n, model.steps_per_unit
    floor_mean, remainders = _divmod_sums(model.sums, n)
    stddevs = np.sqrt(model.variances[:num_components])
    projection = model.axes[:, :num_components] / np.where(stddevs > 0, stddevs, np.nan)

    def project(chunk: pa.ListArray) -> pa.StructArray:
        centered = _quantize(chunk, scale) - floor_mean
        coordinates = (centered - remainders / n) @ projection
        offsets = np.arange(len(chunk) + 1, dtype=np.int32) * len(stddevs)
        whitened = pa.ListArray.from_arrays(
            offsets, pa.array(coordinates.ravel(), from_pandas=True)
        )
        centered = _upcast_if_overflow(
            centered, len(floor_mean) * max(n, int(np.abs(centered).max()))
        )
        squared_norms = (centered * centered).sum(axis=1).astype(object)
        dot_products = (centered @ remainders).astype(object)
        distances = (
            n * n * squared_norms
            - 2 * n * dot_products
            + sum(remainders.astype(object) ** 2)
        )
        deviation = pa.array(
            np.where(distances < 10**_EXACT_DECIMAL_TYPE.precision, distances, None),
            _EXACT_DECIMAL_TYPE,
        )
        return pa.StructArray.from_arrays(
            [whitened, deviation], ["whitened", "deviation"]
        )

    def project_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (project(chunk) for batch in batches for chunk in _chunks(batch))

    valid_df = _filter_valid_embeddings(embeddings, scale).where(
        F.size("embedding") == len(floor_mean)
    )
    project_udf = F.arrow_udf(
        project_batches, "whitened array<double>, deviation decimal(38, 0)"
    )
    return with_struct_fields(valid_df, project_udf(F.col("embedding")))


def identity_error(whitened: DataFrame, num_components: int) -> float:
    """Return the maximum absolute difference between the covariance of `whitened` and the identity, ignoring nulls."""
    pairs = combinations_with_replacement(range(num_components), 2)
    errors = (
        F.abs(F.covar_pop(F.get("whitened", i), F.get("whitened", j)) - int(i == j))
        for i, j in pairs
    )
    return whitened.agg(F.array_max(F.array(F.lit(0.0), *errors))).first()[0]


def _compute_covariance(
    vectors: DataFrame, scale: int, n: int, sums: np.ndarray
) -> np.ndarray:
    """Compute the population covariance matrix of the quantized vectors.

    Tasks center on the floor of the mean to keep the squares small, and the driver corrects for the remainder.
    All subtractions are therefore on exact integers, and each entry is rounded only once, by the final division.
    """
    floor_mean, remainders = _divmod_sums(sums, n)

    def sum_squares(points: np.ndarray) -> np.ndarray:
        centered = np.ascontiguousarray((points - floor_mean).T)
        centered = _upcast_if_overflow(
            centered, 4 * len(points) * int(np.abs(centered).max())
        )
        pair_sums = (
            np.square(values + centered[i + 1 :]).sum(axis=1)
            for i, values in enumerate(centered)
        )
        return np.concatenate([np.square(centered).sum(axis=1), *pair_sums])

    totals = (
        _compute_exact_sums(vectors, scale, sum_squares)
        .toArrow()
        .sort_by("place")["sum"]
        .to_pylist()
    )
    i, j = np.triu_indices(len(sums), 1)
    centered_sums = np.concatenate([remainders, remainders[i] + remainders[j]]).astype(
        object
    )
    scaled_dim_vars, scaled_pair_vars = np.split(
        n * np.array([*map(int, totals)], object) - centered_sums**2, [len(sums)]
    )
    covariance = np.diag((scaled_dim_vars / n**2).astype(float))
    covariance[i, j] = covariance[j, i] = (
        scaled_pair_vars - scaled_dim_vars[i] - scaled_dim_vars[j]
    ) / (2 * n**2)
    return covariance


def _compute_exact_sums(
    vectors: DataFrame, scale: int, sum_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Sum the output of `sum_fn` by vector `length` and output index (`place`). Each task emits one partial sum per key."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for chunk in (chunk for batch in batches for chunk in _chunks(batch.column(0))):
            lengths = chunk.value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                totals[length] += sum_fn(
                    _quantize(chunk.filter(lengths == length), scale)
                ).astype(object)
        for length, sums in totals.items():
            columns = [
                np.full(len(sums), length),
                np.arange(len(sums)),
                pa.array(sums, _EXACT_DECIMAL_TYPE),
            ]
            yield pa.record_batch(columns, ["length", "place", "sum"])

    partial_sums = vectors.mapInArrow(
        sum_partition, "length long, place long, sum decimal(38, 0)"
    )
    return partial_sums.groupBy("length", "place").agg(F.sum("sum").alias("sum"))


def _filter_valid_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    in_range = F.forall(
        "embedding", lambda value: F.abs(value) < _MAX_QUANTIZED_VALUE / scale
    )
    return embeddings.where((F.size("embedding") > 0) & in_range)


def _chunks(vectors: pa.ListArray) -> Iterator[pa.ListArray]:
    return (
        vectors.slice(start, _MAX_BATCH_ROWS)
        for start in range(0, len(vectors), _MAX_BATCH_ROWS)
    )


def _quantize(vectors: pa.ListArray, scale: int) -> np.ndarray:
    values = vectors.flatten().to_numpy().astype(float)
    return np.floor(values * scale).astype(np.int64).reshape(len(vectors), -1)


def _divmod_sums(sums: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the quotients and remainders of dividing `sums` by `n`."""
    return (sums // n).astype(np.int64), (sums % n).astype(np.int64)


def _upcast_if_overflow(values: np.ndarray, factor: int) -> np.ndarray:
    """Upcast to arbitrary-precision integers if the largest magnitude times `factor` would overflow int64."""
    return (
        values if int(np.abs(values).max()) * factor < 2**63 else values.astype(object)
    )
