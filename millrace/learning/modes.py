"""Operating mode detection with k-means clustering."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import sum_columns
from millrace.session import run_concurrently

Centroid = tuple[float, ...]


def fit_centroids(
    points: DataFrame, feature_columns: Sequence[str], k: int, n_init: int = 8
) -> list[Centroid]:
    """Fit k-means and return up to `k` centroids in ascending order.

    Uses the lowest-cost model of `n_init` runs, since a single run can converge to a local minimum.
    """
    if points.isEmpty():
        return []
    features = points.select(
        array_to_vector(F.array(*feature_columns)).alias("features")
    )
    fit_tasks = [
        partial(KMeans(k=k, seed=seed).fit, features) for seed in range(n_init)
    ]
    best_model = min(
        run_concurrently(points.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return sorted(
        {tuple(centroid.tolist()) for centroid in best_model.clusterCenters()}
    )


def with_modes(
    points: DataFrame, feature_columns: Sequence[str], centroids: Sequence[Centroid]
) -> DataFrame:
    """Add the nearest centroid's index as `mode_no` and its coordinates as the `centre` array."""
    squared_distances = F.array(
        *(
            sum_columns(
                (F.col(name) - coord) ** 2
                for name, coord in zip(feature_columns, centroid)
            )
            for centroid in centroids
        )
    ).cast("array<double>")
    mode_no = (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    ).cast("int")
    centroid_array = F.lit([list(centroid) for centroid in centroids]).cast(
        "array<array<double>>"
    )
    return points.withColumn("mode_no", mode_no).withColumn(
        "centre", F.get(centroid_array, F.col("mode_no"))
    )
