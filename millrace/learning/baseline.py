"""Per-machine linear regression baselines of one sensor against another."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.alignment import align_sensors
from millrace.operators.relational import prepare_lookup
from millrace.session import materialize

# Smaller residuals are floating-point noise, which occurs even with a perfect fit.
MIN_ANOMALY_RESIDUAL = 1e-6


def fit_baselines(
    readings: DataFrame, load: str, response: str, min_pairs: int, deviations: float
) -> DataFrame:
    """Fit a least-squares regression of `response` on the latest `load` value for each device.

    `n_anomalies` counts the samples whose absolute residual exceeds `deviations` times `rmse`. Devices
    with fewer than `min_pairs` samples, or with a constant load, are omitted.
    """
    pairs = materialize(
        align_sensors(readings, [load, response])
        .select("device_id", F.col("value_0").alias("x"), F.col("fresh_1").alias("y"))
        .dropna()
    )
    coefficients = (
        pairs.groupBy("device_id")
        .agg(
            F.count("*").alias("n"),
            F.regr_slope("y", "x").alias("slope"),
            F.regr_intercept("y", "x").alias("intercept"),
            (F.min("x") < F.max("x")).alias("varies"),
        )
        .filter((F.col("n") >= min_pairs) & F.col("varies"))
        .drop("varies")
    )
    # Compute RMSE in a separate pass; deriving it from the moments causes catastrophic cancellation for close fits.
    residual = F.abs(F.col("y") - F.col("intercept") - F.col("slope") * F.col("x"))
    baselines = (
        pairs.join(prepare_lookup(coefficients), "device_id")
        .groupBy(*coefficients.columns)
        .agg(F.sqrt(F.avg(residual * residual)).alias("rmse"))
    )
    is_anomaly = residual > F.greatest(
        deviations * F.col("rmse"), F.lit(MIN_ANOMALY_RESIDUAL)
    )
    return (
        pairs.join(prepare_lookup(baselines), "device_id")
        .groupBy(*baselines.columns)
        .agg(F.count_if(is_anomaly).alias("n_anomalies"))
    )
