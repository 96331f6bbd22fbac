"""Approximate aggregations based on mergeable sketches, whose memory use does not grow with group size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import finite_or_null
from millrace.functions.times import HOUR, floor_timestamp, utc_date
from millrace.readings import SERIES_KEY, filter_numeric
from millrace.sources import landed

# 2**14 registers give a standard error of about 0.8%.
HLL_PRECISION = 14


def approx_sensor_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-sensor percentiles across all devices, to choose anonymiser thresholds. Max rank error is 0.02%."""
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    numeric_readings = filter_numeric(
        landed.read(spark, data_dir, "readings").withColumn(
            "value", finite_or_null(F.col("value"))
        )
    )
    return numeric_readings.groupBy("sensor").agg(
        F.count("*").alias("n"),
        F.min("value").alias("v_min"),
        F.max("value").alias("v_max"),
        *_approx_quantile_columns(quantiles, 5000)
    )


def approx_window_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly medians and 95th percentiles, for windows too large to fit in memory. Max rank error is 0.2%."""
    hourly_groups = filter_numeric(landed.readings(spark, data_dir)).groupBy(
        *SERIES_KEY, floor_timestamp("ts", HOUR).alias("hour_start")
    )
    return hourly_groups.agg(
        F.count("*").alias("n"),
        *_approx_quantile_columns({"p50": 0.5, "p95": 0.95}, 500)
    )


def approx_store_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct devices, series and points per day and overall, to size a time-series store.

    The overall estimates merge the daily HyperLogLog sketches, so the readings are scanned only once.
    """
    keys = {
        "n_devices": ["device_id"],
        "n_series": [*SERIES_KEY],
        "n_points": [*SERIES_KEY, "ts"],
    }
    sketches = (
        F.hll_sketch_agg(F.xxhash64(*key), HLL_PRECISION).alias(name)
        for name, key in keys.items()
    )
    readings = landed.readings(spark, data_dir)
    daily_sketches = readings.groupBy(utc_date("ts").alias("day")).agg(
        F.count("*").alias("n_rows"), *sketches
    )
    period_sketches = daily_sketches.withColumn(
        "period", F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in keys
    )
    return period_sketches.groupBy("period").agg(
        F.sum("n_rows").alias("n_rows"), *estimates
    )


def _approx_quantile_columns(
    quantiles: dict[str, float], accuracy: int
) -> list[Column]:
    """Return one aliased column per approximate quantile of `value`. Spark builds the sketch once for all of them."""
    percentiles = F.percentile_approx("value", list(quantiles.values()), accuracy)
    return [percentiles[i].alias(name) for i, name in enumerate(quantiles)]
