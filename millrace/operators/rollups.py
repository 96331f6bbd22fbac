"""UTC-aligned rollups. They store sums and counts so that coarser tiers can be computed from finer ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import floor_timestamp
from millrace.readings import (
    SERIES_KEY,
    arrival_order,
    filter_numeric,
    sort_key,
    time_order,
)


def deduplicate_samples(readings: DataFrame) -> DataFrame:
    """Keep the last numeric value to arrive for each series and timestamp.

    Resent samples are counted once, and corrections replace earlier values.
    """
    latest_value = F.max_by("value", sort_key(arrival_order(readings))).alias("value")
    return (
        filter_numeric(readings)
        .groupBy(*SERIES_KEY, "ts")
        .agg(latest_value, F.max("seq").alias("seq"))
    )


def roll_up(readings: DataFrame, width: int) -> DataFrame:
    """Aggregate each series' numeric values into windows of `width` microseconds."""
    order_key = sort_key(time_order(readings))
    return (
        filter_numeric(readings)
        .groupBy(floor_timestamp("ts", width).alias("window_start"), *SERIES_KEY)
        .agg(
            F.count("*").alias("n"),
            F.sum("value").alias("v_sum"),
            F.min("value").alias("v_min"),
            F.max("value").alias("v_max"),
            F.min_by("value", order_key).alias("v_first"),
            F.max_by("value", order_key).alias("v_last"),
        )
    )


def coarsen_rollup(rollup: DataFrame, width: int) -> DataFrame:
    """Re-aggregate a rollup into windows of `width`, which must be a multiple of its current width."""
    finer_rollup = rollup.withColumnRenamed("window_start", "ts")
    return finer_rollup.groupBy(
        floor_timestamp("ts", width).alias("window_start"), *SERIES_KEY
    ).agg(
        F.sum("n").alias("n"),
        F.sum("v_sum").alias("v_sum"),
        F.min("v_min").alias("v_min"),
        F.max("v_max").alias("v_max"),
        F.min_by("v_first", "ts").alias("v_first"),
        F.max_by("v_last", "ts").alias("v_last"),
    )


def with_mean(rollup: DataFrame) -> DataFrame:
    return rollup.withColumn("v_mean", F.col("v_sum") / F.col("n"))
