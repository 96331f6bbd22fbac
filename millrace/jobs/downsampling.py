"""Batch jobs that downsample historical readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.config import Settings
from millrace.functions.statistics import AGGREGATION_METHODS
from millrace.functions.times import DAY, EPOCH, HOUR, MINUTE, SECOND
from millrace.operators import large_groups, rollups, windows
from millrace.operators.downsample import (
    CountPolicy,
    TimePolicy,
    downsample_by_count,
    downsample_by_time,
)
from millrace.operators.ordering import Ordering
from millrace.operators.policies import resolve_entries
from millrace.operators.relational import union_all
from millrace.readings import SERIES_KEY, sort_key, time_order
from millrace.session import run_concurrently
from millrace.sinks.workspace import Workspace
from millrace.sources import landed

TIME_POLICY = {
    "default": {"method": "mean", "window_size": "5s"},
    "vibration": {"method": "median", "window_size": "5s"},
    "pressure": {"method": "last", "window_size": "10s"},
}
QUARTER_HOUR_POLICY = {
    "default": ["mean", "900s"],
    "vibration": ["max", "900s"],
    "running": ["sum", "900s"],
}
COUNT_POLICY = {
    "default": ["mean", 5],
    "vibration": ["median", 5],
    "pressure": ["last", 5],
}

# Maps each output column to its aggregation method.
WINDOW_STATISTICS = {
    "n_rows": "size",
    "n": "count",
    "n_unique": "nunique",
    "v_mean": "mean",
    "v_median": "median",
    "v_min": "min",
    "v_max": "max",
    "v_first": "first",
    "v_last": "last",
    "v_sum": "sum",
    "v_product": "prod",
    "v_std": "std",
    "v_var": "var",
    "v_sem": "sem",
    "v_skew": "skew",
    "any_nonzero": "any",
    "all_nonzero": "all",
}
BLOCK_FEATURES = {
    "n": "count",
    "v_mean": "mean",
    "v_std": "std",
    "v_var": "var",
    "v_kurtosis": "kurtosis",
}
TIERS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


def time_window(
    spark: SparkSession, data_dir: str, policy: Settings = TIME_POLICY
) -> DataFrame:
    """Aggregate each closed tumbling window to one value, with windows aligned to each series' first sample."""
    downsampled = downsample_by_time(
        landed.readings(spark, data_dir), TimePolicy.from_config(policy)
    )
    return downsampled.select(
        *SERIES_KEY, F.col("ts").alias("window_start"), "n", "value", "metadata"
    )


def policy_downsample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Downsample all series by time window according to the policy table.

    Invalid policy entries are written to the `configuration_errors` table, and their sensors are excluded.
    """
    policy = TimePolicy.from_table(landed.read(spark, data_dir, "sensor_policies"))
    out = Workspace(spark, out_dir).output(
        "configuration-errors", landed.paths(data_dir, "sensor_policies")
    )
    downsampled, _ = run_concurrently(
        spark,
        lambda: downsample_by_time(_read_without_metadata(spark, data_dir), policy),
        lambda: out.store("configuration_errors", policy.errors),
    )
    return downsampled.select(*SERIES_KEY, "seq", "ts", "value")


def clock_downsample(
    spark: SparkSession, data_dir: str, policy: Settings = QUARTER_HOUR_POLICY
) -> DataFrame:
    """Resample all series to UTC-aligned windows, including empty and open ones, so that they can be compared."""
    readings = _read_without_metadata(spark, data_dir)
    policy = TimePolicy.from_config(policy)
    downsampled = downsample_by_time(
        readings, policy, origin=EPOCH, include_open=True, fill_empty=True
    )
    return downsampled.select(
        *SERIES_KEY, F.col("ts").alias("window_start"), "n", "value"
    )


def window_methods(spark: SparkSession, data_dir: str, seconds: int = 10) -> DataFrame:
    """Compute all statistics for each window, including the final open one, to help choose an aggregation method."""
    windowed = windows.with_time_windows(
        landed.readings(spark, data_dir), seconds * SECOND
    )
    windowed, agg_funcs = large_groups.prepare_aggregation(
        windowed, [*SERIES_KEY, "window_no"], WINDOW_STATISTICS.values()
    )
    value = F.col("value")
    order_key = sort_key(time_order(windowed))
    agg_exprs = (
        agg_funcs[method](value, order_key).alias(name)
        for name, method in WINDOW_STATISTICS.items()
    )
    grouped = windowed.groupBy(
        windows.window_start().alias("window_start"), *SERIES_KEY
    )
    return grouped.agg(*agg_exprs).select(
        *SERIES_KEY, "window_start", *WINDOW_STATISTICS
    )


def fill_empty_windows(
    spark: SparkSession, data_dir: str, seconds: int = 60
) -> DataFrame:
    """Aggregate every closed window of each series, including empty windows. Values are not interpolated."""
    readings = landed.readings(spark, data_dir)
    non_empty_windows = (
        windows.with_time_windows(readings, seconds * SECOND)
        .groupBy(*SERIES_KEY, "window_no", *windows.GRID_COLUMNS)
        .agg(
            F.count("value").alias("n"),
            F.coalesce(F.sum("value"), F.lit(0.0)).alias("v_sum"),
        )
        .withColumn("ts", windows.window_start())
    )
    all_windows = windows.with_empty_windows(
        non_empty_windows,
        Ordering(readings, SERIES_KEY, ["ts"]),
        n=F.lit(0),
        v_sum=F.lit(0.0),
    )
    return all_windows.filter(windows.is_closed()).select(
        *SERIES_KEY,
        F.col("ts").alias("window_start"),
        "n",
        "v_sum",
        F.try_divide("v_sum", "n").alias("v_mean"),
    )


def count_window(
    spark: SparkSession, data_dir: str, policy: Settings = COUNT_POLICY
) -> DataFrame:
    """Aggregate each full block of samples to one value, using the block's last timestamp."""
    downsampled = downsample_by_count(
        _read_without_metadata(spark, data_dir), CountPolicy.from_config(policy)
    )
    return downsampled.select(
        *SERIES_KEY, F.col("seq").alias("block_no"), "ts", "value"
    )


def policy_count_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample all series by sample count according to the policy table. `n` is the input sample count per row."""
    policy = CountPolicy.from_table(landed.read(spark, data_dir, "sensor_policies"))
    return downsample_by_count(_read_without_metadata(spark, data_dir), policy).select(
        *SERIES_KEY, "seq", "ts", "n", "value"
    )


def window_features(
    spark: SparkSession, data_dir: str, block_size: int = 10
) -> DataFrame:
    """Compute summary statistics for each full block, so that features can be shared instead of raw samples."""
    blocks = windows.filter_full_blocks(
        windows.with_row_numbers(landed.readings(spark, data_dir)), block_size
    )
    features = (
        AGGREGATION_METHODS[method](F.col("value"), F.col("row_no")).alias(name)
        for name, method in BLOCK_FEATURES.items()
    )
    return blocks.groupBy(*SERIES_KEY, "block_no").agg(
        F.max("ts").alias("ts"), *features
    )


def resolve_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective policy entry for each series and component, with the number of samples it affects."""
    series_counts = (
        landed.read(spark, data_dir, "readings")
        .groupBy(*SERIES_KEY)
        .agg(F.count("*").alias("n_samples"))
    )
    resolved = resolve_entries(
        series_counts, landed.read(spark, data_dir, "sensor_policies")
    )
    return resolved.select(
        *SERIES_KEY,
        "component",
        "is_default",
        "method_name",
        "window_size",
        "settings",
        "n_samples",
    )


def rollup_cascade(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write minute, hour and day rollups. Only the minute tier reads raw samples; the rest aggregate the previous tier."""
    out = Workspace(spark, out_dir).output(
        "rollup-cascade", landed.paths(data_dir, "readings")
    )
    tier_dfs, previous_rollup = [], None
    for tier, width in TIERS.items():
        rollup = (
            rollups.coarsen_rollup(previous_rollup, width)
            if tier_dfs
            else rollups.roll_up(landed.readings(spark, data_dir), width)
        )
        previous_rollup = out.store(f"rollup_{tier}", rollups.with_mean(rollup))
        tier_dfs.append(previous_rollup.withColumn("tier", F.lit(tier)))
    return union_all(tier_dfs).select(
        "tier",
        *SERIES_KEY,
        "window_start",
        "n",
        "v_mean",
        "v_min",
        "v_max",
        "v_first",
        "v_last",
    )


def _read_without_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.readings(spark, data_dir).drop("metadata")
