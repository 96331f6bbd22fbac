"""Downsampling by time window or by sample count, with a per-sensor aggregation method and window size.

Both operators return readings, so they can be chained with any other step. The extra column `n` is the number
of samples aggregated into each row. Drop `metadata` beforehand if it is not needed: aggregation is faster without it.
"""

from collections.abc import Mapping
from datetime import datetime
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace import config
from millrace.functions.statistics import AGGREGATION_METHODS, Aggregate
from millrace.functions.times import SECOND
from millrace.operators import large_groups, windows
from millrace.operators.ordering import Ordering
from millrace.operators.policies import (
    PASS,
    PASS_THROUGH_NAMES,
    WITHHOLD,
    SensorPolicy,
    entry,
)
from millrace.operators.relational import union_all
from millrace.readings import (
    READING_COLUMNS,
    SERIES_KEY,
    bare,
    sort_key,
    time_order,
    with_value,
)

# A fleet-wide policy table may only use methods that preserve the sensor's unit of measurement.
TABLE_METHODS = ("mean", "median", "first", "last", "sum", "min", "max")
# Result of each method for an empty window; methods not listed here return null.
EMPTY_WINDOW_VALUES = {
    "sum": 0.0,
    "count": 0.0,
    "size": 0.0,
    "nunique": 0.0,
    "any": 0.0,
    "prod": 1.0,
    "all": 1.0,
}
# Within a block, `first` and `last` are positional and may return null.
BLOCK_METHODS = AGGREGATION_METHODS | {"first": F.min_by, "last": F.max_by}


class DownsamplePolicy(SensorPolicy):
    """Downsampling policy. Entries are `{"method": ..., "window_size": ...}` or the shorthand `[method, window_size]`."""

    SCHEMA = "method string, size bigint"
    OPTIONS = ("method", "window_size")
    # Regex for `window_size` in a policy table, and the multiplier that converts it to internal units.
    TABLE_SIZE: ClassVar[tuple[str, int]]

    @staticmethod
    def parse_size(size: Any) -> int:
        raise NotImplementedError

    @classmethod
    def parse_entry(cls, settings: Any) -> dict[str, Any]:
        if isinstance(settings, (list, tuple)):
            settings = dict(
                zip(
                    ("method", "window_size"),
                    config.items(settings, "an entry", length=2),
                )
            )
        (method,) = config.require_keys(settings, "method")
        if method in PASS_THROUGH_NAMES:
            return {"method": PASS}
        (size,) = config.require_keys(settings, "window_size")
        return {
            "method": config.validate_choice(method, AGGREGATION_METHODS, "method"),
            "size": cls.parse_size(size),
        }

    @classmethod
    def parse_row(cls) -> Column:
        (pattern, multiplier), method = cls.TABLE_SIZE, F.col("method_name")
        size = (
            F.regexp_extract("window_size", pattern, 1).try_cast("bigint") * multiplier
        )
        is_aggregate = method.isNotNull() & ~method.isin(
            [name for name in PASS_THROUGH_NAMES if name is not None]
        )
        method_error = F.when(
            ~method.isin(*TABLE_METHODS), F.format_string("unknown method '%s'", method)
        )
        size_error = F.when(
            F.zeroifnull(size) == 0,
            F.format_string("expected a positive size, got '%s'", "window_size"),
        )
        fields = F.when(is_aggregate, method).otherwise(PASS).alias("method"), F.when(
            is_aggregate, size
        ).alias("size")
        error = F.when(is_aggregate, F.coalesce(method_error, size_error))
        return F.struct(F.struct(*fields).alias("entry"), error.alias("error"))

    @property
    def aggregates(self) -> list[str]:
        return [method for method in self.methods if method not in (PASS, WITHHOLD)]


class TimePolicy(DownsamplePolicy):
    """Time-based downsampling policy; `window_size` is in seconds."""

    COMPONENT = "time_aggregator"
    TABLE_SIZE = r"^([0-9]{1,9})s?\z", SECOND
    parse_size = staticmethod(config.duration_micros)


class CountPolicy(DownsamplePolicy):
    """Count-based downsampling policy; `window_size` is a number of samples."""

    COMPONENT = "count_aggregator"
    TABLE_SIZE = r"^([0-9]{1,9})\z", 1
    parse_size = staticmethod(config.sample_count)


def downsample_by_time(
    readings: DataFrame,
    policy: TimePolicy,
    *,
    origin: datetime | None = None,
    include_open: bool = False,
    fill_empty: bool = False,
) -> DataFrame:
    """Aggregate readings into one row per time window.

    `ts` is the window start, `seq` is the window index, and `metadata` comes from the window's first sample.

    Windows are aligned to each series' earliest sample. Jobs that read only part of the history should set
    `origin`, for example to `times.EPOCH`. A window not yet closed by a later sample is omitted unless
    `include_open` is set, and empty windows are emitted only with `fill_empty`.
    """
    df = policy.only(policy.attach(readings), policy.aggregates)
    bounds = windows.compute_series_bounds(df)
    summary = summarize_windows(
        windows.with_time_windows(df, entry("size"), origin, bounds), policy, bounds
    )
    if fill_empty:
        summary = windows.with_empty_windows(
            summary, Ordering(df, SERIES_KEY, ["ts"]), **empty_window_measures()
        )
    if not include_open:
        summary = summary.filter(windows.is_closed())
    return union_passthrough_samples(
        summary.withColumn("seq", F.col("window_no")), readings, policy
    )


def downsample_by_count(readings: DataFrame, policy: CountPolicy) -> DataFrame:
    """Aggregate readings into one row per full block.

    `ts` is the timestamp of the block's last sample, and `seq` is the zero-based block index within the series.
    """
    df = windows.with_row_numbers(policy.only(readings, policy.aggregates))
    return union_passthrough_samples(summarize_blocks(df, policy), readings, policy)


def empty_window_measures() -> dict[str, Column]:
    """Return the measure columns for an empty window, based on its `method`."""
    value = _select_result_by_method(
        {name: F.lit(value) for name, value in EMPTY_WINDOW_VALUES.items()}
    )
    return {
        "n": F.lit(0),
        "first_seq": F.lit(None),
        "value": value,
        "metadata": F.lit(None),
    }


def summarize_windows(
    windowed_df: DataFrame, policy: TimePolicy, bounds: DataFrame | None = None
) -> DataFrame:
    """Aggregate samples by time window.

    The input must have the policy entry, grid and `window_no` columns. Precomputed `bounds` may save a pass.
    """

    def aggregate_methods(methods: list[str]) -> DataFrame:
        df = policy.only(windowed_df, methods).withColumn("method", entry("method"))
        df, agg_functions = large_groups.prepare_aggregation(
            df, [*SERIES_KEY, "window_no"], methods, bounds
        )
        # Group by timestamp first so that sort-based aggregation avoids most string comparisons.
        grouped = df.groupBy(
            windows.window_start().alias("ts"),
            *SERIES_KEY,
            "window_no",
            "method",
            *windows.GRID_COLUMNS,
        )
        return grouped.agg(
            *_build_aggregates(df, methods, agg_functions, sort_key(time_order(df)))
        )

    return union_all(
        aggregate_methods(methods)
        for methods in _group_methods_by_cost(windowed_df, policy.aggregates)
    )


def summarize_blocks(numbered_df: DataFrame, policy: CountPolicy) -> DataFrame:
    """Aggregate each full block of samples. The input must have `row_no` and `n_rows` columns."""
    blocks = windows.filter_full_blocks(
        policy.attach(numbered_df), entry("size")
    ).withColumn("method", entry("method"))
    summaries = (
        policy.only(blocks, methods)
        .groupBy(*SERIES_KEY, "block_no", "method")
        .agg(
            F.max_by("ts", "row_no").alias("ts"),
            *_build_aggregates(blocks, methods, BLOCK_METHODS, F.col("row_no")),
        )
        for methods in _group_methods_by_cost(blocks, policy.aggregates)
    )
    return union_all(summaries).withColumnRenamed("block_no", "seq")


def union_passthrough_samples(
    summary: DataFrame, readings: DataFrame, policy: DownsamplePolicy
) -> DataFrame:
    """Convert the summary to the readings schema and union it with the samples of pass-through sensors."""
    result = with_value(summary, F.col("value")).select(*READING_COLUMNS, "n")
    if PASS not in policy.methods:
        return result
    return union_all(
        [result, bare(policy.only(readings, [PASS])).withColumn("n", F.lit(1))]
    )


def _group_methods_by_cost(df: DataFrame, methods: list[str]) -> list[list[str]]:
    """Split out the methods that prevent hash aggregation, so that only their sensors incur a sort.

    A `metadata` column prevents hash aggregation for every method, so splitting would only add a second scan.
    """
    sort_based = [
        method
        for method in methods
        if method in ("first", "last", *large_groups.HOLISTIC_METHODS)
    ]
    hash_based = [method for method in methods if method not in sort_based]
    return (
        [hash_based, sort_based]
        if hash_based and sort_based and "metadata" not in df.columns
        else [methods]
    )


def _build_aggregates(
    df: DataFrame,
    methods: list[str],
    agg_functions: Mapping[str, Aggregate],
    order_key: Column,
) -> list[Column]:
    """Build aggregate expressions for `methods` only, applying each to the values of the sensors that use it."""
    results = {
        name: agg_functions[name](
            F.when(F.col("method") == name, F.col("value")), order_key
        ).cast("double")
        for name in methods
    }
    metadata = (
        F.min_by("metadata", order_key)
        if "metadata" in df.columns
        else F.lit(None).cast("string")
    )
    common_aggs = F.count("*").alias("n"), F.min("seq").alias("first_seq")
    return [
        *common_aggs,
        _select_result_by_method(results).alias("value"),
        metadata.alias("metadata"),
    ]


def _select_result_by_method(results: Mapping[str, Column]) -> Column:
    cases = (
        F.when(F.col("method") == name, result) for name, result in results.items()
    )
    return F.coalesce(*cases, F.lit(None).cast("double"))
