"""Time-based and count-based tumbling windows over series."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import floor_div
from millrace.operators.ordering import Ordering, ScanFrame, previous, row_count_scan
from millrace.operators.relational import prepare_lookup, expand_range
from millrace.readings import SERIES_KEY, time_order
from millrace.session import materialize

# Columns that define a series' window grid, all in microseconds. `horizon` is the latest sample's timestamp.
GRID_COLUMNS = ("origin", "width", "horizon")


def compute_series_bounds(readings: DataFrame) -> DataFrame:
    """Return each series' earliest timestamp (`origin`), latest timestamp (`horizon`) and sample `count`."""
    ts_micros = F.unix_micros("ts")
    aggs = (
        F.min(ts_micros).alias("origin"),
        F.max(ts_micros).alias("horizon"),
        F.count("*").alias("count"),
    )
    return materialize(readings.groupBy(*SERIES_KEY).agg(*aggs))


def with_time_windows(
    readings: DataFrame,
    width: Column | int,
    origin: datetime | None = None,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Add `GRID_COLUMNS` and `window_no`, the index of the sample's left-closed window of `width` microseconds.

    Each series' grid starts at its earliest sample, or is aligned to `origin` if given. The bounds from
    `compute_series_bounds` are aggregated and joined back, so a series is never shuffled into a single task.
    """
    bounds_lookup = prepare_lookup(bounds or compute_series_bounds(readings)).drop(
        "count"
    )
    df = readings.join(bounds_lookup, list(SERIES_KEY)).withColumn(
        "width", F.lit(width).cast("bigint")
    )
    if origin is not None:
        df = df.withColumn("origin", F.unix_micros(F.lit(origin)))
    return df.withColumn("window_no", window_number())


def window_number() -> Column:
    return floor_div(F.unix_micros("ts") - F.col("origin"), F.col("width"))


def window_start() -> Column:
    return F.timestamp_micros(F.col("origin") + F.col("window_no") * F.col("width"))


def window_end() -> Column:
    return F.timestamp_micros(
        F.col("origin") + (F.col("window_no") + 1) * F.col("width")
    )


def is_closed() -> Column:
    """A window is closed once its series has a sample strictly after the window's end."""
    return F.unix_micros(window_end()) < F.col("horizon")


def with_empty_windows(
    windows: DataFrame, ordering: Ordering, **fill_values: Column
) -> DataFrame:
    """Fill gaps by adding a row for every empty window between two non-empty ones.

    `windows` must have `GRID_COLUMNS`, `window_no` and the window start as `ts`, which `ordering` sorts by.
    `fill_values` gives the value of each measure in the added rows.
    """
    lagged_df = ordering.scan_derived(windows, _before=previous(F.col("window_no")))
    lagged_df = lagged_df.withColumnRenamed("window_no", "_occupied")
    range_start = F.coalesce(F.col("_before") + 1, F.col("_occupied"))
    grid = expand_range(
        lagged_df, SERIES_KEY, range_start, F.col("_occupied"), "window_no"
    )
    is_empty = F.col("window_no") != F.col("_occupied")
    measures = {
        name: F.when(is_empty, value).otherwise(F.col(name))
        for name, value in fill_values.items()
    }
    return grid.withColumns({"ts": window_start(), **measures}).drop(
        "_before", "_occupied"
    )


def with_row_numbers(readings: DataFrame) -> DataFrame:
    """Add `row_no`, the sample's 1-based position in time order, and `n_rows`, the row count of its series."""
    ordering = Ordering(readings, SERIES_KEY, time_order(readings))
    return ordering.scan(
        readings, row_no=row_count_scan(), n_rows=row_count_scan(ScanFrame.WHOLE)
    )


def block_number(size: Column | int) -> Column:
    return floor_div(F.col("row_no") - 1, size)


def in_full_block(size: Column | int) -> Column:
    return (block_number(size) + 1) * size <= F.col("n_rows")


def filter_full_blocks(numbered_readings: DataFrame, size: Column | int) -> DataFrame:
    """Add a 0-based `block_no` for blocks of `size` samples, and drop each series' trailing partial block."""
    return numbered_readings.filter(in_full_block(size)).withColumn(
        "block_no", block_number(size)
    )
