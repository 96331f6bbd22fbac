"""Skew-resistant window functions over ordered series.

`Window.partitionBy(series)` sorts each series in one task, which becomes a straggler when one machine has sent
a third of all rows. `Ordering` first samples the data. If no series is too long for a task, it uses that
plain window. Otherwise it samples split points from the data, evaluates the window within the slices between
them, and merges each slice's result with aggregates of the other slices. The result is exact for any split
points; they only affect how evenly the work is distributed.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.functions import statistics
from millrace.operators.relational import prepare_lookup, with_columns_evaluated_once
from millrace.readings import sort_key
from millrace.session import materialize, get_shuffle_partitions

# Row count above which a series is considered skewed. Defaults to the average shuffle partition size.
LONG_SERIES_SETTING = "spark.millrace.longSeriesRows"
MIN_LONG_SERIES_ROWS = 50_000
SAMPLED_ROWS_PER_LONG_SERIES = 200
SPLIT_POINTS_PER_PARTITION = 16
# Caps the size of both lookup tables: the split points, and the slice summaries (at most twice as many rows).
MAX_SPLIT_POINTS = 2**17
SLICE = "_slice"


class ScanFrame(Enum):
    """The window frame of a scan within its series."""

    UP_TO_HERE = auto()
    BEFORE = auto()
    NEXT = auto()
    WHOLE = auto()


@dataclass(frozen=True)
class Scan:
    """A window function that can be computed slice by slice.

    `function` is applied to the rows within each slice, and again across the per-slice `summary` aggregates.
    `merge` combines the within-slice result with the cross-slice result.
    """

    column: Column
    reach: ScanFrame
    function: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    summary: statistics.Aggregate | None = None

    def summarize(self, order_key: Column) -> Column:
        return (
            self.summary(self.column, order_key)
            if self.summary
            else self.function(self.column)
        )


def total(column: Column, frame: ScanFrame = ScanFrame.UP_TO_HERE) -> Scan:
    return Scan(
        column,
        frame,
        F.sum,
        lambda local, carry: F.coalesce(local + carry, local, carry),
    )


def row_count_scan(frame: ScanFrame = ScanFrame.UP_TO_HERE) -> Scan:
    """Build a scan for the 1-based row number, or for the series' row count with `ScanFrame.WHOLE`."""
    return total(F.lit(1), frame)


def max_scan(column: Column, frame: ScanFrame) -> Scan:
    return Scan(column, frame, F.max, F.greatest)


def lowest(column: Column, frame: ScanFrame) -> Scan:
    return Scan(column, frame, F.min, F.least)


def latest(column: Column, frame: ScanFrame = ScanFrame.UP_TO_HERE) -> Scan:
    """Build a scan for the last non-null value in the frame."""
    return Scan(
        column,
        frame,
        partial(F.last, ignorenulls=True),
        F.coalesce,
        statistics.last_known,
    )


def earliest(column: Column) -> Scan:
    """Build a scan for the first non-null value in the series."""
    return Scan(
        column,
        ScanFrame.WHOLE,
        partial(F.first, ignorenulls=True),
        F.coalesce,
        statistics.first_known,
    )


def previous(column: Column) -> Scan:
    """Build a scan for the last non-null value before the current row."""
    return latest(column, ScanFrame.BEFORE)


def lead_scan(column: Column) -> Scan:
    """Build a scan for the next row's value. `column` must not contain nulls."""
    return Scan(column, ScanFrame.NEXT, F.lead, F.coalesce, statistics.first_known)


class Ordering:
    """Partitions `df` into series by `keys`, sorted by `order`, with split points for skewed series.

    Construction triggers a pass over the key columns. `order` must be unique within a series unless `ties`
    is set, in which case it must be a single integer column and rows with equal values are treated as peers.
    A series with more than `longest` rows is treated as skewed even if it is smaller than an average partition.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        ties: bool = False,
        longest: float = math.inf,
    ):
        self.keys = list(keys)
        self.order = list(order)
        self._ties = ties
        self._max_cuts = min(
            2 * SPLIT_POINTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
            MAX_SPLIT_POINTS,
        )
        self._cuts = self._draw_cuts(df, longest)

    @property
    def is_sliced(self) -> bool:
        return self._cuts is not None

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan. If any series is sliced, `df` is read twice."""
        if not self.is_sliced:
            return self._scan_within(df, self.keys, scans)
        slice_keys = [*self.keys, SLICE]
        scanned_df = self._scan_within(self.sliced(df), slice_keys, scans)
        merged_cols = {
            name: _merge_scan_results(scan, F.col(name), F.col("_carried")[name])
            for name, scan in scans.items()
        }
        return (
            scanned_df.join(self._carried(df, scans), slice_keys, "left")
            .withColumns(merged_cols)
            .select(*(name for name in scanned_df.columns if name != SLICE))
        )

    def scan_derived(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Like `scan`, but materialize `df` first if any series is sliced.

        Use this for DataFrames that are derived from the original input and are expensive to recompute.
        """
        return self.scan(materialize(df) if self.is_sliced else df, **scans)

    def of_cut_series(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the sliced series. Spark pushes this filter down below any aggregation in `df`."""
        return df.join(self._cuts, self.keys, "left_semi").select(*df.columns)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add `SLICE`, a slice index that increases along each sliced series and is 0 for all others."""
        columns = [*df.columns, SLICE]
        df = df.withColumn(SLICE, F.lit(0))
        if not self.is_sliced:
            return df
        df = df.join(self._cuts, self.keys, "left")
        # Count the split points at or before the row by binary search, one bit of the count at a time.
        for bit in reversed(range(self._max_cuts.bit_length())):
            candidate_slice = F.col(SLICE) + 2**bit
            is_at_or_after_split = F.get("_cuts", candidate_slice - 1) <= sort_key(
                self.order
            )
            df = df.withColumn(
                SLICE,
                F.when(is_at_or_after_split, candidate_slice).otherwise(F.col(SLICE)),
            )
        # Each step references the previous one three times. For a join or filter on the slice, Catalyst would
        # inline all steps into one expression, which triples in size with every bit and exhausts the driver heap.
        return with_columns_evaluated_once(df.select(*columns), **{SLICE: F.col(SLICE)})

    def _draw_cuts(self, df: DataFrame, longest: float) -> DataFrame | None:
        min_skewed_rows = int(
            df.sparkSession.conf.get(LONG_SERIES_SETTING, None) or MIN_LONG_SERIES_ROWS
        )
        fraction = min(1.0, SAMPLED_ROWS_PER_LONG_SERIES / min_skewed_rows)
        sampled_df = df.select(*self.keys).sample(fraction, seed=0)
        series_counts = sampled_df.groupBy(*self.keys).agg(
            (F.count("*") / fraction).alias("count")
        )
        if (threshold := get_skew_threshold(series_counts, longest)) is None:
            return None
        # Counts are estimates, so series close to the threshold are split as well.
        skewed_series = materialize(
            series_counts.filter(F.col("count") > threshold / 2)
        )
        n_rows = skewed_series.agg(F.sum("count")).first()[0] or threshold
        split_points = (
            df.select(*self.keys, sort_key(self.order).alias("_cut"))
            .sample(min(0.5, self._max_cuts / 2 / n_rows), seed=0)
            .join(prepare_lookup(skewed_series), self.keys, "left_semi")
            .limit(self._max_cuts)
        )
        return prepare_lookup(
            split_points.groupBy(*self.keys).agg(
                F.sort_array(F.collect_set("_cut")).alias("_cuts")
            )
        )

    def _scan_within(
        self, df: DataFrame, keys: list[str], scans: dict[str, Scan]
    ) -> DataFrame:
        window_spec = Window.partitionBy(*keys).orderBy(*self.order)
        frame_between = (
            window_spec.rangeBetween if self._ties else window_spec.rowsBetween
        )
        frames = _build_window_frames(
            window_spec, frame_between, up_to_here=Window.currentRow
        )
        return df.withColumns(
            {
                name: scan.function(scan.column).over(frames[scan.reach])
                for name, scan in scans.items()
            }
        )

    def _carried(self, df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """Compute each slice's carry values: the contribution of the series' other slices to every scan."""
        summaries = (
            self.sliced(self.of_cut_series(df))
            .groupBy(*self.keys, SLICE)
            .agg(
                *(
                    scan.summarize(sort_key(self.order)).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        window_spec = Window.partitionBy(*self.keys).orderBy(SLICE)
        frames = _build_window_frames(
            window_spec, window_spec.rowsBetween, up_to_here=-1
        )
        carry_cols = (
            scan.function(F.col(name)).over(frames[scan.reach]).alias(name)
            for name, scan in scans.items()
        )
        return prepare_lookup(
            summaries.select(*self.keys, SLICE, F.struct(*carry_cols).alias("_carried"))
        )


def get_skew_threshold(
    series_counts: DataFrame, longest: float = math.inf
) -> int | None:
    """Return the maximum number of rows per task, or None if no `count` in `series_counts` exceeds it."""
    spark = series_counts.sparkSession
    n_rows, max_count = (
        n or 0 for n in series_counts.agg(F.sum("count"), F.max("count")).first()
    )
    rows_per_partition = max(
        MIN_LONG_SERIES_ROWS, n_rows / get_shuffle_partitions(spark)
    )
    threshold = int(
        spark.conf.get(LONG_SERIES_SETTING, None) or min(rows_per_partition, longest)
    )
    return threshold if max_count > threshold else None


def _build_window_frames(
    window_spec: WindowSpec,
    frame_between: Callable[[int, int], WindowSpec],
    up_to_here: int,
) -> dict[ScanFrame, WindowSpec]:
    return {
        ScanFrame.UP_TO_HERE: frame_between(Window.unboundedPreceding, up_to_here),
        ScanFrame.BEFORE: frame_between(Window.unboundedPreceding, -1),
        ScanFrame.NEXT: window_spec,
        ScanFrame.WHOLE: frame_between(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }


def _merge_scan_results(scan: Scan, local: Column, carry: Column) -> Column:
    return (
        F.coalesce(carry, local)
        if scan.reach is ScanFrame.WHOLE
        else scan.merge(local, carry)
    )
