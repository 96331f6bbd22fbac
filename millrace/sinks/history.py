"""Historical readings partitioned by event date, with partition pruning for time range queries."""

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from millrace.files import escape_glob
from millrace.functions.numbers import floor_div
from millrace.functions.times import DAY, HOUR, utc_date
from millrace.operators.relational import (
    estimate_lookup_bytes,
    broadcast_if_small,
    union_all,
)
from millrace.readings import SERIES_KEY
from millrace.session import materialize
from millrace.sinks.tables import Load, Table
from millrace.sinks.workspace import Output, Workspace

DATE_COLUMN = "ts_date"
BUCKET_COLUMN = "device_bucket"
NUM_DEVICE_BUCKETS = 16


@dataclass(frozen=True)
class RangeLookup:
    """Time ranges as an hourly lookup table (`by_hour`), plus one row of pruning statistics per date (`dates`)."""

    by_hour: DataFrame
    dates: list[Row]


class HistoryTable(Table):
    """A table of rows with `device_id` and `ts`, optimized for per-device time range queries.

    Data is partitioned by date and device hash bucket, and files are sorted by device and timestamp. Rows with a
    null timestamp go to a separate partition. If `writer` is given, only that writer's rows are read.
    """

    def __init__(self, workspace: Workspace, name: str = "history", writer: str = "*"):
        super().__init__(
            workspace.spark, workspace.table(name).path, [DATE_COLUMN, BUCKET_COLUMN]
        )
        self._writer = writer

    def write(self, df: DataFrame, load: Load) -> None:
        partitioned_df = df.withColumns(
            {DATE_COLUMN: utc_date("ts"), BUCKET_COLUMN: _device_bucket()}
        ).hint("rebalance", DATE_COLUMN, BUCKET_COLUMN)
        super().write(
            partitioned_df.sortWithinPartitions(
                DATE_COLUMN, BUCKET_COLUMN, "device_id", "ts"
            ),
            load,
        )

    def loads(self, writer: str | None = None) -> list[Load]:
        return super().loads(writer or self._writer)

    def read(self, loads: Collection[Load] | None = None) -> DataFrame:
        return (
            super().read(self.loads() if loads is None else loads).drop(BUCKET_COLUMN)
        )

    def read_load(self, load: Load) -> DataFrame:
        return super().read_load(load).drop(DATE_COLUMN, BUCKET_COLUMN)

    def within(self, ranges: DataFrame | RangeLookup) -> DataFrame:
        """Return the rows that fall within `ranges`, joined with the matching range's extra columns.

        A range has a `device_id`, an optional `sensor`, an inclusive `start` and an exclusive `end`. A null bound
        means unbounded. Ranges for the same device or series should not overlap, or rows will be duplicated.

        Ranges are split by stored date, and only the buckets of the requested devices are scanned for each date,
        so a long range for one device does not widen the scan for others. They are then binned by hour and joined
        on device and hour, so each row is compared only with nearby ranges, however many its device has.
        """
        paths_by_day = self._date_folders()
        hour = floor_div(F.unix_micros("ts"), HOUR)
        lookup = (
            ranges
            if isinstance(ranges, RangeLookup)
            else build_range_lookup(ranges, self)
        )
        spans_by_filter = defaultdict(list)
        for (
            day,
            buckets,
            min_device_id,
            max_device_id,
            min_ts,
            max_ts,
            _,
        ) in lookup.dates:
            if day in paths_by_day:
                spans_by_filter[tuple(buckets), min_device_id, max_device_id].append(
                    (day, min_ts, max_ts)
                )

        schema = self._schema(list(self._folders(self._writer).values()))
        scans = []
        for (buckets, min_device_id, max_device_id), spans in spans_by_filter.items():
            days, min_timestamps, max_timestamps = zip(*spans)
            ts_bounds = (
                F.timestamp_micros(F.lit(micros))
                for micros in (min(min_timestamps), max(max_timestamps))
            )
            in_bounds = F.col("device_id").between(
                min_device_id, max_device_id
            ) & F.col("ts").between(*ts_bounds)
            paths = [path for day in days for path in paths_by_day[day]]
            scans.append(
                self._scan(paths, schema).filter(
                    F.col(BUCKET_COLUMN).isin(*buckets) & in_bounds
                )
            )
        scanned_df = union_all(
            scans or [self.spark.createDataFrame([], schema).limit(0)]
        ).drop("load", DATE_COLUMN, BUCKET_COLUMN)
        join_keys = [
            *(name for name in SERIES_KEY if name in lookup.by_hour.columns),
            "_hour",
        ]
        joined_df = scanned_df.withColumn("_hour", hour).join(lookup.by_hour, join_keys)
        in_range = F.unix_micros("ts").between(F.col("_first"), F.col("_last"))
        return joined_df.filter(in_range).drop("_day", "_hour", "_first", "_last")

    def _date_folders(self) -> dict[int, list[str]]:
        """Return the date partition paths, keyed by days since the Unix epoch."""
        paths_by_day = defaultdict(list)
        for load_folder in self._folders(self._writer).values():
            for path in self._files.glob(
                f"{escape_glob(load_folder)}/{DATE_COLUMN}=[^_]*"
            ):
                paths_by_day[
                    np.datetime64(path.rpartition("=")[2]).astype(int).item()
                ].append(path)
        return paths_by_day


def build_range_lookup(ranges: DataFrame, *history_tables: HistoryTable) -> RangeLookup:
    """Bin `ranges` and collect their statistics once, so `within` needs no extra pass for any of `history_tables`."""
    by_hour = materialize(
        _cut(
            ranges,
            sorted({day for table in history_tables for day in table._date_folders()}),
        )
    )
    bounds = F.min("device_id"), F.max("device_id"), F.min("_first"), F.max("_last")
    buckets = F.sort_array(F.collect_set(_device_bucket()))
    size = estimate_lookup_bytes(by_hour).alias("size")
    date_stats = by_hour.groupBy("_day").agg(buckets, *bounds, size).collect()
    return RangeLookup(
        broadcast_if_small(by_hour, sum(stats.size for stats in date_stats)), date_stats
    )


def store_history(readings: DataFrame, out: Output, table: str) -> DataFrame:
    """Write readings partitioned by date only, which avoids a shuffle, and return the stored rows."""
    return out.store(
        table,
        readings.withColumn(DATE_COLUMN, utc_date("ts")),
        partition_by=[DATE_COLUMN],
    )


def scan_history(
    history_df: DataFrame,
    sensors: Sequence[str],
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return the readings of `sensors` in [`start`, `end`), pruning all other date partitions."""
    df = history_df.filter(F.col("sensor").isin(*sensors))
    if start is not None:
        df = df.filter(
            (F.col(DATE_COLUMN) >= utc_date(F.lit(start))) & (F.col("ts") >= start)
        )
    if end is not None:
        inclusive_end = end - timedelta(microseconds=1)
        df = df.filter(
            (F.col(DATE_COLUMN) <= utc_date(F.lit(inclusive_end)))
            & (F.col("ts") <= inclusive_end)
        )
    return df.drop(DATE_COLUMN)


def prune_to_changed_dates(history_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Filter a date-partitioned table to the dates in `changes_df`. Distinct dates are few enough to collect."""
    dates = [
        row[0]
        for row in changes_df.select(F.unix_date(DATE_COLUMN)).distinct().collect()
    ]
    return history_df.filter(F.unix_date(DATE_COLUMN).isin(dates))


def _device_bucket() -> Column:
    return F.pmod(F.xxhash64("device_id"), NUM_DEVICE_BUCKETS).cast("int")


def _cut(ranges: DataFrame, days: list[int]) -> DataFrame:
    """Explode ranges into one row per `_hour` on `days`, with that day's inclusive bounds as `_first` and `_last`."""

    def clamp_start(day: Column) -> Column:
        return F.greatest(F.unix_micros("start"), day * DAY)

    def clamp_end(day: Column) -> Column:
        return F.least(F.unix_micros("end"), (day + 1) * DAY) - 1

    overlapping_days = F.filter(
        F.lit(days).cast("array<bigint>"),
        lambda day: clamp_start(day) <= clamp_end(day),
    )
    by_day = ranges.withColumn("_day", F.explode(overlapping_days))
    day = F.col("_day")
    by_day = by_day.withColumns(
        {"_first": clamp_start(day), "_last": clamp_end(day)}
    ).drop("start", "end")
    hours = F.sequence(
        floor_div(F.col("_first"), HOUR), floor_div(F.col("_last"), HOUR)
    )
    return by_day.withColumn("_hour", F.explode(hours))
