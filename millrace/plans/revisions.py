"""Propagate each load's changes through the steps of a stored flow.

The flow's input and each step's results are stored as journals: append-only changelogs whose `change` column is +1
for an inserted row and -1 for a retracted row. The current state is the sum of `change` grouped by all other columns.
Each step uses its input changes and anchors (daily statistics per series) to find the affected time ranges,
recomputes only those ranges, and records the diff against its previous results. Only that diff is passed to the
next step. See `restating` for how each step determines its ranges.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import DAY, floor_timestamp, utc_date
from millrace.operators.relational import union_all
from millrace.readings import SERIES_KEY
from millrace.session import materialize
from millrace.sinks.history import DATE_COLUMN, RangeLookup, HistoryTable
from millrace.sinks.tables import KeyedTable, Load

CHANGE_COLUMN = "change"


class Journal(HistoryTable):
    """An append-only changelog. `read` and `within` return current rows; `read_load` returns one load's changes."""

    def read(self, loads: Collection[Load] | None = None) -> DataFrame:
        return self._standing(super().read(loads).drop(DATE_COLUMN))

    def within(self, ranges: DataFrame | RangeLookup) -> DataFrame:
        return self._standing(self.changes_within(ranges))

    def changes_within(self, ranges: DataFrame | RangeLookup) -> DataFrame:
        return super().within(ranges)

    def _standing(self, changes: DataFrame) -> DataFrame:
        if len(self.loads()) == 1:
            return changes.drop(CHANGE_COLUMN)
        return (
            _compute_net_changes(changes)
            .withColumn(
                CHANGE_COLUMN,
                F.explode(F.array_repeat(CHANGE_COLUMN, F.col(CHANGE_COLUMN))),
            )
            .drop(CHANGE_COLUMN)
        )


@dataclass(frozen=True)
class Revision:
    """The changes one `load` made to a journal of readings. If `is_derived`, they may include retractions."""

    journal: Journal
    load: Load
    is_derived: bool = False

    @classmethod
    def of_input(cls, readings: DataFrame, journal: Journal, load: Load) -> Self:
        journal.write(compute_changes(readings), load)
        return cls(journal, load)

    @property
    def number(self) -> int:
        """The zero-based index of this load in the journal."""
        return self.journal.loads().index(self.load)

    @property
    def changes(self) -> DataFrame:
        return self.journal.read_load(self.load)

    @property
    def added(self) -> DataFrame:
        return self.changes.filter(F.col(CHANGE_COLUMN) > 0).drop(CHANGE_COLUMN)

    @property
    def withdrawn(self) -> DataFrame:
        return self.changes.filter(F.col(CHANGE_COLUMN) < 0).drop(CHANGE_COLUMN)

    def derive(
        self,
        results: Journal,
        load: Load,
        compute_full: Callable[[DataFrame], DataFrame],
        compute_incremental: Callable[[Self, Journal], DataFrame],
    ) -> Self:
        """Write a step's changes to `results`, unless an interrupted run already wrote them.

        The first load has no previous results to update, so it uses `compute_full`.
        """
        if not results.has(load):
            results.write(
                (
                    compute_incremental(self, results)
                    if self.number
                    else compute_changes(compute_full(self.added))
                ),
                load,
            )
        return Revision(results, load, is_derived=True)

    def within(self, ranges: DataFrame | RangeLookup) -> DataFrame:
        """Return the current rows in `ranges`. Input journals have no retractions, so they skip the aggregation."""
        return (
            self.journal.within(ranges)
            if self.is_derived
            else self.journal.changes_within(ranges).drop(CHANGE_COLUMN)
        )

    def around(self, keys: Sequence[str], period: int) -> DataFrame:
        """Return the current rows in each clock-aligned bucket of `period` microseconds where their `keys` changed."""
        if not self.number:
            return self.added
        period_start = floor_timestamp("ts", period).alias("_period")
        changed_periods = materialize(
            self.changes.select(*keys, period_start).distinct()
        )
        candidates_df = self.journal.within(
            spans(changed_periods, keys, F.col("_period"), F.lit(period))
        )
        return (
            candidates_df.select("*", period_start)
            .join(changed_periods, [*keys, "_period"], "left_semi")
            .drop("_period")
        )

    def save_anchors(self) -> None:
        """Update the anchors for the series and dates changed by this load.

        Inserted readings are merged into the existing anchors. Only days with a retraction are reread.
        """
        if self._anchors.has(self.load):
            return
        previous_anchors = [self.anchors(before=True)] if self.number else []
        updated_anchors = _merge_anchors(
            _to_anchors(self.changes), *previous_anchors
        ).filter(F.col(CHANGE_COLUMN) > 0)
        if self.number and self.is_derived and not self.withdrawn.isEmpty():
            retraction_days = self.withdrawn.select(
                *SERIES_KEY, floor_timestamp("ts", DAY).alias("day")
            )
            current_df = self.within(
                spans(retraction_days, SERIES_KEY, F.col("day"), F.lit(DAY))
            )
            updated_anchors = updated_anchors.union(
                _merge_anchors(
                    _to_anchors(compute_changes(current_df)), retraction_days
                )
            )
        self._anchors.write(updated_anchors.drop(CHANGE_COLUMN), self.load)

    def anchors(self, before: bool = False) -> DataFrame:
        """Return the daily statistics used to avoid rereading history, as of this load or `before` it.

        Each series and `day` has the row count `n`, the `first` and `last` timestamps in microseconds, and
        `first_known` and `last_known`, the timestamps of the first and last non-null values.
        """
        return self._anchors.read(
            [load for load in self._anchors.loads() if not before or load != self.load]
        )

    @property
    def _anchors(self) -> KeyedTable:
        return KeyedTable(
            self.journal.spark,
            f"{self.journal.path}/_anchors/{self.load.writer}",
            [*SERIES_KEY, "day"],
        )


def compute_changes(new_df: DataFrame, old_df: DataFrame | None = None) -> DataFrame:
    """Return the inserts (+1) and retractions (-1) that turn `old_df` into `new_df`."""
    inserts = new_df.withColumn(CHANGE_COLUMN, F.lit(1))
    if old_df is None:
        return inserts
    change = F.col(CHANGE_COLUMN)
    net_changes = _compute_net_changes(
        inserts.unionByName(
            old_df.select(*new_df.columns).withColumn(CHANGE_COLUMN, F.lit(-1))
        )
    )
    return net_changes.withColumn(
        CHANGE_COLUMN,
        F.explode(F.array_repeat(F.signum(change).cast("int"), F.abs(change))),
    )


def spans(
    intervals: DataFrame, keys: Sequence[str], start: Column, duration_micros: Column
) -> DataFrame:
    """Merge non-overlapping intervals into one covering range per key and `start` date."""
    end = F.timestamp_micros(F.max(F.unix_micros(start) + duration_micros)).alias("end")
    return (
        intervals.groupBy(*keys, utc_date(start).alias(DATE_COLUMN))
        .agg(F.min(start).alias("start"), end)
        .drop(DATE_COLUMN)
    )


def _to_anchors(changes: DataFrame) -> DataFrame:
    """Convert each row to a single-reading anchor, keeping its `change`."""
    ts_micros = F.unix_micros("ts")
    known_ts = F.when(F.col("value").isNotNull(), F.col("ts"))
    anchors = changes.select(
        *SERIES_KEY,
        floor_timestamp("ts", DAY),
        F.lit(1),
        ts_micros,
        ts_micros,
        known_ts,
        known_ts,
        CHANGE_COLUMN,
    )
    return anchors.toDF(
        *SERIES_KEY,
        "day",
        "n",
        "first",
        "last",
        "first_known",
        "last_known",
        CHANGE_COLUMN,
    )


def _merge_anchors(*anchor_dfs: DataFrame) -> DataFrame:
    """Aggregate `anchor_dfs` into one anchor per series and day, keeping the minimum `change`."""
    agg_funcs = {
        "first": F.min,
        "last": F.max,
        "first_known": F.min,
        "last_known": F.max,
        CHANGE_COLUMN: F.min,
    }
    agg_exprs = (agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    return (
        union_all(anchor_dfs)
        .groupBy(*SERIES_KEY, "day")
        .agg(F.zeroifnull(F.sum("n")).alias("n"), *agg_exprs)
    )


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*changes.drop(CHANGE_COLUMN).columns).agg(
        F.sum(CHANGE_COLUMN).cast("int").alias(CHANGE_COLUMN)
    )
