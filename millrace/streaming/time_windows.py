"""Streaming tumbling windows, anchored at each series' first sample in arrival order.

A window closes once a message for the same series has an event time strictly after the window's end. The watermark
is per series: neither other series nor processing time advance it. The state holds the samples of open windows, or
one partial aggregate per window where that is sufficient. Either form includes the series' maximum event time and
its window grid.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import floor_div
from millrace.operators import anonymize, summaries, windows
from millrace.operators.downsample import (
    TimePolicy,
    empty_window_measures,
    summarize_windows,
    union_passthrough_samples,
)
from millrace.operators.mask_policy import THIN, MaskPolicy
from millrace.operators.ordering import (
    Ordering,
    ScanFrame,
    max_scan,
    lowest,
    row_count_scan,
)
from millrace.operators.policies import ENTRY_COLUMN, WITHHOLD, entry
from millrace.operators.relational import expand_range, union_all
from millrace.readings import SERIES_KEY, arrival_order, bare, time_order
from millrace.session import materialize, run_concurrently
from millrace.sinks.envelopes import build_reading_json
from millrace.sinks.workspace import Output
from millrace.streaming import blocks
from millrace.streaming.state import StateStore

OPEN_SAMPLES_STATE = "open_samples"
EMITTED_STATE = "emitted"


def assign_windows(
    batch: DataFrame, buffered: DataFrame | None, origin: datetime | None = None
) -> DataFrame:
    """Assign a micro-batch and the `buffered` samples to windows. Both inputs must have each series' `width`.

    Adds the grid columns, `window_no`, `is_new`, `seen` (the maximum event time in the series' earlier messages),
    `was_open` (the window may have buffered samples) and, for late samples, the `reason`: `before_origin` or
    `window_closed`. If the width has changed since the samples were buffered, the new grid starts where the closed
    windows end. A grid aligned to a fixed `origin` extends in both directions, so no sample is `before_origin`.
    """
    df = batch.withColumn("held_origin", F.lit(None).cast("bigint"))
    if buffered is not None:
        same_width = F.col("width") == F.col("held.width")
        restored_origin = F.when(same_width, F.col("held.origin")).otherwise(
            F.col("held.open_from")
        )
        df = union_all(
            [df, buffered.withColumn("held_origin", restored_origin).drop("held")]
        )

    ts_micros = F.unix_micros("ts")
    is_new = F.col("held_origin").isNull()
    df = Ordering(df, SERIES_KEY, ["seq"], ties=True).scan(
        df,
        known_origin=lowest(F.col("held_origin"), ScanFrame.WHOLE),
        first_arrival=lowest(
            F.struct(*arrival_order(df), ts_micros.alias("at")), ScanFrame.WHOLE
        ),
        known_horizon=max_scan(F.when(~is_new, ts_micros), ScanFrame.WHOLE),
        seen=max_scan(ts_micros, ScanFrame.BEFORE),
        horizon=max_scan(ts_micros, ScanFrame.WHOLE),
    )
    default_origin = (
        F.col("first_arrival.at") if origin is None else F.unix_micros(F.lit(origin))
    )
    df = df.withColumns(
        {
            "is_new": is_new,
            "origin": F.coalesce("known_origin", default_origin),
            "seen": F.timestamp_micros(F.greatest("seen", "known_horizon")),
        }
    ).withColumn("window_no", windows.window_number())
    is_before_origin = F.lit(origin is None) & (F.col("window_no") < 0)
    reason = F.when(is_before_origin, "before_origin").when(
        windows.window_end() < F.col("seen"), "window_closed"
    )
    was_open = (
        F.unix_micros(windows.window_start()) <= F.col("known_horizon")
    ).eqNullSafe(True)
    df = df.withColumns(
        {"reason": F.when(F.col("is_new"), reason), "was_open": was_open}
    )
    return materialize(
        df.drop("held_origin", "known_origin", "first_arrival", "known_horizon")
    )


def get_open_samples(windowed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the samples to buffer for the next micro-batch, including `extra_columns`."""
    grid = F.struct(
        "origin", "width", _first_open_window_start().alias("open_from")
    ).alias("held")
    return windowed.filter(F.col("reason").isNull() & ~windows.is_closed()).select(
        *bare(windowed).columns, *extra_columns, grid
    )


def assign_windows_by_policy(
    batch: DataFrame,
    buffered: DataFrame | None,
    policy: TimePolicy,
    origin: datetime | None = None,
) -> DataFrame:
    """Apply `assign_windows` to the sensors that the policy aggregates, using each sensor's window width."""

    def with_width(df: DataFrame) -> DataFrame:
        return (
            policy.only(policy.attach(df), policy.aggregates)
            .withColumn("width", entry("size"))
            .drop(ENTRY_COLUMN)
        )

    return assign_windows(
        with_width(batch), None if buffered is None else with_width(buffered), origin
    )


def downsample_batch(
    batch: DataFrame,
    policy: TimePolicy,
    out: Output,
    origin: datetime | None = None,
    fill_empty: bool = False,
    keep_samples: bool = False,
    seq: Column | None = None,
) -> DataFrame:
    """Downsample the windows closed by this micro-batch and quarantine late samples.

    A window's `seq` defaults to its start in microseconds, so that downstream steps receive windows in event-time
    order. An alternative is the `first_seq` column, the minimum `seq` of the window's samples.

    An open window is stored as one partial aggregate, regardless of its sample count, unless its method needs every
    sample. If the policy changes between runs, open windows are finalized under their sensor's new policy entry. The
    result is exact with `keep_samples`, or when both methods are in `summaries.SUMMARY_FINALIZERS`. Otherwise the
    whole partial aggregate is assigned to the new window of its latest sample, and methods that need raw samples,
    such as passthrough, receive only that sample.
    """
    batch = bare(batch)
    buffered = out.state.load(OPEN_SAMPLES_STATE)
    windowed = assign_windows_by_policy(batch, buffered, policy, origin)
    incremental_methods = (
        []
        if keep_samples
        else [
            method
            for method in policy.aggregates
            if method in summaries.SUMMARY_FINALIZERS
        ]
    )
    on_time = policy.attach(windowed.filter(F.col("reason").isNull()))
    is_incremental = entry("method").isin(incremental_methods) & (
        F.col("was_open") | ~windows.is_closed()
    )
    state_parts = [get_open_samples(on_time.filter(~is_incremental))]
    closed_parts = []
    if incremental_methods:
        partial_aggregates = summaries.fold(
            on_time.filter(is_incremental),
            [*SERIES_KEY, "window_no", *windows.GRID_COLUMNS, "reason", ENTRY_COLUMN],
        )
        state_parts.append(
            get_open_samples(partial_aggregates, summaries.SUMMARY_COLUMN)
        )
        if buffered is not None:
            window_columns = {"ts": windows.window_start(), "method": entry("method")}
            finalized = partial_aggregates.withColumns(
                window_columns
                | summaries.measures_from_summary(entry("method"), incremental_methods)
            )
            closed_parts.append(finalized.filter(windows.is_closed()))
    if buffered is not None:
        state_parts.append(policy.only(buffered, [WITHHOLD]))
        batch = union_all([batch, bare(buffered)])
    _save_state_and_quarantine(windowed, union_all(state_parts), out)

    summary = summarize_windows(
        on_time.filter(~is_incremental & windows.is_closed()), policy
    )
    summary = union_all([summary, *closed_parts]).select(*summary.columns)
    if fill_empty:
        empty_windows = _get_closing_windows(windowed, out.state).join(
            summary, [*SERIES_KEY, "window_no"], "left_anti"
        )
        empty_windows = policy.attach(empty_windows).withColumns(
            {"method": entry("method"), "ts": windows.window_start()}
        )
        summary = summary.unionByName(
            empty_windows.withColumns(empty_window_measures()).select(*summary.columns)
        )
    return union_passthrough_samples(
        summary.withColumn("seq", F.unix_micros("ts") if seq is None else seq),
        batch,
        policy,
    )


def anonymize_batch(
    batch: DataFrame, policy: MaskPolicy, width: int, seed: str | None, out: Output
) -> DataFrame:
    """Mask the samples of the windows closed by this micro-batch and quarantine late samples.

    Downstream steps receive each window as one message: `seq` is the window start, and `pos` follows event-time order.
    """
    buffered = out.state.load(OPEN_SAMPLES_STATE)
    width_col = F.lit(width).cast("bigint")
    visible = policy.without(bare(batch), [WITHHOLD])
    windowed = assign_windows(
        visible.withColumn("width", width_col),
        buffered and buffered.withColumn("width", width_col),
    )
    _save_state_and_quarantine(windowed, get_open_samples(windowed), out)
    closed = windowed.filter(F.col("reason").isNull() & windows.is_closed())
    closed = Ordering(closed, [*SERIES_KEY, "window_no"], time_order(closed)).scan(
        closed, place=row_count_scan()
    )
    message_columns = {
        "seq": F.unix_micros(windows.window_start()),
        "pos": (F.col("place") - 1).cast("int"),
    }
    output_parts = [
        anonymize.mask_windows(closed, policy, seed).withColumns(message_columns)
    ]
    if THIN in policy.methods:
        samples_to_thin = policy.only(closed, [THIN]).withColumns(message_columns)
        output_parts.append(
            blocks.anonymize_batch(bare(samples_to_thin), policy, seed, out.state)
        )
    return union_all(bare(part) for part in output_parts)


def _save_state_and_quarantine(
    windowed: DataFrame, open_samples: DataFrame, out: Output
) -> None:
    """Save the state of open windows and quarantine late samples."""
    run_concurrently(
        windowed.sparkSession,
        lambda: out.state.save(OPEN_SAMPLES_STATE, open_samples),
        lambda: out.quarantine(
            windowed.withColumn("payload", build_reading_json(windowed))
        ),
    )


def _get_closing_windows(windowed: DataFrame, state: StateStore) -> DataFrame:
    """Return every window, including empty ones, between each series' last emitted window and its open window."""
    on_time = windowed.filter(F.col("reason").isNull())
    grids = on_time.groupBy(*SERIES_KEY, *windows.GRID_COLUMNS).agg(
        F.min("window_no").alias("earliest")
    )
    if (emitted := state.load(EMITTED_STATE)) is None:
        grids = grids.withColumn("until", F.lit(None).cast("bigint"))
    else:
        grids = grids.join(emitted, list(SERIES_KEY), "left")
    first_window = F.coalesce(
        floor_div(F.col("until") - F.col("origin"), F.col("width")), "earliest"
    )
    last_window = floor_div(F.col("horizon") - 1 - F.col("origin"), F.col("width")) - 1
    emitted_until = F.when(
        first_window <= last_window,
        F.col("origin") + (last_window + 1) * F.col("width"),
    ).otherwise(F.col("until"))
    state.save(EMITTED_STATE, grids.select(*SERIES_KEY, emitted_until.alias("until")))
    return expand_range(grids, SERIES_KEY, first_window, last_window, "window_no")


def _first_open_window_start() -> Column:
    """Return the start of the series' earliest open window."""
    latest = F.greatest(F.col("horizon") - 1, F.col("origin"))
    return latest - F.pmod(latest - F.col("origin"), F.col("width"))
