"""Incremental recomputation for each step of a stored flow, reading only the data that an input revision can affect.

Each step function takes the input `revision` and the journal of the step's existing `results`, and returns the changes
to those results. Applying them gives the same output as a full recomputation, regardless of how late samples arrive.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.numbers import floor_div
from millrace.functions.times import DAY, floor_timestamp
from millrace.operators import anonymize, billing, downsample, records, windows
from millrace.operators.alignment import select_sensors
from millrace.operators.mask_policy import THIN, MaskPolicy
from millrace.operators.metering import MeterConfig
from millrace.operators.policies import ENTRY_COLUMN, WITHHOLD, SensorPolicy, entry
from millrace.operators.relational import prepare_lookup, expand_range, union_all
from millrace.plans.revisions import (
    CHANGE_COLUMN,
    Journal,
    Revision,
    compute_changes,
    spans,
)
from millrace.readings import SERIES_KEY, bare, time_order
from millrace.session import materialize, run_concurrently
from millrace.sinks.history import build_range_lookup

# Relative tolerance for floating-point error from summing in a different order, which does not count as a change.
_ROUNDING_TOLERANCE = 1e-12


def time_windows(
    revision: Revision,
    results: Journal,
    policy: downsample.TimePolicy,
    origin: datetime | None,
    include_open: bool,
) -> DataFrame:
    """Recompute the windows that contain a change, plus the old and new last windows, which may have closed.

    A series is fully recomputed only if a change to its earliest timestamp shifts its window grid.
    """
    changes = policy.only(revision.changes, policy.aggregates)
    grids = prepare_lookup(
        _compute_window_grids(revision, changes, policy, entry("size"), origin)
    )
    input_df, old_df = _read_in_ranges(
        _get_affected_window_ranges(
            revision, _with_horizon_windows(changes, grids), grids
        ),
        revision,
        results,
    )
    summary = downsample.summarize_windows(
        policy.attach(_assign_windows(input_df, grids)), policy
    )
    summary = summary.filter(F.lit(include_open) | windows.is_closed())
    return _drop_rounding_changes(
        _diff_with_passthrough(
            summary.withColumn("seq", F.col("window_no")), old_df, revision, policy
        )
    )


def gapless_windows(
    revision: Revision,
    results: Journal,
    policy: downsample.TimePolicy,
    origin: datetime | None,
    include_open: bool,
) -> DataFrame:
    """Recompute windows as in `time_windows`, but include empty windows in the results.

    If a series' start or end moves, all windows between the old and new boundary are added or removed, even if they
    contain no change. These are the windows up to `head_window` and from `tail_window` onward. If the two ranges
    overlap, the series is fully recomputed.
    """
    changes = policy.only(revision.changes, policy.aggregates)
    series_starts = (F.col("earliest"), F.col("old_earliest"))
    series_ends = (F.col("horizon"), F.col("old_horizon"))
    head_window = F.when(
        series_starts[0] != series_starts[1],
        _window_number_at(F.greatest(*series_starts)),
    )
    tail_window = F.when(
        series_ends[0] != series_ends[1], _window_number_at(F.least(*series_ends) - 1)
    )
    grids = _compute_window_grids(revision, changes, policy, entry("size"), origin)
    grids = prepare_lookup(
        grids.withColumn(
            "moved", F.col("moved") | (head_window >= tail_window).eqNullSafe(True)
        )
    )

    def build_ranges(first: Column, last: Column) -> DataFrame:
        start, end = (
            F.timestamp_micros(F.col("origin") + window_no * F.col("width"))
            for window_no in (first, last + 1)
        )
        return grids.filter(~F.col("moved") & (first <= last)).select(
            *SERIES_KEY, start.alias("start"), end.alias("end")
        )

    is_boundary_window = (
        (F.col("window_no") <= head_window) | (F.col("window_no") >= tail_window)
    ).eqNullSafe(True)
    inner_ranges = _get_affected_window_ranges(
        revision, _assign_windows(changes, grids).filter(~is_boundary_window), grids
    )
    boundary_ranges = build_ranges(
        _window_number_at(F.least(*series_starts)), head_window
    ), build_ranges(tail_window, _window_number_at(F.greatest(*series_ends)))
    ranges = materialize(union_all([inner_ranges, *boundary_ranges]))
    input_df, old_df = _read_in_ranges(ranges, revision, results)
    non_empty_windows = downsample.summarize_windows(
        policy.attach(_assign_windows(input_df, grids)), policy
    )
    summary = _with_empty_windows(
        non_empty_windows, policy.attach(ranges.join(grids, list(SERIES_KEY)))
    )
    summary = summary.filter(F.lit(include_open) | windows.is_closed())
    return _drop_rounding_changes(
        _diff_with_passthrough(
            summary.withColumn("seq", F.col("window_no")), old_df, revision, policy
        )
    )


def count_blocks(
    revision: Revision, results: Journal, policy: downsample.CountPolicy
) -> DataFrame:
    """Recompute each series' blocks from its first change, since a change shifts all later blocks.

    Earlier dates are not reread; their row counts come from the anchors.
    """
    input_df, old_df = _read_from_first_change(
        revision,
        results,
        policy,
        policy.only(revision.changes, policy.aggregates),
        "size",
    )
    summary = downsample.summarize_blocks(input_df.filter("row_no > n_settled"), policy)
    return _drop_rounding_changes(
        _diff_with_passthrough(
            summary, old_df.filter("seq * size >= n_settled"), revision, policy
        )
    )


def masks(
    revision: Revision, results: Journal, policy: MaskPolicy, seed: str | None
) -> DataFrame:
    """Recompute masked samples. Block methods follow `count_blocks`; the others need only the changed samples."""
    new_df, old_df = (
        bare(anonymize.mask_samples(bare(input_df), policy))
        for input_df in (revision.added, revision.withdrawn)
    )
    change_dfs = [compute_changes(new_df, old_df if revision.is_derived else None)]
    if any(method in anonymize.BLOCK_MASK_METHODS for method in policy.methods):
        changes = policy.only(revision.changes, anonymize.BLOCK_MASK_METHODS)
        input_df, released_df = _get_affected_block_samples(
            revision, results, policy, changes
        )
        change_dfs.append(
            compute_changes(
                bare(anonymize.mask_blocks(input_df, policy, seed)), released_df
            )
        )
    return union_all(change_dfs)


def timed_masks(
    revision: Revision,
    results: Journal,
    policy: MaskPolicy,
    width: int,
    seed: str | None,
) -> DataFrame:
    """For release by time, the windows that `time_windows` would choose are redone.

    Thinning counts whole series, so it goes like `count_blocks` from the first of those windows on.
    """
    changes = policy.without(revision.changes, [WITHHOLD])
    grids = prepare_lookup(
        _compute_window_grids(
            revision, changes, policy, F.lit(width).cast("bigint"), origin=None
        )
    )
    affected_times = _with_horizon_windows(changes, grids)
    input_df, released_df = _read_in_ranges(
        policy.without(
            _get_affected_window_ranges(revision, affected_times, grids), [THIN]
        ),
        revision,
        results,
    )
    new_dfs = [
        anonymize.mask_windows(
            _assign_windows(input_df, grids).filter(windows.is_closed()), policy, seed
        )
    ]
    old_dfs = [released_df]
    if THIN in policy.methods:
        window_starts = _assign_windows(
            policy.only(affected_times, [THIN]), grids
        ).withColumn("ts", F.least("ts", windows.window_start()))
        input_df, released_df = _get_affected_block_samples(
            revision, results, policy, window_starts
        )
        new_dfs.append(
            anonymize.mask_blocks(
                _assign_windows(input_df, grids).filter(windows.is_closed()),
                policy,
                seed,
            )
        )
        old_dfs.append(released_df)
    return _drop_rounding_changes(
        compute_changes(union_all(map(bare, new_dfs)), union_all(map(bare, old_dfs)))
    )


def bills(revision: Revision, results: Journal, plan: billing.BillingPlan) -> DataFrame:
    """Recompute each device's bills from the window of its first change, resuming from the preceding bill's totals.

    A device is fully recomputed only if its grid has shifted or a sensor had not reported by that window. Devices
    with a missing sensor, or whose clock stopped before the change, are not read.
    """
    earliest_changes = _get_earliest_changes(
        select_sensors(revision.changes, plan.meter.sensors), ["device_id"]
    )
    new_bounds, old_bounds = (
        _get_device_clock_bounds(
            revision.anchors(before=name == "before"), plan.meter, name
        )
        for name in ("now", "before")
    )
    devices = earliest_changes.join(new_bounds, "device_id").join(
        old_bounds, "device_id", "left"
    )
    is_billable, was_billable = (
        F.col(name)["complete_from"].isNotNull() for name in ("now", "before")
    )
    is_in_clock_range = F.col("since") <= F.greatest(
        "now.last_tick", "before.last_tick"
    )
    devices = devices.filter(
        (is_billable != was_billable) | (is_billable & is_in_clock_range)
    )
    devices = devices.withColumn("origin", F.unix_micros("now.first_tick"))
    n_settled = billing.billing_window_number(
        F.least("since", "now.last_tick", "before.last_tick"), plan
    )
    settled_until = F.timestamp_micros(F.col("origin") + n_settled * plan.width)
    had_all_sensors = (F.col("now.complete_from") <= settled_until) & (
        F.col("before.complete_from") <= settled_until
    )
    can_resume = (
        (n_settled > 0)
        & (F.col("now.first_tick") == F.col("before.first_tick"))
        & had_all_sensors
    )
    resume_points = prepare_lookup(
        devices.select(
            "device_id", "origin", F.when(can_resume, settled_until).alias("since")
        )
    )
    input_df, old_df = _read_since(revision, results, plan.meter.sensors, resume_points)

    is_settled = F.col("ts").eqNullSafe(F.col("since"))
    seconds = F.zeroifnull(
        F.try_divide("fixed_cost", F.lit(plan.tariff.fixed_cost_per_second))
    )
    account_columns = (
        "device_id",
        "origin",
        F.col("window_no") + 1,
        "total_kwh",
        seconds,
        "quantity",
    )
    accounts = materialize(
        old_df.filter(is_settled)
        .select(*account_columns)
        .toDF(*billing.ACCOUNT_COLUMNS)
    )
    running_totals = billing.accumulate_onto_accounts(
        input_df.join(resume_points, "device_id"), accounts, plan
    )
    new_df = billing.price_windows(
        running_totals, plan, first_window=F.col("first_unbilled")
    )
    return compute_changes(with_window_end_ts(new_df), old_df.filter(~is_settled))


def with_window_end_ts(bills_df: DataFrame) -> DataFrame:
    """Add the `ts` column that a journal partitions by, set to each bill's window end."""
    return bills_df.withColumn("ts", F.col("window_end"))


def classified_records(
    revision: Revision, results: Journal, rules: records.RecordRules
) -> DataFrame:
    """Recompute each device's records from its first change onward."""
    sensors = list(rules.sensors.values())
    earliest_changes = _get_earliest_changes(
        select_sensors(revision.changes, sensors), ["device_id"]
    )
    input_df, old_df = _read_since(revision, results, sensors, earliest_changes)
    new_df = rules.classify(input_df)
    return compute_changes(
        new_df.join(earliest_changes, "device_id")
        .filter("ts >= since")
        .select(*new_df.columns),
        old_df,
    )


def episodes(
    revision: Revision, results: Journal, derive: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Given a revision of records, recompute the episodes that had not ended before each device's first change."""
    earliest_changes = _get_earliest_changes(revision.changes, ["device_id"])
    old_df = materialize(
        results.read()
        .join(earliest_changes, "device_id")
        .filter("end_ts IS NULL OR end_ts >= since")
    )
    range_starts = (
        earliest_changes.union(old_df.select("device_id", "start_ts"))
        .groupBy("device_id")
        .agg(F.min("since").alias("start"))
    )
    ranges = range_starts.withColumn("end", F.lit(None).cast("timestamp"))
    return compute_changes(derive(materialize(revision.journal.within(ranges))), old_df)


def build_change_log(revision: Revision) -> DataFrame:
    """Return the `action` and the current `n` and `value` for each series and timestamp whose reading changed.

    The action is `inserted`, `deleted` or `restated`. Windows that were only renumbered on their grid are omitted.
    """
    changes = revision.changes
    measures = F.struct(
        (F.col("n") if "n" in changes.columns else F.lit(1)).cast("bigint").alias("n"),
        "value",
    )
    new_and_old = (
        F.max_by(measures, F.when(F.col(CHANGE_COLUMN) == sign, F.col("seq")))
        for sign in (1, -1)
    )
    paired_df = changes.groupBy(*SERIES_KEY, "ts").agg(*new_and_old)
    new = F.col("now")
    old = F.col("before")
    is_close = new.value.eqNullSafe(old.value) | (
        F.abs(new.value - old.value) <= _ROUNDING_TOLERANCE * (1 + F.abs(new.value))
    )
    is_changed = ~((new.n == old.n) & is_close).eqNullSafe(True)
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("restated")
        .alias("action")
    )
    return (
        paired_df.toDF(*SERIES_KEY, "ts", "now", "before")
        .filter(is_changed)
        .select(*SERIES_KEY, "ts", action, "now.*")
    )


def _get_earliest_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    return prepare_lookup(changes.groupBy(*keys).agg(F.min("ts").alias("since")))


def _read_in_ranges(
    ranges: DataFrame, revision: Revision, results: Journal
) -> list[DataFrame]:
    """Read the step's input and existing results within `ranges`."""
    range_lookup = build_range_lookup(ranges, revision.journal, results)
    return [
        materialize(revision.within(range_lookup).drop("n")),
        results.within(range_lookup),
    ]


def _read_since(
    revision: Revision, results: Journal, sensors: list[str], devices: DataFrame
) -> list[DataFrame]:
    """Read the `sensors` input and the dependent results for each device from `since`, or in full if it is null.

    The input starts at each sensor's last value before that day, however old, or otherwise at the start of the day.
    """
    since_day = floor_timestamp("since", DAY)
    lookback_start = F.coalesce(
        F.max(F.when(F.col("day") < since_day, F.col("last_known"))),
        F.min(since_day),
        F.min("day"),
    )
    anchors = (
        revision.anchors()
        .filter(F.col("sensor").isin(sensors))
        .join(devices, "device_id")
    )
    input_ranges = materialize(
        anchors.groupBy("sensor", *devices.columns).agg(
            lookback_start.alias("start"), _end_of_last_day()
        )
    )
    result_bounds = F.coalesce("since", F.min("start")).alias("start"), F.max(
        "end"
    ).alias("end")
    return run_concurrently(
        results.spark,
        lambda: materialize(bare(revision.journal.within(input_ranges))),
        lambda: results.within(
            input_ranges.groupBy(*devices.columns).agg(*result_bounds)
        ),
    )


def _get_series_time_ranges(revision: Revision, series: DataFrame) -> DataFrame:
    """Return one range per series covering its readings before and after the load, and their windows of `width`."""
    start = F.timestamp_micros(F.min(F.col("first") - F.col("width") + 1)).alias(
        "start"
    )
    anchors = revision.anchors().union(revision.anchors(before=True))
    return (
        anchors.join(series, list(SERIES_KEY))
        .groupBy(*SERIES_KEY)
        .agg(start, _end_of_last_day())
    )


def _end_of_last_day() -> Column:
    return F.timestamp_micros(F.unix_micros(F.max("day")) + DAY).alias("end")


def _get_device_clock_bounds(
    anchors: DataFrame, meter: MeterConfig, struct_name: str
) -> DataFrame:
    """Return a struct per device of `first_tick`, `last_tick` and `complete_from`, the time all sensors have a value."""
    by_series = anchors.filter(F.col("sensor").isin(meter.sensors)).groupBy(*SERIES_KEY)
    series_bounds = by_series.agg(
        F.min("first_known").alias("first"), F.max("last_known").alias("last")
    )
    is_clock = F.col("sensor") == meter.clock
    clock_bounds = (
        F.max(F.when(is_clock, F.col(bound))).alias(f"{bound}_tick")
        for bound in ("first", "last")
    )
    complete_from = F.when(
        F.count("first") == len(meter.sensors), F.max("first")
    ).alias("complete_from")
    return series_bounds.groupBy("device_id").agg(
        F.struct(*clock_bounds, complete_from).alias(struct_name)
    )


def _compute_window_grids(
    revision: Revision,
    changes: DataFrame,
    policy: SensorPolicy,
    width: Column,
    origin: datetime | None,
) -> DataFrame:
    """Return each changed series' `windows.GRID_COLUMNS`, its `earliest` time, and whether its grid has `moved`.

    `old_earliest` and `old_horizon` are the series' time bounds before the load.
    """
    new_bounds, old_bounds = (
        revision.anchors(before=bool(prefix))
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("first").alias(f"{prefix}earliest"),
            F.max("last").alias(f"{prefix}horizon"),
        )
        for prefix in ("", "old_")
    )
    grids = new_bounds.join(
        changes.select(*SERIES_KEY).distinct(), list(SERIES_KEY), "left_semi"
    ).join(old_bounds, list(SERIES_KEY), "left")
    new_origin, old_origin = F.col("earliest"), F.col("old_earliest")
    if origin is not None:
        new_origin, old_origin = (
            F.when(earliest.isNotNull(), F.unix_micros(F.lit(origin)))
            for earliest in (new_origin, old_origin)
        )
    has_moved = ~(new_origin == old_origin).eqNullSafe(True)
    return (
        policy.attach(grids)
        .withColumns({"origin": new_origin, "width": width, "moved": has_moved})
        .drop(ENTRY_COLUMN)
    )


def _assign_windows(df: DataFrame, grids: DataFrame) -> DataFrame:
    return df.join(grids, list(SERIES_KEY)).withColumn(
        "window_no", windows.window_number()
    )


def _window_number_at(micros: Column) -> Column:
    return floor_div(micros - F.col("origin"), F.col("width"))


def _with_horizon_windows(changes: DataFrame, grids: DataFrame) -> DataFrame:
    """Return the series and `ts` of each change, plus timestamps in windows a new horizon may have closed or reopened."""
    min_horizon = F.least("horizon", "old_horizon")
    boundary_ts = F.explode(
        F.array(F.timestamp_micros(min_horizon - 1), F.timestamp_micros(min_horizon))
    )
    return changes.select(*SERIES_KEY, "ts").union(
        grids.filter("horizon != old_horizon").select(*SERIES_KEY, boundary_ts)
    )


def _get_affected_window_ranges(
    revision: Revision, timestamps: DataFrame, grids: DataFrame
) -> DataFrame:
    """Return ranges covering the window of each `ts` in `timestamps`, or the whole series if its grid has moved."""
    affected_windows = _assign_windows(
        timestamps.select(*SERIES_KEY, "ts"), grids.filter(~F.col("moved"))
    )
    ranges = spans(affected_windows, SERIES_KEY, windows.window_start(), F.col("width"))
    return ranges.unionByName(_get_series_time_ranges(revision, grids.filter("moved")))


def _with_empty_windows(non_empty_windows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return every window, including empty ones, that starts in one of `ranges` and lies within its series' bounds.

    `ranges` must include the grid columns.
    """
    first_window = F.greatest(
        _window_number_at(F.unix_micros("start") - 1) + 1,
        _window_number_at(F.col("earliest")),
    )
    last_window = F.least(
        _window_number_at(F.unix_micros("end") - 1), _window_number_at(F.col("horizon"))
    )
    all_windows = expand_range(
        ranges.withColumn("method", entry("method")),
        SERIES_KEY,
        first_window,
        last_window,
        "window_no",
    )
    joined_df = all_windows.join(
        non_empty_windows.drop("ts", "method", *windows.GRID_COLUMNS),
        [*SERIES_KEY, "window_no"],
        "left",
    )
    defaults = downsample.empty_window_measures()
    measures = {
        name: F.when(F.isnull("n"), value).otherwise(F.col(name))
        for name, value in defaults.items()
    }
    return joined_df.withColumns({"ts": windows.window_start(), **measures})


def _get_affected_block_samples(
    revision: Revision, results: Journal, policy: MaskPolicy, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the row-numbered samples of the blocks that `changes` can affect, and their previously released results."""
    input_df, released_df = _read_from_first_change(
        revision, results, policy, changes, "block"
    )
    sample_key = F.struct(*SERIES_KEY, *time_order(input_df))
    settled_keys = input_df.filter("row_no <= n_settled").select(
        sample_key.alias("_settled")
    )
    return input_df.filter("row_no > n_settled"), released_df.join(
        settled_keys, sample_key == F.col("_settled"), "left_anti"
    )


def _read_from_first_change(
    revision: Revision,
    results: Journal,
    policy: SensorPolicy,
    changes: DataFrame,
    size_field: str,
) -> tuple[DataFrame, DataFrame]:
    """Read each changed series' input and results, starting on the day its first affected block begins.

    `n_settled` is the number of samples in blocks completed before the day of the first change. The input's
    `row_no` and `n_rows` are offset as if the whole series had been read.
    """
    earliest_changes = _get_earliest_changes(changes, SERIES_KEY)
    anchors = policy.attach(
        revision.anchors().join(earliest_changes, list(SERIES_KEY))
    ).withColumn("size", entry(size_field))
    series_window = Window.partitionBy(*SERIES_KEY)
    is_unchanged = F.col("day") < floor_timestamp("since", DAY)
    n_unchanged = F.sum(F.when(is_unchanged, F.col("n")).otherwise(0)).over(
        series_window
    )
    n_settled = n_unchanged - n_unchanged % F.col("size")
    anchors = anchors.withColumns(
        {
            "n_so_far": F.sum("n").over(series_window.orderBy("day")),
            "n_settled": n_settled,
        }
    )
    days_to_read = anchors.filter(
        ~is_unchanged | (F.col("n_so_far") > F.col("n_settled"))
    )
    n_unread = F.min(F.col("n_so_far") - F.col("n")).alias("n_unread")
    ranges = days_to_read.groupBy(*SERIES_KEY, "size", "n_settled").agg(
        F.min("day").alias("start"), _end_of_last_day(), n_unread
    )
    input_df, old_df = _read_in_ranges(ranges, revision, results)
    offset_columns = {
        name: F.col(name) + F.col("n_unread") for name in ("row_no", "n_rows")
    }
    return windows.with_row_numbers(input_df).withColumns(offset_columns), old_df


def _diff_with_passthrough(
    summary: DataFrame,
    old_df: DataFrame,
    revision: Revision,
    policy: downsample.DownsamplePolicy,
) -> DataFrame:
    """Return the changes from `old_df` to `summary`, plus the changes to passthrough sensors."""
    new_df = downsample.union_passthrough_samples(summary, revision.added, policy)
    retracted_df = downsample.union_passthrough_samples(
        summary.limit(0), revision.withdrawn, policy
    )
    return compute_changes(new_df, union_all([old_df, retracted_df]))


def _drop_rounding_changes(changes: DataFrame) -> DataFrame:
    """Drop pairs of retracted and inserted readings whose values differ only by floating-point error."""
    pair_window = Window.partitionBy(
        *changes.drop(CHANGE_COLUMN, "value", "value_raw").columns
    )
    min_value = F.min("value").over(pair_window)
    max_value = F.max("value").over(pair_window)
    is_pair = (F.count("value").over(pair_window) == 2) & (
        F.sum(CHANGE_COLUMN).over(pair_window) == 0
    )
    is_rounding_error = is_pair & (
        max_value - min_value
        <= _ROUNDING_TOLERANCE * F.least(F.abs(min_value), F.abs(max_value))
    )
    return (
        changes.withColumn("_noise", is_rounding_error)
        .filter("NOT _noise")
        .drop("_noise")
    )
