"""Streaming pay-per-use billing.

A device's billing windows are aligned to the first clock sample received from it. Raw samples arrive roughly in
event-time order, so a clock sample past a window's end closes it, and that window's samples in later messages are late.

Derived readings are not ordered across sensors, because an upstream step emits each sensor's readings whenever its
window or block is complete. They use a per-sensor watermark instead: the frontier, or maximum event time seen. A window
closes when the minimum frontier passes its end, and a reading is late only if it is behind its own sensor's frontier.
Results are therefore independent of sensor interleaving and micro-batch boundaries.

State is kept in two small tables. `accounts` holds each device's window alignment and its totals through the last
billed window. `samples` holds the samples of open windows, plus the samples of closed windows that later rows
depend on: each sensor's latest sample and the device's first row. Metering these together with the new samples
yields the same increments as metering the full history.

A device blocked on a missing, stopped or stuck sensor closes no windows, so its state would keep growing. Its samples
are deferred instead: appended once to a side table (`parked`), and read back only when that sensor advances.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import all_of
from millrace.operators import billing
from millrace.operators.alignment import build_device_ordering, select_sensors
from millrace.operators.billing import BillingPlan, billing_window_number
from millrace.operators.metering import get_boundary_samples, compute_metered_rows
from millrace.operators.ordering import Ordering, ScanFrame, max_scan, lowest
from millrace.operators.relational import prepare_lookup, union_all
from millrace.readings import arrival_order, bare
from millrace.session import materialize, run_concurrently
from millrace.sinks.envelopes import build_reading_json
from millrace.sinks.tables import Load
from millrace.sinks.workspace import Output
from millrace.streaming.state import StateStore

SAMPLES_STATE = "samples"
ACCOUNTS_STATE = "accounts"
DEFERRED_TABLE = "parked"
DEFERRED_SINCE_STATE = "parked_since"


def bill_batch(
    batch: DataFrame, plan: BillingPlan, output: Output, by_frontier: bool = False
) -> DataFrame:
    """Return the bills for the windows closed by this micro-batch, and quarantine late samples.

    A device's closed windows are held back until every metered sensor has reported, and are then billed together.
    Set `by_frontier` for derived readings.
    """
    new_samples = select_sensors(bare(batch), plan.meter.sensors).withColumn(
        "metadata", F.lit(None).cast("string")
    )
    annotated = _annotate_arrivals(
        new_samples, output.state.load(SAMPLES_STATE), plan, by_frontier
    )
    on_time = annotated.filter(F.col("reason").isNull())
    advancing_devices = (
        on_time.filter("moves")
        .select("device_id", "origin", "reached", "moves")
        .distinct()
    )
    to_defer = on_time.filter(F.col("is_new") & ~F.col("moves"))
    if (deferred_since := output.state.load(DEFERRED_SINCE_STATE)) is not None:
        on_time = union_all(
            [
                on_time,
                *_read_deferred_samples(
                    deferred_since.join(advancing_devices, "device_id"), output.state
                ),
            ]
        )
        deferred_since = deferred_since.join(
            advancing_devices, "device_id", "left_anti"
        )
    totals, *_ = run_concurrently(
        batch.sparkSession,
        lambda: _update_running_totals(
            on_time.filter(F.col("origin").isNotNull()), plan, output.state
        ),
        lambda: output.state.save(SAMPLES_STATE, _samples_to_retain(on_time, plan)),
        lambda: _defer_samples(bare(to_defer), deferred_since, output.state),
        lambda: output.quarantine(
            annotated.withColumn("payload", build_reading_json(annotated))
        ),
    )
    return billing.price_windows(totals, plan, first_window=F.col("first_unbilled"))


def _update_running_totals(
    samples: DataFrame, plan: BillingPlan, state: StateStore
) -> DataFrame:
    """Return the running totals of all unbilled windows and save the balances. `reached` falls in the open window."""
    ordering = build_device_ordering(samples, plan.meter.sensors)
    metered = compute_metered_rows(
        samples, plan.meter, ordering, carry=["origin", "reached"]
    )
    usage = billing.aggregate_usage_by_window(
        metered.withColumn("ticks", F.col("ts") == F.col("reached")), plan
    )
    totals = materialize(
        billing.add_running_totals(
            billing.carry_forward_balances(usage, state.load(ACCOUNTS_STATE)),
            ordering,
            plan,
        )
    )
    state.save(ACCOUNTS_STATE, billing.get_closing_balances(totals))
    return totals


def _annotate_arrivals(
    new_samples: DataFrame,
    state_df: DataFrame | None,
    plan: BillingPlan,
    by_frontier: bool,
) -> DataFrame:
    """Annotate new and retained samples with the device's window `origin`, its watermark (`reached`) and lateness.

    `reason` is set for late samples. `moves` is true if this micro-batch closes one of the device's windows.
    """
    df = new_samples.withColumns(
        {
            "origin": F.lit(None).cast("bigint"),
            "is_new": F.lit(True),
            "parked": F.lit(False),
        }
    )
    if state_df is not None:
        df = union_all([df, state_df.withColumn("is_new", F.lit(False))])

    frontier_sensors = plan.meter.sensors if by_frontier else [plan.meter.clock]
    frontiers = {}
    for i, sensor in enumerate(frontier_sensors):
        ts = F.when(F.col("sensor") == sensor, F.col("ts"))
        frontiers[f"known_{i}"] = max_scan(
            F.when(~F.col("is_new"), ts), ScanFrame.WHOLE
        )
        frontiers[f"earlier_{i}"] = max_scan(ts, ScanFrame.BEFORE)
        frontiers[f"latest_{i}"] = max_scan(ts, ScanFrame.WHOLE)
    sort_key = F.struct(*(["seq"] if by_frontier else arrival_order(df)), "ts")
    df = Ordering(df, ["device_id"], ["seq"], ties=True).scan(
        df,
        known_origin=lowest(F.col("origin"), ScanFrame.WHOLE),
        first_tick=lowest(
            F.when(F.col("sensor") == plan.meter.clock, sort_key), ScanFrame.WHOLE
        ),
        **frontiers,
    )

    def min_frontier(prefix: str) -> Column:
        timestamps = [F.col(f"{prefix}_{i}") for i in range(len(frontier_sensors))]
        return F.when(
            all_of(ts.isNotNull() for ts in timestamps),
            F.array_min(F.array(*timestamps)),
        )

    frontiers_at_arrival = {
        sensor: F.greatest(f"known_{i}", f"earlier_{i}")
        for i, sensor in enumerate(frontier_sensors)
    }
    if by_frontier:
        sensor_frontier = F.coalesce(
            *(
                F.when(F.col("sensor") == sensor, ts)
                for sensor, ts in frontiers_at_arrival.items()
            )
        )
        reason = F.when(F.col("ts") < sensor_frontier, "behind_frontier")
    else:
        reason = F.when(
            billing_window_number("ts", plan)
            < billing_window_number(*frontiers_at_arrival.values(), plan),
            "window_closed",
        )
    closes_window = billing_window_number(
        min_frontier("latest"), plan
    ) > billing_window_number(min_frontier("known"), plan)
    status_cols = (
        min_frontier("latest").alias("reached"),
        closes_window.alias("moves"),
        F.when(F.col("is_new"), reason).alias("reason"),
    )
    df = df.withColumn(
        "origin", F.coalesce("known_origin", F.unix_micros("first_tick.ts"))
    )
    return materialize(
        df.select(*new_samples.columns, "origin", "is_new", "parked", *status_cols)
    )


def _samples_to_retain(on_time: DataFrame, plan: BillingPlan) -> DataFrame:
    """Return the samples to keep in state.

    Deferred and closed-window samples are reduced to their boundary samples, which show which sensors have reported.
    """
    df = on_time.withColumn(
        "parked", ~F.col("moves") & (F.col("is_new") | F.col("parked"))
    )
    is_evictable = F.col("parked") | (
        billing_window_number("ts", plan) < billing_window_number("reached", plan)
    )
    columns = [*bare(on_time).columns, "origin", "parked"]
    boundary_samples = get_boundary_samples(
        df.filter(is_evictable).select(*columns), "parked"
    )
    return boundary_samples.unionByName(df.filter(~is_evictable).select(*columns))


def _defer_samples(
    samples: DataFrame, deferred_since: DataFrame | None, state: StateStore
) -> None:
    """Append samples to the side table, and record each device's earliest batch that still has deferred samples."""
    with_batch_id = samples.withColumn("batch", F.lit(state.batch_id).cast("bigint"))
    state.table(DEFERRED_TABLE).write(
        with_batch_id.hint("rebalance"), Load("batch", str(state.batch_id))
    )
    pending_batches = union_all(
        df.select("device_id", "batch")
        for df in (with_batch_id, deferred_since)
        if df is not None
    )
    state.save(
        DEFERRED_SINCE_STATE,
        pending_batches.groupBy("device_id").agg(F.min("batch").alias("batch")),
    )


def _read_deferred_samples(
    resumed_devices: DataFrame, state: StateStore
) -> list[DataFrame]:
    """Return the deferred samples of `resumed_devices`, or an empty list if there are none."""
    min_batch_id = resumed_devices.agg(F.min("batch")).first()[0]
    if min_batch_id is None:
        return []
    table = state.table(DEFERRED_TABLE)
    deferred = table.read(
        [
            load
            for load in table.loads()
            if min_batch_id <= int(load.key) < state.batch_id
        ]
    )
    matched = deferred.join(
        prepare_lookup(resumed_devices.withColumnRenamed("batch", "since")), "device_id"
    ).filter("batch >= since")
    return [matched.drop("batch", "since")]
