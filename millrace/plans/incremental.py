"""Incrementally maintained tables that handle late, duplicate and corrected samples.

Each load appends its samples to a date-partitioned history and recomputes only the affected results.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.times import HOUR, floor_timestamp, utc_date
from millrace.intake import Handler, load_new_files
from millrace.operators import rollups
from millrace.operators.alignment import build_device_ordering, select_sensors
from millrace.operators.billing import BillingPlan, Tariff, compute_bills
from millrace.operators.metering import (
    MeterConfig,
    get_boundary_samples,
    compute_usage,
    usage_aggregates,
)
from millrace.operators.relational import prepare_lookup, union_all
from millrace.plans import restating
from millrace.plans.revisions import Journal, Revision, compute_changes
from millrace.readings import (
    READING_COLUMNS,
    SERIES_KEY,
    filter_numeric,
    clean_readings,
)
from millrace.session import release_unused
from millrace.sinks.history import (
    DATE_COLUMN,
    HistoryTable,
    prune_to_changed_dates,
    store_history,
)
from millrace.sinks.tables import KeyedTable, Load
from millrace.sinks.workspace import Output, Workspace

SAMPLE_COLUMNS = (*SERIES_KEY, "ts", "seq", "value")


def update_history(workspace: Workspace, data_dir: str) -> HistoryTable:
    """Append newly landed readings to the workspace's history table."""
    history = HistoryTable(workspace)
    load_new_files(
        workspace,
        "history",
        data_dir,
        "readings",
        lambda df, out: history.write(df, out.load),
    )
    return history


def load_by_landing_date(
    workspace: Workspace, writer: str, data_dir: str, handler: Handler
) -> None:
    """Call `handler` with the cleaned readings that `writer` has not loaded yet, once per landing date, in order.

    Each load is keyed by its batch and date. A batch that spans several dates is staged once, partitioned by date.
    Driver resources are released after each date so that they do not accumulate over a long batch.
    """

    def process_batch(batch_df: DataFrame, out: Output) -> None:
        staging_table = workspace.table(f"{writer}_deliveries", partition_by=["day"])
        dated_df = batch_df.withColumn("day", F.unix_date(utc_date("landed_at")))
        source_df = (
            staging_table.read_load(out.load)
            if staging_table.has(out.load)
            else dated_df
        )
        days = sorted(row.day for row in source_df.select("day").distinct().collect())
        if len(days) > 1:
            staging_table.write(dated_df, out.load)
            dated_df = staging_table.read_load(out.load)
        for day in days or [0]:
            load = Load(writer, f"{out.load.key}-day{day}")
            handler(
                clean_readings(dated_df.filter(F.col("day") == day).drop("day")),
                Output(workspace, load),
            )
            release_unused(workspace.spark)

    load_new_files(workspace, writer, data_dir, "readings", process_batch)


def landing_date(load: Load) -> Column:
    """Return the date of a load created by `load_by_landing_date`, or null for any other load."""
    _, is_daily, day = load.key.rpartition("-day")
    return F.date_from_unix_date(F.lit(int(day) if is_daily else None))


def hourly_rollup(workspace: Workspace) -> KeyedTable:
    return workspace.keyed_table(
        "hourly_rollup", key=["window_start", *SERIES_KEY], partition_by=[DATE_COLUMN]
    )


def update_hourly_rollup(readings: DataFrame, out: Output) -> None:
    """Recompute the hours affected by this load from their deduplicated samples."""
    rollup_table = hourly_rollup(out.workspace)
    if rollup_table.has(out.load):
        return
    new_samples = store_history(
        filter_numeric(readings).select(*SAMPLE_COLUMNS), out, "rollup_samples"
    )
    hour = floor_timestamp("ts", HOUR).alias("hour")
    affected_hours = prepare_lookup(
        new_samples.select(*SERIES_KEY, DATE_COLUMN, hour).distinct()
    )
    samples = prune_to_changed_dates(
        out.workspace.table("rollup_samples").read(), affected_hours
    )
    affected_samples = samples.select("*", hour).join(
        affected_hours, [*SERIES_KEY, "hour"], "left_semi"
    )
    hourly_df = rollups.roll_up(rollups.deduplicate_samples(affected_samples), HOUR)
    rollup_table.write(
        hourly_df.withColumn(DATE_COLUMN, utc_date("window_start")), out.load
    )


def ledger(workspace: Workspace) -> KeyedTable:
    return workspace.keyed_table(
        "ledger", key=["device_id"], partition_by=["bill_date"]
    )


def update_ledger(
    readings: DataFrame, out: Output, meter: MeterConfig, tariff: Tariff
) -> None:
    """Recompute the daily statements affected by this load.

    Only the affected days' samples are reread. Values carried forward from other days come from a small
    table of each day's boundary samples.
    """
    ledger_table = ledger(out.workspace)
    if ledger_table.has(out.load):
        return
    new_samples = store_history(
        select_sensors(readings, meter.sensors).select(*SAMPLE_COLUMNS),
        out,
        "ledger_samples",
    )
    new_edges = out.store(
        "ledger_edges", get_boundary_samples(new_samples, DATE_COLUMN)
    )
    edges = out.workspace.table("ledger_edges").read()

    affected_days = prepare_lookup(_find_affected_days(edges, new_edges, meter))
    day_key = ["device_id", DATE_COLUMN]
    history = prune_to_changed_dates(
        out.workspace.table("ledger_samples").read(), affected_days
    )
    samples = history.join(affected_days, day_key, "left_semi").unionByName(
        edges.join(affected_days, "device_id", "left_semi")
    )
    usage = compute_usage(samples, meter, build_device_ordering(history, meter.sensors))
    daily_usage = usage.groupBy("device_id", utc_date("ts").alias(DATE_COLUMN)).agg(
        *usage_aggregates()
    )
    charges = tariff.charges(F.col("kwh"), F.col("seconds"), F.col("quantity"))
    statements = (
        daily_usage.join(affected_days, day_key, "left_semi")
        .withColumns(charges)
        .withColumnRenamed(DATE_COLUMN, "bill_date")
    )
    ledger_table.write(statements, out.load)


def _find_affected_days(
    edges: DataFrame, new_edges: DataFrame, meter: MeterConfig
) -> DataFrame:
    """Return the device days with new samples, plus later days that depend on state carried forward from them.

    That state is a sensor's latest value or, if a sensor has not reported yet, the device's first row.
    """
    flagged_edges = union_all(
        [
            edges.withColumn("is_new", F.lit(False)),
            new_edges.withColumn("is_new", F.lit(True)),
        ]
    )
    sensor_flags = {
        f"new_{i}": F.when(F.col("sensor") == name, F.col("is_new"))
        for i, name in enumerate(meter.sensors)
    }
    daily_flags = flagged_edges.groupBy("device_id", DATE_COLUMN).agg(
        F.max("is_new").alias("touched"),
        *(F.max(flag).alias(name) for name, flag in sensor_flags.items()),
    )
    prior_days = (
        Window.partitionBy("device_id")
        .orderBy(DATE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_flags = (
        F.coalesce(F.last(name, ignorenulls=True).over(prior_days), F.lit(True))
        for name in sensor_flags
    )
    is_affected = F.col("touched") | (
        F.max("touched").over(prior_days)
        & F.array_contains(F.array(*carried_flags), True)
    )
    return (
        daily_flags.withColumn("affected", is_affected)
        .filter("affected")
        .select("device_id", DATE_COLUMN)
    )


def restate_bills(workspace: Workspace, data_dir: str, plan: BillingPlan) -> Journal:
    """Append newly landed readings to the history and recompute each device's bills from its earliest new reading.

    If the plan has changed since the last run, all bills are recomputed from the full history.
    """
    history = Journal(workspace, "billed_history")
    bills = Journal(workspace, "bills", "billing")

    def append_readings(readings: DataFrame, out: Output) -> None:
        Revision.of_input(
            clean_readings(readings).select(*READING_COLUMNS), history, out.load
        ).save_anchors()

    load_new_files(workspace, "billed-history", data_dir, "readings", append_readings)
    loads = history.loads()
    previous_load, current_load = (
        workspace.output("billing", [], (plan, inputs)).load
        for inputs in (loads[:-1], loads)
    )
    last_billed_keys = [load.key for load in bills.loads()][-1:]
    if last_billed_keys == [previous_load.key]:
        bills.write(
            restating.bills(Revision(history, loads[-1]), bills, plan),
            replace(current_load, complete=False),
        )
    elif last_billed_keys != [current_load.key]:
        bills.write(
            compute_changes(
                restating.with_window_end_ts(compute_bills(history.read(), plan))
            ),
            current_load,
        )
    return bills


def point_history(workspace: Workspace) -> KeyedTable:
    """Return the table of latest values per series and timestamp, with initial and `incoming` points keyed separately."""
    key = ["ts", *SERIES_KEY, "incoming"]
    return workspace.keyed_table(
        "point_history", key, version=["seq", "pos"], partition_by=[DATE_COLUMN]
    )


def upsert_history(readings: DataFrame, out: Output, incoming: bool) -> None:
    """Upsert numeric readings. Existing files are neither read nor rewritten, so an interrupted run loses no data."""
    pos = F.col("pos") if "pos" in readings.columns else F.lit(0)
    metadata_columns = (
        pos.alias("pos"),
        F.lit(incoming).alias("incoming"),
        utc_date("ts").alias(DATE_COLUMN),
    )
    point_history(out.workspace).write(
        filter_numeric(readings).select(*SAMPLE_COLUMNS, *metadata_columns), out.load
    )


def read_merged_history(workspace: Workspace) -> DataFrame:
    """Return one `value` per series and timestamp, preferring incoming points.

    The `action` column is `kept`, `updated` or `inserted`.
    """
    value = F.max_by("value", F.struct("incoming", "seq", "pos"))
    action = (
        F.when(~F.bool_or("incoming"), "kept")
        .when(F.bool_and("incoming"), "inserted")
        .otherwise("updated")
    )
    return (
        point_history(workspace)
        .versions()
        .groupBy(*SERIES_KEY, "ts")
        .agg(value.alias("value"), action.alias("action"))
    )
