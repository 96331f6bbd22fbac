"""Incremental billing over stored history: totals carry forward across loads, and issued windows are immutable.

Each device has an account holding its window grid, running totals, the billed boundary samples that later samples
depend on, and the start of its unbilled history. A run reads a device's history from that point, and only if a window
is due, so a device with a stalled clock or a missing sensor adds no cost however long it stays pending. The ledger
is written last and acts as the commit marker: account updates take effect only after that write.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators import billing
from millrace.operators.alignment import select_sensors
from millrace.operators.billing import ACCOUNT_COLUMNS, BillingPlan
from millrace.operators.metering import get_boundary_samples
from millrace.operators.relational import prepare_lookup
from millrace.plans.incremental import SAMPLE_COLUMNS, landing_date
from millrace.session import materialize, run_concurrently
from millrace.sinks.envelopes import build_reading_json
from millrace.sinks.history import HistoryTable
from millrace.sinks.tables import Table
from millrace.sinks.workspace import Output, Workspace

_HISTORY_TABLE = "billing_history"
_BOUNDARY_SAMPLE_COLUMNS = ("sensor", "ts", "seq", "value")
_ACCOUNTS_SCHEMA = """
    device_id string, origin bigint, first_unbilled bigint, kwh double, seconds double, quantity bigint,
    billed_until timestamp, edges array<struct<sensor: string, ts: timestamp, seq: bigint, value: double>>,
    unbilled_from timestamp, sensors array<string>, first_tick timestamp, last_tick timestamp"""


def issued_windows(workspace: Workspace) -> Table:
    return workspace.table("issued_windows")


def bill_incrementally(readings: DataFrame, out: Output, plan: BillingPlan) -> None:
    """Append a daily load to the history and issue bills for the windows it closes.

    Readings at or before the end of an issued window are quarantined as late data.
    """
    spark = readings.sparkSession
    ledger = issued_windows(out.workspace)
    if ledger.has(out.load):
        return
    accounts_table = out.workspace.keyed_table("accounts", key=["device_id"])
    accounts = (
        accounts_table.read(ledger.loads())
        if ledger.loads()
        else spark.createDataFrame([], _ACCOUNTS_SCHEMA).limit(0)
    )
    is_billed = (F.col("ts") <= F.col("billed_until")).eqNullSafe(True)

    history = HistoryTable(out.workspace, _HISTORY_TABLE)
    history.write(readings, out.load)
    new_samples = select_sensors(history.read_load(out.load), plan.meter.sensors)
    new_samples = new_samples.join(
        prepare_lookup(accounts.select("device_id", "billed_until")),
        "device_id",
        "left",
    )
    flagged_df = new_samples.withColumns(
        {
            "reason": F.when(is_billed, "window_billed"),
            "payload": build_reading_json(new_samples),
        }
    )
    on_time_df = new_samples.filter(~is_billed)
    updated_accounts, _ = run_concurrently(
        spark,
        lambda: _get_updated_accounts(on_time_df, accounts, plan),
        lambda: out.quarantine(flagged_df),
    )

    due_accounts = updated_accounts.filter("is_due")
    bounds = F.col("unbilled_from").alias("start"), F.lit(None).cast("timestamp").alias(
        "end"
    )
    unbilled_df = history.within(
        due_accounts.select("device_id", "origin", "billed_until", *bounds)
    )
    unbilled_df = select_sensors(
        unbilled_df.filter(~is_billed), plan.meter.sensors
    ).select(*SAMPLE_COLUMNS, "origin")
    samples = materialize(
        unbilled_df.unionByName(
            due_accounts.select("device_id", "origin", F.inline("edges"))
        )
    )

    totals = materialize(
        billing.accumulate_onto_accounts(
            samples, due_accounts.dropna(subset="origin").select(*ACCOUNT_COLUMNS), plan
        )
    )
    settled_accounts = _settled(due_accounts, totals, samples, plan)
    accounts_table.write(
        settled_accounts.unionByName(
            updated_accounts.filter("NOT is_due").select(*settled_accounts.columns)
        ),
        out.load,
    )
    bills = billing.price_windows(totals, plan, first_window=F.col("first_unbilled"))
    ledger.write(bills.withColumn("load_date", landing_date(out.load)), out.load)


def _get_updated_accounts(
    new_samples: DataFrame, accounts: DataFrame, plan: BillingPlan
) -> DataFrame:
    """Return updated accounts for the devices with new samples, setting `is_due` where a window can be billed."""
    clock_ts = F.when(F.col("sensor") == plan.meter.clock, F.col("ts"))
    updates = new_samples.groupBy("device_id").agg(
        F.min("ts"), F.collect_set("sensor"), F.min(clock_ts), F.max(clock_ts)
    )
    updates = updates.toDF(
        "device_id", "new_from", "new_sensors", "new_first_tick", "new_last_tick"
    )
    merged_columns = {
        "unbilled_from": F.least("unbilled_from", "new_from"),
        "sensors": F.array_union(F.coalesce("sensors", "new_sensors"), "new_sensors"),
        "first_tick": F.least("first_tick", "new_first_tick"),
        "last_tick": F.greatest("last_tick", "new_last_tick"),
    }
    has_closed_window = (
        F.unix_micros("last_tick")
        > F.unix_micros(F.coalesce("billed_until", "first_tick")) + plan.width
    )
    is_due = (F.size("sensors") == len(plan.meter.sensors)) & has_closed_window
    return materialize(
        updates.join(accounts, "device_id", "left")
        .withColumns(merged_columns)
        .withColumn("is_due", is_due)
    )


def _settled(
    due_accounts: DataFrame, totals: DataFrame, samples: DataFrame, plan: BillingPlan
) -> DataFrame:
    billed_until = F.timestamp_micros(
        F.col("origin") + F.col("first_unbilled") * plan.width
    )
    closing_balances = prepare_lookup(
        billing.get_closing_balances(totals).withColumn("billed_until", billed_until)
    )
    billed_samples = (
        samples.select(*SAMPLE_COLUMNS)
        .join(closing_balances, "device_id")
        .filter("ts <= billed_until")
    )
    boundary_samples = get_boundary_samples(billed_samples.select(*SAMPLE_COLUMNS))
    boundary_samples = boundary_samples.groupBy("device_id").agg(
        F.collect_list(F.struct(*_BOUNDARY_SAMPLE_COLUMNS)).alias("edges")
    )
    return (
        due_accounts.select("device_id", "sensors", "first_tick", "last_tick")
        .join(closing_balances, "device_id", "left")
        .join(boundary_samples, "device_id", "left")
        .withColumn("unbilled_from", F.col("billed_until"))
    )
