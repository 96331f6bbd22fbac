"""Pay-per-use billing: cumulative cost metrics for each device and closed window."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace import config
from millrace.functions.numbers import floor_div
from millrace.operators import windows
from millrace.operators.alignment import build_device_ordering
from millrace.operators.metering import (
    MeterConfig,
    compute_metered_rows,
    usage_aggregates,
)
from millrace.operators.ordering import Ordering, ScanFrame, lead_scan, max_scan, total
from millrace.operators.relational import prepare_lookup, expand_range, union_all
from millrace.readings import READING_COLUMNS, with_value

# Maps each billing metric to the sensor name it is published under.
COST_SERIES = {
    "kwh": "Current Consumption",
    "total_kwh": "Accumulated Consumption",
    "quantity": "Quantity",
    "energy_price": "Consumption Price",
    "fixed_cost": "Fix costs",
    "risk_cost": "Risk costs",
    "total_price": "Total Price",
    "energy_per_unit": "Consumption/Quantity",
    "fixed_per_unit": "Fix/Quantity",
    "risk_per_unit": "Risk/Quantity",
    "price_per_unit": "Price/Unit",
}
# Per-device state needed to resume billing from a previous run.
ACCOUNT_COLUMNS = (
    "device_id",
    "origin",
    "first_unbilled",
    "kwh",
    "seconds",
    "quantity",
)
_PRICE_KEYS = ("price_per_consumption", "fix_costs", "risk_costs", "minimum_acceptance")


@dataclass(frozen=True)
class Tariff:
    """Pricing parameters. The risk charge decreases linearly from `full_risk_cost` to 0 at `minimum_quantity` units."""

    price_per_kwh: float
    fixed_cost_per_second: float
    full_risk_cost: float
    minimum_quantity: float

    def __post_init__(self):
        if self.minimum_quantity <= 0:
            raise config.ConfigError("the minimum quantity must be positive")

    def charges(
        self, kwh: Column, seconds: Column, quantity: Column
    ) -> dict[str, Column]:
        energy = self.price_per_kwh * kwh
        fixed = self.fixed_cost_per_second * seconds
        risk = self.full_risk_cost * F.greatest(
            F.lit(0.0), 1 - quantity / self.minimum_quantity
        )
        return {
            "energy_price": energy,
            "fixed_cost": fixed,
            "risk_cost": risk,
            "total_price": energy + fixed + risk,
        }


@dataclass(frozen=True)
class BillingPlan:
    """Meter configuration, tariff and billing window `width` in microseconds."""

    meter: MeterConfig
    tariff: Tariff
    width: int

    OPTIONS = (
        "window_size",
        "node_sets",
        "counter_sensor",
        "ignore_fall_from_zero",
        *_PRICE_KEYS,
    )

    @classmethod
    def from_config(cls, settings: Mapping[str, Any]) -> Self:
        window_size, node_sets, *_ = config.require_keys(
            settings, "window_size", "node_sets", *_PRICE_KEYS
        )
        sensor_pairs = tuple(
            tuple(
                config.text(sensor, "a sensor")
                for sensor in config.items(pair, "a sensor pair", length=2)
            )
            for pair in config.items(node_sets, "node_sets")
        )
        return cls(
            MeterConfig(
                sensor_pairs,
                settings.get("counter_sensor"),
                bool(settings.get("ignore_fall_from_zero")),
            ),
            Tariff(
                *(config.validate_number(settings[key], key) for key in _PRICE_KEYS)
            ),
            config.duration_micros(window_size),
        )


def compute_bills(readings: DataFrame, plan: BillingPlan) -> DataFrame:
    """Return one row per device and closed window, including empty ones, with `window_no`, bounds and all metrics.

    Windows are right-closed and start at the device's earliest clock sample. Devices missing a
    metered sensor are not billed.
    """
    ordering = build_device_ordering(readings, plan.meter.sensors)
    metered = compute_metered_rows(readings, plan.meter, ordering).withColumn(
        "origin", F.unix_micros("first_tick")
    )
    return price_windows(
        add_running_totals(aggregate_usage_by_window(metered, plan), ordering, plan),
        plan,
    )


def billing_window_number(ts: Column | str, plan: BillingPlan) -> Column:
    """Return the number of the right-closed window containing `ts`. The first window has no lower bound."""
    return F.greatest(
        floor_div(F.unix_micros(ts) - F.col("origin") - 1, plan.width), F.lit(0)
    )


def aggregate_usage_by_window(metered: DataFrame, plan: BillingPlan) -> DataFrame:
    """Aggregate metered rows into one row per non-empty window. Each row must have its device's `origin`."""
    return metered.groupBy(
        "device_id", "origin", billing_window_number("ts", plan).alias("window_no")
    ).agg(
        *usage_aggregates(),
        F.bool_or("ticks").alias("ticks"),
        F.bool_or("complete").alias("complete")
    )


def add_running_totals(
    window_usage: DataFrame, ordering: Ordering, plan: BillingPlan
) -> DataFrame:
    """Add running totals, the device's `open_window`, and a device-level `billable` flag."""
    rows = window_usage.withColumn("width", F.lit(plan.width)).withColumn(
        "ts", windows.window_end()
    )
    return ordering.scan_derived(
        rows,
        total_kwh=total(F.col("kwh")),
        total_seconds=total(F.col("seconds")),
        total_quantity=total(F.col("quantity")),
        next_occupied=lead_scan(F.col("window_no")),
        open_window=max_scan(
            F.when(F.col("ticks"), F.col("window_no")), ScanFrame.WHOLE
        ),
        billable=max_scan(F.col("complete"), ScanFrame.WHOLE),
    )


def carry_forward_balances(usage: DataFrame, accounts: DataFrame | None) -> DataFrame:
    """Replace each device's already billed windows with one row of their totals, and add `first_unbilled`."""
    if accounts is None:
        return usage.withColumn("first_unbilled", F.lit(0).cast("bigint"))
    unbilled = (
        usage.join(
            prepare_lookup(accounts.select("device_id", "first_unbilled")),
            "device_id",
            "left",
        )
        .fillna({"first_unbilled": 0})
        .filter(F.col("window_no") >= F.col("first_unbilled"))
    )
    return union_all(
        [unbilled, accounts.withColumn("window_no", F.col("first_unbilled") - 1)]
    )


def accumulate_onto_accounts(
    samples: DataFrame, accounts: DataFrame, plan: BillingPlan
) -> DataFrame:
    """Compute running totals for `samples`, starting from the balances in `accounts`.

    A null `origin` defaults to the time of the device's earliest clock sample.
    """
    ordering = build_device_ordering(samples, plan.meter.sensors)
    metered = compute_metered_rows(samples, plan.meter, ordering, carry=["origin"])
    metered = metered.withColumn(
        "origin", F.coalesce("origin", F.unix_micros("first_tick"))
    )
    return add_running_totals(
        carry_forward_balances(aggregate_usage_by_window(metered, plan), accounts),
        ordering,
        plan,
    )


def get_closing_balances(running_totals: DataFrame) -> DataFrame:
    """Return the `ACCOUNT_COLUMNS` of each billed device as of the start of its open window."""
    last_closed = running_totals.filter(
        F.col("billable") & (F.col("next_occupied") == F.col("open_window"))
    )
    totals = last_closed.select(
        "device_id",
        "origin",
        "open_window",
        "total_kwh",
        "total_seconds",
        "total_quantity",
    )
    return totals.toDF(*ACCOUNT_COLUMNS)


def price_windows(
    running_totals: DataFrame, plan: BillingPlan, first_window: Column | None = None
) -> DataFrame:
    """Price each closed window from `first_window` onward. Totals are forward-filled into empty windows.

    The open window is never empty, so every closed window has a later non-empty window.
    """
    closed_windows = running_totals.filter(
        F.col("billable") & (F.col("window_no") < F.col("open_window"))
    )
    source_window = F.col("occupied")
    range_start = (
        source_window
        if first_window is None
        else F.greatest(source_window, first_window)
    )
    dense_windows = expand_range(
        closed_windows.withColumnRenamed("window_no", "occupied"),
        ["device_id"],
        range_start,
        F.col("next_occupied") - 1,
        "window_no",
    )
    quantity = F.col("total_quantity")
    charges = plan.tariff.charges(F.col("total_kwh"), F.col("total_seconds"), quantity)
    units = F.greatest(quantity, F.lit(1))
    return dense_windows.withColumns(
        {
            "window_start": windows.window_start(),
            "window_end": windows.window_end(),
            "kwh": F.when(F.col("window_no") == source_window, F.col("kwh")).otherwise(
                0.0
            ),
            "quantity": quantity,
            **charges,
            "energy_per_unit": charges["energy_price"] / units,
            "fixed_per_unit": charges["fixed_cost"] / units,
            "risk_per_unit": charges["risk_cost"] / units,
            "price_per_unit": charges["total_price"] / units,
        }
    ).select("device_id", "window_no", "window_start", "window_end", *COST_SERIES)


def bills_to_readings(bills: DataFrame) -> DataFrame:
    """Unpivot bills into readings, one series per metric. `ts` is the window end and `seq` is the window number."""
    metrics = (
        F.struct(
            F.lit(sensor).alias("sensor"), F.col(name).cast("double").alias("value")
        )
        for name, sensor in COST_SERIES.items()
    )
    rows = bills.select(
        "device_id",
        F.col("window_end").alias("ts"),
        F.col("window_no").alias("seq"),
        F.lit(None).cast("string").alias("metadata"),
        F.inline(F.array(*metrics)),
    )
    return with_value(rows, F.col("value")).select(*READING_COLUMNS)
