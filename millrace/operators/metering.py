"""Machine metering: compute elapsed time, energy and produced units from voltage and current samples."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.config import ConfigError
from millrace.functions.numbers import sum_columns, all_of
from millrace.functions.times import seconds_between
from millrace.operators.alignment import build_device_ordering, pivot_sensors
from millrace.operators.ordering import Ordering, ScanFrame, earliest, previous, total
from millrace.readings import SERIES_KEY, arrival_order

JOULES_PER_KWH = 3_600_000


@dataclass(frozen=True)
class MeterConfig:
    """Sensor configuration for metering.

    The product of each sensor pair is power in watts. The first sensor is the clock, whose samples open and close
    billing windows. Each decrease in `counter`, which defaults to the clock sensor, counts as one produced unit.
    """

    pairs: tuple[tuple[str, str], ...]
    counter: str | None = None
    ignore_fall_from_zero: bool = False
    smallest_fall: float = 0.0

    def __post_init__(self):
        if self.counter is not None and self.counter not in self.sensors:
            raise ConfigError(
                f"the counter {self.counter!r} is not one of the metered sensors"
            )

    @property
    def sensors(self) -> list[str]:
        return list(dict.fromkeys(sensor for pair in self.pairs for sensor in pair))

    @property
    def clock(self) -> str:
        return self.pairs[0][0]

    def counts_as_unit(self, prev_value: Column, value: Column) -> Column:
        decreased = (value < prev_value) & (prev_value - value >= self.smallest_fall)
        return (
            decreased & (prev_value != 0) if self.ignore_fall_from_zero else decreased
        )


def compute_metered_rows(
    readings: DataFrame,
    meter: MeterConfig,
    ordering: Ordering | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per device and sample timestamp, with its incremental usage.

    A row is `complete` once every sensor has reported. `adds` is true for every complete row except the device's
    first row. For these rows, `seconds` is the time elapsed from `since`: the timestamp of the previous complete
    row, or of the first row if there is none. The row's own power (`watts`, and `pair_watts` per pair) is applied
    to that entire interval to compute `kwh`, and `units` is 1 if the counter decreased. Other rows have zero usage.

    `ticks` flags clock sensor samples, and `first_tick` is the timestamp of the device's earliest one.
    """
    ordering = ordering or build_device_ordering(readings, meter.sensors)
    raw_values = {sensor: F.col(f"fresh_{i}") for i, sensor in enumerate(meter.sensors)}
    prev_values = {
        sensor: F.col(f"before_{i}") for i, sensor in enumerate(meter.sensors)
    }
    filled_values = {
        sensor: F.coalesce(raw_values[sensor], prev_values[sensor])
        for sensor in meter.sensors
    }
    counter = meter.counter or meter.clock
    is_clock_sample = raw_values[meter.clock].isNotNull()

    df = ordering.scan(
        pivot_sensors(readings, meter.sensors, carry),
        previous_ts=previous(F.col("ts")),
        first_ts=earliest(F.col("ts")),
        # If the first row has no counter value, use -inf so that no decrease is detected.
        first_counter=earliest(F.coalesce(raw_values[counter], F.lit(-math.inf))),
        first_tick=earliest(F.when(is_clock_sample, F.col("ts"))),
        **{
            f"before_{i}": previous(raw_values[sensor])
            for i, sensor in enumerate(meter.sensors)
        },
    )

    is_complete = all_of(value.isNotNull() for value in filled_values.values())
    was_complete = all_of(value.isNotNull() for value in prev_values.values())
    prev_counter = F.when(was_complete, prev_values[counter]).otherwise(
        F.col("first_counter")
    )
    pair_watts = [
        filled_values[first] * filled_values[second] for first, second in meter.pairs
    ]
    intervals_df = df.select(
        "device_id",
        "ts",
        *carry,
        "first_tick",
        is_clock_sample.alias("ticks"),
        is_complete.alias("complete"),
        (is_complete & F.col("previous_ts").isNotNull()).alias("adds"),
        F.when(was_complete, F.col("previous_ts"))
        .otherwise(F.col("first_ts"))
        .alias("since"),
        F.array(*pair_watts).alias("pair_watts"),
        sum_columns(pair_watts).alias("watts"),
        meter.counts_as_unit(prev_counter, filled_values[counter]).alias("fell"),
    )

    adds_usage = F.col("adds")
    seconds = seconds_between("since", "ts")
    return intervals_df.withColumns(
        {
            "seconds": F.when(adds_usage, seconds).otherwise(0.0),
            "kwh": F.when(adds_usage, energy_kwh(F.col("watts"), seconds)).otherwise(
                0.0
            ),
            "units": F.when(adds_usage & F.col("fell"), 1).otherwise(0),
        }
    ).drop("fell")


def compute_usage(
    readings: DataFrame, meter: MeterConfig, ordering: Ordering | None = None
) -> DataFrame:
    """Return the rows of `compute_metered_rows` that contribute to usage. A device missing a sensor has none."""
    return compute_metered_rows(readings, meter, ordering).filter("adds")


def get_boundary_samples(samples: DataFrame, *period: str) -> DataFrame:
    """Return the earliest and latest sample per series and `period`, breaking timestamp ties by latest arrival.

    These are the only samples from a time range that metering needs to compute usage outside that range correctly.
    """
    keys = [*SERIES_KEY, *period]
    sample = F.struct(*(name for name in samples.columns if name not in keys))
    ts_micros = F.unix_micros("ts")
    arrival_cols = arrival_order(samples)
    boundaries = (
        F.max_by(sample, F.struct(time_key.alias("time"), *arrival_cols))
        for time_key in (-ts_micros, ts_micros)
    )
    return (
        samples.groupBy(*keys)
        .agg(F.array_distinct(F.array(*boundaries)).alias("edges"))
        .select(*keys, F.inline("edges"))
    )


def energy_kwh(watts: Column, seconds: Column) -> Column:
    return watts * seconds / JOULES_PER_KWH


def usage_aggregates() -> list[Column]:
    return [
        F.sum("kwh").alias("kwh"),
        F.sum("seconds").alias("seconds"),
        F.sum("units").alias("quantity"),
    ]


def compute_cycles(readings: DataFrame, meter: MeterConfig) -> DataFrame:
    """Compute the time and energy between consecutive produced units. `cycle_no` starts at 1 for each device."""
    ordering = build_device_ordering(readings, meter.sensors)
    df = compute_usage(readings, meter, ordering).select(
        "device_id", "ts", "since", "seconds", "kwh", "units"
    )
    df = ordering.scan_derived(df, cycle_no=total(F.col("units"), ScanFrame.BEFORE))
    return (
        df.filter(F.col("cycle_no") >= 1)
        .groupBy("device_id", "cycle_no")
        .agg(
            F.min("since").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            *usage_aggregates(),
        )
        .filter(F.col("quantity") == 1)
        .drop("quantity")
    )
