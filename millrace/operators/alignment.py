"""Align sensors sampled at different times, using a backward as-of join over any number of series.

Sensor names can contain any character, so output columns are named by sensor index instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.ordering import Ordering, latest, previous
from millrace.readings import arrival_order, filter_numeric, sort_key


def select_sensors(readings: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Return the numeric samples of `sensors`."""
    return filter_numeric(readings.filter(F.col("sensor").isin(*sensors)))


def build_device_ordering(readings: DataFrame, sensors: Sequence[str]) -> Ordering:
    """Build a per-device ordering by `ts`. It can be reused for any rows derived from these samples."""
    return Ordering(select_sensors(readings, sensors), ["device_id"], ["ts"])


def pivot_sensors(
    readings: DataFrame, sensors: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Pivot to one row per device and timestamp.

    `fresh_<i>` is the last value received from sensor i for that exact timestamp, or null if there is none.
    `carry` lists pass-through columns, which must be constant per device.
    """
    arrival_key = sort_key(arrival_order(readings))
    sensor_columns = (
        F.max_by("value", F.when(F.col("sensor") == sensor, arrival_key)).alias(
            f"fresh_{i}"
        )
        for i, sensor in enumerate(sensors)
    )
    return (
        select_sensors(readings, sensors)
        .groupBy("device_id", "ts", *carry)
        .agg(*sensor_columns)
    )


def align_sensors(readings: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Pivot the sensors, then add `previous_ts` and `value_<i>`, sensor i's value forward-filled with no age limit."""
    forward_fills = {
        f"value_{i}": latest(F.col(f"fresh_{i}")) for i in range(len(sensors))
    }
    ordering = build_device_ordering(readings, sensors)
    return ordering.scan(
        pivot_sensors(readings, sensors),
        previous_ts=previous(F.col("ts")),
        **forward_fills,
    )
