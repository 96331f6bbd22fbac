"""The readings schema: the long-format table that every operator takes and returns, with one row per sample.

    device_id, sensor   series key
    ts                  event time reported by the device
    seq                 arrival sequence number, also the tiebreaker for `ts`
    value               a finite number, or null
    value_raw           the value as a string, which preserves non-numeric states such as 'open'
    metadata            JSON string

Samples parsed from a JSON message have two more columns: `pos`, the position in the message's array,
and `sent_json`, the value's original JSON text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import finite_or_null

SERIES_KEY = ("device_id", "sensor")
READING_COLUMNS = (*SERIES_KEY, "ts", "seq", "value", "value_raw", "metadata")
MESSAGE_COLUMNS = ("pos", "sent_json")


def clean_readings(df: DataFrame) -> DataFrame:
    """Prepare stored readings for operators: drop rows with a null `ts` and replace NaN and infinities with null."""
    return df.filter(F.col("ts").isNotNull()).withColumn(
        "value", finite_or_null(F.col("value"))
    )


def filter_numeric(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("value").isNotNull())


def bare(rows: DataFrame) -> DataFrame:
    """Select only the columns that belong to the readings schema."""
    return rows.select(
        *(name for name in READING_COLUMNS + MESSAGE_COLUMNS if name in rows.columns)
    )


def arrival_order(readings: DataFrame) -> list[str]:
    return ["seq", "pos"] if "pos" in readings.columns else ["seq"]


def time_order(readings: DataFrame) -> list[str]:
    return ["ts", *arrival_order(readings)]


def sort_key(order_by: Sequence[str]) -> Column:
    """Combine `order_by` into one sort key. A single column is not wrapped in a struct, to allow hash aggregation."""
    return F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)


def with_value(
    readings: DataFrame,
    value: Column,
    text: Column | None = None,
    unless: Column | None = None,
) -> DataFrame:
    """Replace the value in every column that contains it, so that the original cannot leak.

    Rows matching `unless` are left unchanged.
    """
    # Computed first, because a lambda in `text` could otherwise resolve the replaced value as a lateral column alias.
    replacement = F.struct(
        value.alias("value"),
        (value.cast("string") if text is None else text).alias("text"),
    )
    columns = {
        "value": F.col("_replacement.value"),
        "value_raw": F.col("_replacement.text"),
    }
    if "sent_json" in readings.columns:
        columns["sent_json"] = F.lit(None).cast("string")
    if unless is not None:
        columns = {
            name: F.when(unless, F.col(name)).otherwise(new_value)
            for name, new_value in columns.items()
        }
    return (
        readings.withColumn("_replacement", replacement)
        .withColumns(columns)
        .drop("_replacement")
    )
