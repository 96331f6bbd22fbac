"""Serialize readings as envelopes, the standard message format."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import json_values as J
from millrace.functions.numbers import finite_or_null, floor_div
from millrace.functions.times import floor_timestamp
from millrace.operators.ordering import Ordering, row_count_scan
from millrace.readings import arrival_order, time_order

SAMPLES_PER_PART = 10_000
_TIME_FORMAT = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def envelope_text(
    metadata: Column, data: Column, extras: Column | None = None
) -> Column:
    """Build an envelope from its JSON-encoded members. Null metadata is omitted."""
    fields = F.array(
        F.concat(F.lit('"metadata":'), metadata), F.concat(F.lit('"data":'), data)
    )
    return J.format_json_object(
        fields if extras is None else F.concat(fields, J.format_json_fields(extras))
    )


def build_data_json(sample_lists: Column) -> Column:
    """Build an envelope's `data` object from a map of sensor names to arrays of JSON-encoded samples."""
    fields = F.transform(
        F.map_entries(sample_lists),
        lambda entry: J.format_json_field(
            entry["key"], J.format_json_array(entry["value"])
        ),
    )
    return J.format_json_object(fields)


def build_device_metadata(*extra_columns: str) -> Column:
    """Build metadata JSON containing the device ID followed by `extra_columns`."""
    return F.to_json(F.struct(F.col("device_id").alias("deviceID"), *extra_columns))


def value_text(value: Column, value_raw: Column) -> Column:
    """Encode a value as JSON: a number if it is finite, otherwise the raw string, otherwise null."""
    return F.coalesce(
        finite_or_null(value).cast("string"), J.to_json_string(value_raw), F.lit("null")
    )


def build_snapshot_json(
    metadata: Column, ts: Column, values: Column | Mapping[str, Column]
) -> Column:
    """Build an envelope with one sample per sensor, all at `ts`. `values` maps sensors to JSON-encoded values."""

    # Binding the timestamp as a lambda argument formats it once instead of once per sensor.
    def build_envelope(ts_json: Column) -> Column:
        def build_field(sensor: Column, value: Column) -> Column:
            return J.format_json_field(
                sensor, F.concat(F.lit("["), _sample_json(ts_json, value), F.lit("]"))
            )

        if isinstance(values, Column):
            fields = F.transform(
                F.map_entries(values),
                lambda entry: build_field(entry["key"], entry["value"]),
            )
        else:
            fields = [
                build_field(F.lit(sensor), value) for sensor, value in values.items()
            ]
        return envelope_text(metadata, J.format_json_object(fields))

    return F.get(F.transform(F.array(_timestamp_json(ts)), build_envelope), 0)


def build_reading_json(readings: DataFrame) -> Column:
    """Build a single-sample envelope for each row."""
    sample = _sample_json(_timestamp_json(F.col("ts")), _published_value_json(readings))
    data = J.format_json_object(
        [J.format_json_field(F.col("sensor"), F.concat(F.lit("["), sample, F.lit("]")))]
    )
    return envelope_text(F.coalesce("metadata", build_device_metadata()), data)


def encode_per_reading(readings: DataFrame, *extra_columns: str) -> DataFrame:
    """Encode one message per reading, keyed by device. Does not require a shuffle."""
    return readings.select(
        *message_columns(build_reading_json(readings)), *extra_columns
    )


def encode_per_arrival(readings: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """Encode one message per device, `seq` and metadata, keyed by device.

    Consumers rely on sample order, so samples are sorted by `order_by`, which defaults to arrival order.
    """
    packed = pack(
        readings,
        ["device_id", "seq", "metadata"],
        order_by or [*arrival_order(readings), "ts"],
    )
    return packed.select(
        *message_columns(
            envelope_text(
                F.coalesce("metadata", build_device_metadata()), F.col("data")
            )
        )
    )


def message_columns(payload: Column, msg_id: Column | None = None) -> list[Column]:
    """Return an outgoing message's columns. Consumers order a device's messages by `msg_id` (default: `seq`)."""
    msg_id = F.col("seq") if msg_id is None else msg_id
    return [
        msg_id.alias("msg_id"),
        F.col("device_id").alias("msg_key"),
        payload.alias("payload"),
    ]


def pack(
    readings: DataFrame, group_by: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each group into a `data` JSON string, with sensor and sample counts and first and last timestamps.

    Each sensor's samples are sorted by `order_by`, which defaults to time order. A group becomes a single message,
    so `group_by` must bound its size, for example to one source record or a short period.
    """
    sample = _sample_json(
        _timestamp_json(F.col("ts")), _published_value_json(readings)
    ).alias("text")
    grouped = readings.groupBy(*group_by).agg(
        F.sort_array(
            F.collect_list(
                F.struct("sensor", *(order_by or time_order(readings)), sample)
            )
        ).alias("samples"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )

    def with_prefix(sample: Column, i: Column) -> Column:
        array_start = J.format_json_field(sample["sensor"], F.lit("["))
        is_same_sensor = F.get("samples", i - 1)["sensor"] == sample["sensor"]
        prefix = (
            F.when(i == 0, array_start)
            .when(is_same_sensor, ",")
            .otherwise(F.concat(F.lit("],"), array_start))
        )
        return F.concat(prefix, sample["text"])

    return grouped.withColumns(
        {
            "n_sensors": F.size(F.array_distinct("samples.sensor")),
            "n_samples": F.size("samples").cast("bigint"),
            "data": F.concat(
                F.lit("{"),
                F.array_join(F.transform("samples", with_prefix), ""),
                F.lit("]}"),
            ),
        }
    ).drop("samples")


def pack_by_period(
    readings: DataFrame, period: int, part_samples: int = SAMPLES_PER_PART
) -> DataFrame:
    """Build `metadata` and `data` per device, clock-aligned period and `part`, with a content hash as `id`.

    Each period is split in time order into parts of up to `part_samples` samples, numbered from 0.
    Within a part, samples with different metadata are packed separately.
    """
    df = readings.withColumn("period", floor_timestamp("ts", period))
    key_columns = ["period", "device_id"]
    df = Ordering(df, key_columns, [*time_order(df), "sensor"]).scan(
        df, part=row_count_scan()
    )
    packed = pack(
        df.withColumn("part", floor_div(F.col("part") - 1, part_samples)),
        [*key_columns, "part", "metadata"],
    )
    packed = packed.withColumn(
        "metadata", F.coalesce("metadata", build_device_metadata())
    )
    return packed.withColumn(
        "id", F.md5(F.concat_ws("\n", "device_id", "part", "metadata", "data"))
    )


def _published_value_json(readings: DataFrame) -> Column:
    encoded_value = value_text(F.col("value"), F.col("value_raw"))
    return (
        F.coalesce("sent_json", encoded_value)
        if "sent_json" in readings.columns
        else encoded_value
    )


def _sample_json(ts_json: Column, value_json: Column) -> Column:
    return F.concat(
        F.lit('{"timestamp":'), ts_json, F.lit(',"value":'), value_json, F.lit("}")
    )


def _timestamp_json(ts: Column) -> Column:
    """Format a timestamp as a JSON string in UTC. Uses `to_json` because `date_format` takes no time zone."""
    return F.btrim(F.to_json(F.array(ts), _TIME_FORMAT), F.lit("[]"))
