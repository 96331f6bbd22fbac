"""Parsing of envelopes, the standard message format:

    {"metadata": {"deviceID": "press-1"},
     "data": {"door": [{"timestamp": "2024-03-04T08:00:00", "value": "open"}]}}

An envelope is well-formed if `data` is an object that maps sensor names to arrays of objects.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace import rejects
from millrace.functions import json_values as J
from millrace.functions.numbers import to_number
from millrace.functions.times import parse_timestamp
from millrace.operators.relational import with_columns_evaluated_once

_DATA_TYPE = "map<string, array<struct<timestamp: variant, value: variant>>>"


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Add the parsed `document`, its `data`, `device_id`, `metadata` as JSON text, and a `fault` code if malformed."""
    document, data = F.col("document"), F.col("data")
    df = with_columns_evaluated_once(messages, document=J.parse_json(F.col("payload")))
    df = with_columns_evaluated_once(
        df, data=F.try_variant_get(document, "$.data", _DATA_TYPE)
    )
    is_well_formed = F.forall(
        F.map_values(data),
        lambda samples: F.forall(samples, lambda sample: sample.isNotNull()),
    )
    metadata_device_id = J.as_string(J.get_field(document, "metadata", "deviceID"))
    return df.withColumns(
        {
            "fault": F.when(document.isNull(), "bad_json").when(
                ~is_well_formed.eqNullSafe(True), "bad_shape"
            ),
            "device_id": F.coalesce(metadata_device_id, "msg_key", F.lit("")),
            "metadata": J.get_field_json(F.col("payload"), document, "metadata"),
        }
    )


def decode(messages: DataFrame, **per_message: Column) -> DataFrame:
    """Explode envelopes into validated readings: one row per sample, or one reject for a malformed or empty message.

    Invalid samples are rejected individually and keep their index in `pos`. Non-numeric values are valid.
    A rejected sample stores only its own timestamp and value; otherwise a large backlog message with bad timestamps
    would be duplicated once per sample. The `per_message` columns are evaluated once on the output of
    `parse_envelopes` and propagated to every row of the message.
    """
    parsed = parse_envelopes(messages)
    message_error = F.coalesce(
        "fault", F.when(element_count(F.col("data")) == 0, "empty")
    )
    parsed = with_columns_evaluated_once(parsed, fault=message_error, **per_message)
    message_cols = [
        "msg_id",
        "topic",
        "device_id",
        "metadata",
        "payload",
        "fault",
        *per_message,
    ]
    is_valid = F.col("fault").isNull()
    exploded = (
        parsed.select(
            *message_cols,
            F.explode_outer(F.when(is_valid, F.col("data"))).alias("sensor", "samples"),
        )
        .filter(~is_valid | (F.size("samples") > 0))
        .select(
            *message_cols,
            "sensor",
            F.posexplode_outer("samples").alias("pos", "sample"),
        )
    )
    sample = F.col("sample")
    exploded = with_columns_evaluated_once(
        exploded,
        ts=_parse_sample_time(sample),
        value_raw=sample["value"].try_cast("string"),
    )
    reason = (
        F.when(~is_valid, F.col("fault"))
        .when(sample["timestamp"].isNull() | sample["value"].isNull(), "missing_key")
        .when(F.col("ts").isNull(), "bad_timestamp")
    )
    payload = F.coalesce(F.to_json(sample), "payload")
    return exploded.select(
        "device_id",
        "sensor",
        "ts",
        F.col("msg_id").alias("seq"),
        "pos",
        to_number(F.col("value_raw")).alias("value"),
        "value_raw",
        J.value_json(sample["value"], F.col("value_raw")).alias("sent_json"),
        "metadata",
        "topic",
        *per_message,
        *rejects.verdict(reason, payload),
    )


def unpack_envelopes(messages: DataFrame) -> DataFrame:
    """Validate and unpack envelopes for sinks that forward samples without decoding them.

    `lists` maps each sensor to its samples as JSON strings, and `extras` holds any top-level fields
    other than `data` and `metadata`. Only malformed payloads are rejected.
    """
    escaped_data = F.from_json(
        J.escape_numerals(F.col("payload")), "data map<string, array<string>>"
    )["data"]
    samples_by_sensor = F.transform_values(
        escaped_data, lambda _, samples: F.transform(samples, J.restore_numerals)
    )
    extra_keys = F.array_except(
        J.object_keys(F.col("document")), F.lit(["data", "metadata"])
    )
    extras = F.filter(
        J.members(F.col("payload")),
        lambda item: F.array_contains(extra_keys, item["key"]),
    )
    passthrough_cols = (name for name in messages.columns if name != "payload")
    return with_columns_evaluated_once(
        parse_envelopes(messages), reason=F.col("fault")
    ).select(
        *passthrough_cols,
        F.col("msg_id").alias("seq"),
        "device_id",
        "metadata",
        samples_by_sensor.alias("lists"),
        F.when(F.array_size(extra_keys) > 0, extras)
        .otherwise(F.array())
        .alias("extras"),
        *rejects.verdict(F.col("reason"), F.col("payload")),
    )


def sample_string_value() -> Column:
    """Return a decoded sample's value if it was sent as a JSON string, otherwise null."""
    return F.when(F.col("sent_json").startswith('"'), F.col("value_raw"))


def element_count(array_map: Column) -> Column:
    """Return the total number of elements in a map of arrays."""
    return F.aggregate(
        F.map_values(array_map),
        F.lit(0).cast("bigint"),
        lambda acc, items: acc + F.size(items),
    )


def sample_count(data: Column) -> Column:
    """Return the number of samples in a parsed message's `data` that `decode` accepts."""
    samples = F.flatten(F.map_values(data))
    return F.size(
        F.filter(
            samples,
            lambda sample: sample["value"].isNotNull()
            & _parse_sample_time(sample).isNotNull(),
        )
    )


def _parse_sample_time(sample: Column) -> Column:
    return parse_timestamp(sample["timestamp"].try_cast("string"))
