"""Jobs that decode and encode envelopes, and extract readings from vendor JSON by key path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import rejects
from millrace.config import Settings
from millrace.functions.times import MINUTE, floor_timestamp
from millrace.operators.relational import prepare_lookup
from millrace.sinks import envelopes as encoding
from millrace.sinks.workspace import Workspace
from millrace.sources import envelopes, landed, messages, vendor_json

KEYED_TORQUE_MAPPING = {
    "field_name": "torque_nm",
    "value_pos": ["data", "torque", "value"],
    "timestamp_pos": ["data", "torque", "timestamp"],
}
NAMED_TORQUE_MAPPING = {
    "field_name": "torque_nm",
    "name_pos": ["data_body", "field"],
    "name": "torque",
    "value_pos": ["data_body", "value", "val"],
    "timestamp_pos": ["data_body", "timestamp"],
}
THREE_AXIS_MAPPING = NAMED_TORQUE_MAPPING | {
    "field_name": "accel",
    "name": "accel",
    "value_pos": ["data_body", "value", ["val1", "val2", "val3"]],
}


def envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode envelopes into one row per sample."""
    samples = rejects.accepted(
        envelopes.decode(messages.read(spark, data_dir, "envelopes"))
    )
    samples = samples.withColumns(
        {"msg_id": F.col("seq"), "value_text": envelopes.sample_string_value()}
    )
    return samples.select(
        "msg_id", "sensor", "pos", "device_id", "ts", "value", "value_text", "metadata"
    )


def envelope_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store valid samples, and quarantine and return the rejects. Message-level rejects have sensor '' and position -1.

    The `rejected_messages` table holds one copy of the original payload of each message with a reject, keyed by `seq`.
    """
    out = Workspace(spark, out_dir).output(
        "envelopes", landed.paths(data_dir, "envelopes")
    )
    out.store(
        "samples",
        out.accept(envelopes.decode(messages.read(spark, data_dir, "envelopes"))),
    )
    quarantined = (
        out.workspace.quarantine().read_load(out.load).fillna({"sensor": "", "pos": -1})
    )
    payloads = landed.read(spark, data_dir, "envelopes").select(
        F.col("msg_id").alias("seq"), "payload"
    )
    out.store(
        "rejected_messages",
        payloads.join(
            prepare_lookup(quarantined.select("seq").distinct()), "seq"
        ).distinct(),
    )
    return quarantined.select(
        F.col("seq").alias("msg_id"), "sensor", "pos", "topic", "reason"
    )


def envelope_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the history to the `replay` topic, as one envelope per device and minute."""
    out = Workspace(spark, out_dir).output("replay", landed.paths(data_dir, "readings"))
    readings = landed.readings(spark, data_dir).withColumn(
        "minute_start", floor_timestamp("ts", MINUTE)
    )
    payload = encoding.envelope_text(
        encoding.build_device_metadata(), F.col("data")
    ).alias("payload")
    columns = [
        "device_id",
        "minute_start",
        "n_sensors",
        "n_samples",
        "first_ts",
        "last_ts",
        payload,
    ]
    encoded = out.store(
        "replayed",
        encoding.pack(readings, ["minute_start", "device_id"]).select(*columns),
    )
    out.publish(
        "replay",
        encoded.select(
            *encoding.message_columns(F.col("payload"), F.unix_micros("minute_start"))
        ),
    )
    return encoded


def path_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract one series from vendor JSON using key paths that traverse arrays."""
    return map_topic(
        spark, data_dir, out_dir, "vendor-keyed", {"schema": [KEYED_TORQUE_MAPPING]}
    )


def path_map_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract a named series, pairing value arrays with timestamp arrays or with one shared timestamp."""
    return map_topic(
        spark, data_dir, out_dir, "vendor-single", {"schema": [NAMED_TORQUE_MAPPING]}
    )


def path_map_multikey(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract sibling keys, here three axes, as points that share one timestamp."""
    return map_topic(
        spark, data_dir, out_dir, "vendor-axes", {"schema": [THREE_AXIS_MAPPING]}
    )


def map_topic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    topic: str,
    settings: Settings,
) -> DataFrame:
    """Extract points from one topic's vendor JSON using the configured mappings, and quarantine the rejects."""
    mappings = vendor_json.mappings_from_config(settings)
    out = Workspace(spark, out_dir).output(
        "path-map", landed.paths(data_dir, "foreign_messages"), (topic, mappings)
    )
    points = out.accept(
        vendor_json.extract(
            messages.read(spark, data_dir, "foreign_messages", [topic]), mappings
        )
    )
    return points.select(
        F.col("seq").alias("msg_id"),
        "device_id",
        F.col("sensor").alias("field"),
        "ts",
        "pos",
        "value",
    )
