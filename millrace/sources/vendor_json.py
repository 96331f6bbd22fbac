"""Extraction of samples from arbitrary JSON using configured key paths.

    {"field_name": "torque_nm",
     "name_pos": ["data", "body", "field"], "name": "torque",
     "value_pos": ["data", "body", "value", "val"],
     "timestamp_pos": ["data", "body", "timestamp"]}

The common prefix of the paths locates the records, so a value is only ever paired with a timestamp from the
same record. Arrays along a path are expanded into their elements. The last segment of `value_pos` may be a list
of sibling keys, whose values are collected into an array. An optional `data_path` is prepended to all paths.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace import config, rejects
from millrace.functions import json_values as J
from millrace.functions.numbers import all_of
from millrace.operators.relational import with_columns_evaluated_once

Path = tuple[str, ...]


@dataclass(frozen=True)
class PathMapping:
    """The key paths for one series. `value_path`, `time_path` and `name_path` are relative to the record."""

    field: str
    record_path: Path
    value_path: Path
    time_path: Path
    sibling_keys: Path = ()
    name_path: Path = ()
    name: str | None = None
    metadata_path: Path = ()

    OPTIONS = (
        "field_name",
        "value_pos",
        "timestamp_pos",
        "name_pos",
        "name",
        "data_path",
        "metadata_pos",
    )

    @classmethod
    def from_config(cls, settings: Mapping[str, Any], metadata_path: Path = ()) -> Self:
        field, value_pos, _ = config.require_keys(
            settings, "field_name", "value_pos", "timestamp_pos"
        )
        *value_parents, leaf = config.items(value_pos, "value_pos")
        siblings = _path(leaf, "value_pos") if isinstance(leaf, (list, tuple)) else ()
        paths = [_path([*value_parents, "" if siblings else leaf], "value_pos")]
        paths.append(_path(settings["timestamp_pos"], "timestamp_pos"))
        name = None
        if "name_pos" in settings or "name" in settings:
            name_pos, name = config.require_keys(settings, "name_pos", "name")
            paths.append(_path(name_pos, "name_pos"))

        keys_by_depth = zip(*(path[:-1] for path in paths))
        common_prefix = tuple(
            keys[0]
            for keys in takewhile(lambda keys: len(set(keys)) == 1, keys_by_depth)
        )
        value_path, time_path, *name_path = (
            path[len(common_prefix) :] for path in paths
        )
        root = config.names(settings.get("data_path", []), "data_path")
        if not metadata_path and "metadata_pos" in settings:
            metadata_path = root + _path(settings["metadata_pos"], "metadata_pos")
        return cls(
            field=config.text(field, "field_name"),
            record_path=root + common_prefix,
            value_path=value_path[:-1] if siblings else value_path,
            time_path=time_path,
            sibling_keys=siblings,
            name_path=name_path[0] if name_path else (),
            name=config.text(name, "name") if name_path else None,
            metadata_path=metadata_path,
        )


def mappings_from_config(settings: Mapping[str, Any]) -> list[PathMapping]:
    """Parse `{"schema": [mapping, ...], "metadata_path": [...]}`. `influx_schema` and `meta_path` are aliases."""
    config.require_keys(settings)
    mapping_configs = config.items(
        settings.get("schema", settings.get("influx_schema")), "schema"
    )
    metadata_path = config.names(
        settings.get("metadata_path", settings.get("meta_path", [])), "metadata_path"
    )
    return [
        PathMapping.from_config(mapping, metadata_path) for mapping in mapping_configs
    ]


def extract(messages: DataFrame, mappings: Sequence[PathMapping]) -> DataFrame:
    """Extract validated readings, using each mapping's field as the sensor. Errors reject only the affected points.

    `record_no` is the record's index in the message, and `pos` is the index in the record's value array. Each payload
    is parsed once, regardless of the number of mappings. A reject stores the invalid point, record or message.
    """
    document = F.col("document")
    message_cols = ["msg_id", "topic", "msg_key", "payload"]
    parsed = with_columns_evaluated_once(
        messages, document=J.parse_json(F.col("payload"))
    )
    record_array = F.concat(*(_records(document, mapping) for mapping in mappings))
    parsed = with_columns_evaluated_once(
        parsed, records=record_array, unparsed=document.isNull()
    )
    records = parsed.select(
        *message_cols, "unparsed", F.posexplode("records").alias("record_no", "record")
    )
    points = with_columns_evaluated_once(
        _extract_points(records, message_cols), ts=J.to_event_time(F.col("sent_time"))
    )

    raw_value = F.col("sent")
    reason = F.coalesce("fault", F.when(F.col("ts").isNull(), "bad_timestamp"))
    point_json = F.to_json(
        F.struct(F.col("sent_time").alias("timestamp"), raw_value.alias("value"))
    )
    return points.select(
        F.coalesce("msg_key", F.lit("")).alias("device_id"),
        F.col("field").alias("sensor"),
        "ts",
        F.col("msg_id").alias("seq"),
        "record_no",
        "pos",
        J.to_sensor_value(raw_value).alias("value"),
        raw_value.try_cast("string").alias("value_raw"),
        "metadata",
        "topic",
        *rejects.verdict(reason, F.coalesce("culprit", point_json)),
    )


def to_ordered_readings(points: DataFrame) -> DataFrame:
    """Convert accepted points to readings, renumbering `pos` across all records of the same message and sensor."""
    window = Window.partitionBy("seq", "device_id", "sensor").orderBy(
        "record_no", "pos"
    )
    return points.withColumn("pos", F.row_number().over(window) - 1).drop("record_no")


def _extract_points(records: DataFrame, message_cols: list[str]) -> DataFrame:
    """Explode records into one row per `sent` value and its `sent_time`. An invalid record yields one `fault` row."""
    value = F.col("record.value")
    time = F.col("record.time")
    values, times = F.col("values"), F.col("times")
    record_error = (
        F.when(F.col("unparsed"), "bad_json")
        .when(value.isNull() | time.isNull(), "missing_key")
        .when(
            times.isNotNull() & ~F.array_size(times).eqNullSafe(F.array_size(values)),
            "unequal_lists",
        )
    )
    validated = with_columns_evaluated_once(
        with_columns_evaluated_once(
            records, values=J.as_list(value), times=J.as_list(time)
        ),
        fault=record_error,
        culprit=F.when(
            record_error.isNotNull(), F.coalesce(F.to_json("record.whole"), "payload")
        ),
        sent_values=F.when(
            record_error.isNull() & values.isNotNull(), values
        ).otherwise(F.array(value)),
        shared_time=F.when(times.isNull(), time),
    )
    points = validated.select("*", F.posexplode("sent_values").alias("pos", "sent"))
    raw_time = F.coalesce("shared_time", F.get(times, F.col("pos"))).alias("sent_time")
    return points.select(
        *message_cols,
        "record_no",
        "record.field",
        "record.metadata",
        "fault",
        "culprit",
        "pos",
        "sent",
        raw_time,
    )


def _records(document: Column, mapping: PathMapping) -> Column:
    """Return an array of (field, whole record, metadata, value, time). Missing keys yield a null value or time."""
    metadata = F.lit(None).cast("string")
    if mapping.metadata_path:
        metadata = F.to_json(F.get(_resolve_path(document, mapping.metadata_path), 0))

    def extract_samples(record: Column) -> Column:
        values, times = _extract_values(record, mapping), _resolve_path(
            record, mapping.time_path
        )
        if mapping.name_path:
            names = _resolve_path(record, mapping.name_path)
            name_matches = F.exists(
                names, lambda name: J.as_string(name).eqNullSafe(mapping.name)
            )
            # Records with a different name are skipped, while records with no name are rejected.
            values = F.when(name_matches, values).otherwise(
                F.filter(names, lambda name: name.isNull())
            )

        def build_sample(value: Column, i: Column) -> Column:
            time = F.get(
                times,
                F.when(F.size(times) == 1, 0).when(F.size(times) == F.size(values), i),
            )
            record_cols = [
                F.lit(mapping.field).alias("field"),
                record.alias("whole"),
                metadata.alias("metadata"),
            ]
            return F.struct(*record_cols, value.alias("value"), time.alias("time"))

        return F.transform(values, build_sample)

    return F.flatten(
        F.transform(
            _resolve_path_flattened(document, mapping.record_path), extract_samples
        )
    )


def _extract_values(record: Column, mapping: PathMapping) -> Column:
    if not mapping.sibling_keys:
        return _resolve_path(record, mapping.value_path)

    def collect_siblings(parent: Column) -> Column:
        siblings = [J.get_field(parent, key) for key in mapping.sibling_keys]
        return F.when(
            all_of(sibling.isNotNull() for sibling in siblings),
            F.array(*siblings).cast("variant"),
        )

    return F.transform(
        _resolve_path_flattened(record, mapping.value_path), collect_siblings
    )


def _resolve_path(root: Column, path: Path) -> Column:
    """Return all values matching `path`, with null for missing keys. Leaf arrays are not flattened."""
    return F.transform(
        _resolve_path_flattened(root, path[:-1]),
        lambda parent: J.get_field(parent, path[-1]),
    )


def _resolve_path_flattened(root: Column, path: Path) -> Column:
    """Like `_resolve_path`, but also flatten leaf arrays."""
    matches = _resolve_path(root, path) if path else F.array(root)
    return F.flatten(F.transform(matches, J.elements))


def _path(keys: Any, option_name: str) -> Path:
    return config.names(config.items(keys, option_name), option_name)
