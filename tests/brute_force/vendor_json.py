"""Reference implementations of jobs that extract values from vendor JSON by key path."""

from tests.brute_force import values as v
from tests.brute_force.values import ABSENT, get


def _resolve_path(value, *keys):
    if isinstance(value, list):
        return [match for item in value for match in _resolve_path(item, *keys)]
    return _resolve_path(get(value, keys[0]), *keys[1:]) if keys else [value]


def _extract_points(landing, topic, extract_records):
    """Yield a topic's points. `extract_records` returns (field, value, time) for each record in a document."""
    for message in v.deduplicate(
        row for row in landing["foreign_messages"] if row["topic"] == topic
    ):
        for field, value, time in extract_records(v.parse_json(message["payload"])):
            shapes_match = not isinstance(time, list) or (
                isinstance(value, list) and len(value) == len(time)
            )
            if value is ABSENT or not shapes_match:
                continue
            for pos, raw_value in enumerate(
                value if isinstance(value, list) else [value]
            ):
                if ts := v.parse_timestamp(
                    time[pos] if isinstance(time, list) else time
                ):
                    row = {
                        "msg_id": message["msg_id"],
                        "device_id": message["msg_key"] or "",
                        "field": field,
                    }
                    yield row | {"ts": ts, "pos": pos, "value": v.number(raw_value)}


def _extract_named_fields(
    bodies, field_mapping, get_value=lambda parent: get(parent, "val")
):
    return [
        (field_mapping[body["field"]], get_value(parent), get(body, "timestamp"))
        for body in bodies
        if v.string(get(body, "field")) in field_mapping
        for parent in _resolve_path(body, "value")
    ]


def path_map(landing):
    def extract_records(document):
        return [
            ("torque_nm", get(record, "value"), get(record, "timestamp"))
            for record in _resolve_path(document, "data", "torque")
        ]

    return _extract_points(landing, "vendor-keyed", extract_records)


def path_map_lists(landing):
    return _extract_points(
        landing,
        "vendor-single",
        lambda document: _extract_named_fields(
            _resolve_path(document, "data_body"), {"torque": "torque_nm"}
        ),
    )


def path_map_multikey(landing):
    def get_axis_values(parent):
        values = [get(parent, key) for key in ("val1", "val2", "val3")]
        return ABSENT if ABSENT in values else values

    return _extract_points(
        landing,
        "vendor-axes",
        lambda document: _extract_named_fields(
            _resolve_path(document, "data_body"), {"accel": "accel"}, get_axis_values
        ),
    )


def batch_points(landing):
    field_mapping = {"torque": "torque_nm", "speed": "speed_rpm"}
    return _extract_points(
        landing,
        "vendor-batch",
        lambda document: _extract_named_fields(
            _resolve_path(document, "data", "body"), field_mapping
        ),
    )


def mapped_point_store_load(landing):
    key_cols = ("device_id", "field", "ts", "pos")
    return v.last_per_key(
        (v.pick(point, *key_cols, "value") for point in batch_points(landing)),
        *key_cols,
    )
