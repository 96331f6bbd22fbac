"""Reference implementations of the jobs that read envelopes and keep no order-dependent state."""

import json
from datetime import timedelta

from tests.brute_force import values as v
from tests.brute_force.values import ABSENT, get, pick


def is_well_formed(document):
    data = get(document, "data")
    return isinstance(data, dict) and all(
        isinstance(items, list) and all(isinstance(item, dict) for item in items)
        for items in data.values()
    )


def parsed(landing):
    """Yield deduplicated messages with their parsed `document`, `metadata`, `device_id` and, if well-formed, `data`."""
    for message in v.deduplicate(landing["envelopes"]):
        document = v.parse_json(message["payload"])
        candidate_ids = [
            v.string(get(document, "metadata", "deviceID")),
            message["msg_key"],
            "",
        ]
        yield message | {
            "document": document,
            "data": document["data"] if is_well_formed(document) else None,
            "metadata": get(document, "metadata"),
            "device_id": next(
                device_id for device_id in candidate_ids if device_id is not None
            ),
        }


def well_formed_messages(landing):
    return [message for message in parsed(landing) if message["data"] is not None]


def elements(message):
    return [
        (sensor, pos, item)
        for sensor, items in (message["data"] or {}).items()
        for pos, item in enumerate(items)
    ]


def extract_samples(message):
    return [
        message
        | {"sensor": sensor, "pos": pos, "ts": ts, "sent": item["value"]}
        | {"value": v.number(item["value"]), "value_text": v.string(item["value"])}
        for sensor, pos, item in elements(message)
        if "value" in item and (ts := v.parse_iso_timestamp(item.get("timestamp")))
    ]


def samples(landing):
    return [
        sample for message in parsed(landing) for sample in extract_samples(message)
    ]


def members(metadata):
    return metadata if isinstance(metadata, dict) else {}


def closed_windows(series, width_seconds):
    """Group one series' samples by window start and return only the closed windows."""
    width = timedelta(seconds=width_seconds)
    timestamps = [sample["ts"] for sample in series]
    min_ts, max_ts = min(timestamps), max(timestamps)
    windows = v.group_by(
        sorted(series, key=lambda sample: sample["ts"]),
        lambda sample: sample["ts"] - (sample["ts"] - min_ts) % width,
    )
    return {start: rows for start, rows in windows.items() if max_ts - start > width}


def envelope_decode(landing):
    return [
        pick(
            sample, "msg_id", "sensor", "pos", "device_id", "ts", "value", "value_text"
        )
        | {
            "metadata": (
                None if sample["metadata"] is ABSENT else json.dumps(sample["metadata"])
            )
        }
        for sample in samples(landing)
    ]


def envelope_quarantine(landing):
    for message in parsed(landing):
        if not elements(message):
            malformed_reason = (
                "bad_json" if message["document"] is ABSENT else "bad_shape"
            )
            reason = malformed_reason if message["data"] is None else "empty"
            yield {
                "msg_id": message["msg_id"],
                "sensor": "",
                "pos": -1,
                "topic": message["topic"],
                "reason": reason,
            }
        for sensor, pos, item in elements(message):
            has_keys = "timestamp" in item and "value" in item
            if not has_keys or not v.parse_iso_timestamp(item["timestamp"]):
                reason = "bad_timestamp" if has_keys else "missing_key"
                yield {
                    "msg_id": message["msg_id"],
                    "sensor": sensor,
                    "pos": pos,
                    "topic": message["topic"],
                    "reason": reason,
                }


def hide_sensors(landing):
    for message in well_formed_messages(landing):
        data = {
            name: items
            for name, items in message["data"].items()
            if name not in ("operator_badge", "door")
        }
        if n_samples := sum(map(len, data.values())):
            yield pick(message, "msg_id", "msg_key") | {
                "sensor_names": "|".join(sorted(data)),
                "n_samples": n_samples,
                "n_hidden": len(elements(message)) - n_samples,
                "payload": json.dumps(message["document"] | {"data": data}),
            }


def point_store_load(landing):
    points = []
    for sample in samples(landing):
        if isinstance(sample["sent"], (int, float, str)):
            providers = [
                (name, v.string(get(provider, "location")) or "")
                for name, provider in members(sample["metadata"]).items()
                if get(provider, "dataStreams", sample["sensor"]) is not ABSENT
            ]
            provider, location = providers[0] if providers else ("", "")
            point = sample | {
                "provider": provider,
                "location": location,
                "field": sample["sensor"],
                "measurement": "raw_data",
            }
            points.append(
                pick(
                    point,
                    "device_id",
                    "provider",
                    "location",
                    "field",
                    "ts",
                    "measurement",
                    "value",
                    "value_text",
                )
            )
    return v.last_per_key(points, "device_id", "provider", "location", "field", "ts")


def document_store_load(landing):
    for message in well_formed_messages(landing):
        data = {}
        for name, items in message["data"].items():
            data.setdefault(name.replace(".", "-"), []).extend(items)
        has_metadata = message["metadata"] is not ABSENT
        yield {
            "msg_id": message["msg_id"],
            "has_metadata": has_metadata,
            "n_sensors": len(data),
            "sensor_names": "|".join(sorted(data)),
            "n_samples": len(elements(message)),
            "document": json.dumps(
                {"metadata": message["metadata"] if has_metadata else "", "data": data}
            ),
        }


def webhook_delivery(landing):
    for message in parsed(landing):
        body = {key: get(message["document"], key) for key in ("data", "metadata")}
        status = (
            "bad_json"
            if message["document"] is ABSENT
            else "missing_key" if ABSENT in body.values() else "sent"
        )
        yield {
            "msg_id": message["msg_id"],
            "status": status,
            "n_sensors": (
                len(body["data"])
                if status == "sent" and isinstance(body["data"], dict)
                else None
            ),
            "body": json.dumps(body) if status == "sent" else None,
        }


def flow_raw_store(landing):
    points = []
    for sample in samples(landing):
        if sample["value"] is not None:
            tags = sorted(
                (key, value)
                for key, value in members(sample["metadata"]).items()
                if isinstance(value, str)
            )
            point = sample | {
                "tags": "|".join(map("=".join, tags)),
                "measurement": "raw_data",
            }
            points.append(
                pick(
                    point,
                    "device_id",
                    "tags",
                    "field",
                    "ts",
                    "measurement",
                    "value",
                    field="sensor",
                )
            )
    return v.last_per_key(points, "device_id", "tags", "field", "ts")


def flow_raw_and_downsampled(landing):
    rows = [sample | {"measurement": "raw"} for sample in samples(landing)]
    for (_, sensor), series in v.group_by_series(samples(landing)).items():
        if sensor == "running":
            rows += [sample | {"measurement": "downsampled"} for sample in series]
            continue
        for start, window in closed_windows(
            series, 10 if sensor == "pressure" else 5
        ).items():
            if numeric_values := [
                sample["value"] for sample in window if sample["value"] is not None
            ]:
                value = (
                    numeric_values[-1]
                    if sensor == "pressure"
                    else v.mean(numeric_values)
                )
                rows.append(
                    window[0]
                    | {"measurement": "downsampled", "ts": start, "value": value}
                )
    key = ("measurement", "device_id", "sensor", "ts")
    return v.last_per_key(
        (pick(row, *key, "value") for row in rows if row["value"] is not None), *key
    )


def flow_buffered_webhook(landing):
    def device_and_minute(message):
        return message["device_id"], message["landed_at"].replace(
            second=0, microsecond=0
        )

    for (device, minute), messages in v.group_by(
        well_formed_messages(landing), device_and_minute
    ).items():
        data, metadata = {}, {}
        for message in messages:
            metadata = members(message["metadata"]) | metadata
            for name, items in message["data"].items():
                data.setdefault(name, []).extend(items)
        yield {
            "device_id": device,
            "minute_start": minute,
            "n_messages": len(messages),
            "n_sensors": len(data),
            "n_samples": sum(map(len, data.values())),
            "metadata_keys": "|".join(sorted(metadata)),
            "site": v.string(metadata.get("site")),
            "body": json.dumps(
                {"data": json.dumps(data), "metadata": json.dumps(metadata)}
            ),
        }


def stream_ingest_counts(landing):
    def topic_and_hour(message):
        return message["topic"], message["landed_at"].replace(
            minute=0, second=0, microsecond=0
        )

    received = v.group_by(landing["envelopes"], topic_and_hour)
    for (topic, hour), distinct in v.group_by(parsed(landing), topic_and_hour).items():
        counts = [len(extract_samples(message)) for message in distinct]
        yield {
            "topic": topic,
            "hour_start": hour,
            "n_received": len(received[topic, hour]),
            "n_repeated": len(received[topic, hour]) - len(distinct),
            "n_usable": len(counts) - counts.count(0),
            "n_rejected": counts.count(0),
            "n_samples": sum(counts),
            "n_bad_samples": sum(len(elements(message)) for message in distinct)
            - sum(counts),
        }


def history_merge(landing):
    def index_by_key(rows):
        valid_rows = (
            row for row in rows if row["ts"] and v.number(row["value"]) is not None
        )
        return {
            (row["device_id"], row["sensor"], row["ts"]): row["value"]
            for row in valid_rows
        }

    stored = index_by_key(landing["readings"])
    incoming = index_by_key(samples(landing))
    for key, value in (stored | incoming).items():
        action = (
            "kept"
            if key not in incoming
            else "updated" if key in stored else "inserted"
        )
        yield dict(zip(("device_id", "sensor", "ts"), key), value=value, action=action)
