"""Reference implementations of the jobs that read MQTT payloads, OPC UA notifications and CSV files."""

import csv
from collections import Counter
from datetime import timedelta

from millrace.jobs import address_space_sql, ingest_sql
from tests.brute_force import envelopes
from tests.brute_force import values as v
from tests.brute_force.values import ABSENT, get, pick


def _decode_payload(message):
    return (
        None
        if message["payload"] is None
        else message["payload"].decode(errors="ignore")
    )


def _mappings_by_topic(landing):
    return {mapping["topic"]: mapping for mapping in reversed(landing["mqtt_mappings"])}


def _catalog_streams(landing):
    return {
        (topic, entry["provider_id"], entry["stream_id"]): entry
        for topic, mapping in _mappings_by_topic(landing).items()
        if mapping["converter_type"] == "metrics"
        for entry in reversed(mapping["streams"] or [])
        if entry and None not in (entry["provider_id"], entry["stream_id"])
    }


def _outcomes(landing):
    mappings = _mappings_by_topic(landing)
    catalog = _catalog_streams(landing)
    for message in landing["mqtt_messages"]:
        document = v.parse_json(_decode_payload(message))
        stream_key = (
            message["topic"],
            *(v.string(get(document, "body", key)) for key in ("dataProviderId", "id")),
        )
        millis = get(document, "body", "timestamp")
        raw_value = get(document, "body", "value", "val")
        row = message | {"stream": stream_key}
        if message["topic"] not in mappings:
            yield row | {"outcome": "unmapped_topic"}
        elif mappings[message["topic"]]["converter_type"] != "metrics":
            yield row | {"outcome": "unknown_converter"}
        elif not isinstance(document, dict):
            yield row | {"outcome": "bad_json"}
        elif stream_key not in catalog:
            yield row | {"outcome": "not_listed"}
        elif (
            type(millis) is not int
            or not 0 <= millis < v.YEAR_10000_EPOCH_SECONDS * 1000
            or raw_value is ABSENT
        ):
            yield row | {"outcome": "bad_body"}
        else:
            ts = v.EPOCH + timedelta(seconds=millis // 1000)
            yield row | catalog[stream_key] | {
                "outcome": "sent",
                "ts": ts,
                "value": v.number(raw_value),
            }


def mqtt_decode(landing):
    for message in landing["mqtt_messages"]:
        text = _decode_payload(message)
        dropped_bytes = (
            0 if text is None else len(message["payload"]) - len(text.encode())
        )
        yield pick(message, "seq", "topic") | {
            "payload_text": text,
            "dropped_bytes": dropped_bytes,
            "is_json": v.parse_json(text) is not ABSENT,
        }


def quarantine_replay(landing):
    updated_landing = {
        "mqtt_messages": landing["mqtt_messages"],
        "mqtt_mappings": landing["mqtt_mappings_next"],
    }
    reading_columns = (
        "provider_id",
        "provider",
        "location",
        "sensor",
        "measurement",
        "ts",
        "value",
    )
    recovered = {
        row["seq"]: pick(row, *reading_columns) for row in mqtt_ingest(updated_landing)
    }
    for original, replayed in zip(_outcomes(landing), _outcomes(updated_landing)):
        if original["outcome"] != "sent":
            outcomes = {
                "first_outcome": original["outcome"],
                "outcome": replayed["outcome"],
            }
            yield pick(original, "seq", "topic") | outcomes | recovered.get(
                original["seq"], dict.fromkeys(reading_columns)
            )


def mqtt_ingest(landing):
    columns = (
        "seq",
        "provider_id",
        "provider",
        "location",
        "sensor",
        "measurement",
        "ts",
        "value",
    )
    sent_rows = (row for row in _outcomes(landing) if row["outcome"] == "sent")
    return [
        pick(row, *columns, provider="provider_title", sensor="stream_title")
        for row in sent_rows
    ]


def mqtt_ingest_counts(landing):
    totals = Counter(message["topic"] for message in landing["mqtt_messages"])
    for (topic, outcome), n in Counter(
        (row["topic"], row["outcome"]) for row in _outcomes(landing)
    ).items():
        yield {"topic": topic, "outcome": outcome, "n": n, "share": n / totals[topic]}


def catalog_coverage(landing):
    catalog = _catalog_streams(landing)
    messages_by_stream = v.group_by(
        (row for row in _outcomes(landing) if None not in row["stream"]),
        lambda row: row["stream"],
    )
    for stream_key in catalog.keys() | messages_by_stream.keys():
        arrival_times = [
            row["landed_at"] for row in messages_by_stream.get(stream_key, [])
        ]
        yield dict(
            zip(("topic", "provider_id", "stream_id"), stream_key),
            status=(
                "unlisted"
                if stream_key not in catalog
                else "active" if arrival_times else "silent"
            ),
            n_messages=len(arrival_times),
            last_landed_at=max(arrival_times, default=None),
        )


def mqtt_to_downsampled_store(landing):
    rows_with_sensor = (
        row for row in mqtt_ingest(landing) if row["sensor"] is not None
    )
    for series in v.group_by(
        rows_with_sensor, lambda row: (row["provider_id"], row["sensor"])
    ).values():
        for start, window in envelopes.closed_windows(series, 5).items():
            if (value := v.mean(row["value"] for row in window)) is not None:
                point = window[0] | {"ts": start, "value": value}
                yield pick(
                    point,
                    "provider_id",
                    "sensor",
                    "ts",
                    "provider",
                    "location",
                    "value",
                )


def opcua_subscription_ingest(landing):
    def flatten(name, value):
        if isinstance(value, list):
            return [
                leaf
                for index, item in enumerate(value)
                for leaf in flatten(f"{name} {index}", item)
            ]
        return [] if v.number(value) is None else [(name, v.number(value))]

    parents = {
        (row["server_id"], row["node_id"]): row["parent_id"]
        for row in landing.sql(address_space_sql.DISCOVERED_VARIABLES)
    }
    for change in v.deduplicate(landing["opcua_changes"], "change_id"):
        parent = parents.get((change["server_id"], change["node_id"]))
        if parent is not None and change["source_ts"]:
            for sensor, value in flatten(
                change["node_id"], v.parse_json(change["value_json"])
            ):
                row = change | {"sensor": sensor, "device_id": parent, "value": value}
                yield pick(
                    row,
                    "change_id",
                    "sensor",
                    "server_id",
                    "device_id",
                    "ts",
                    "value",
                    ts="source_ts",
                )


def csv_ingest(landing):
    def split_line(line):
        return (
            next(csv.reader([line], delimiter=";")) if '"' in line else line.split(";")
        )

    for file in landing["csv_files"]:
        header, *lines = (
            line.removesuffix("\r") for line in file["content"].split("\n")
        )
        columns = split_line(header)
        for line in lines:
            if not line or line.count('"') % 2 or len(split_line(line)) != len(columns):
                continue
            cells = dict(reversed(list(zip(columns, split_line(line)))))
            for sensor in ("Force", "Stroke", "Oil.Temp", "Speed"):
                if sensor in cells and (ts := v.parse_iso_timestamp(cells.get("Time"))):
                    row = {
                        "file_id": file["file_id"],
                        "device_id": split_line(line)[0],
                        "sensor": sensor,
                        "ts": ts,
                    }
                    yield row | {
                        "value": v.number(cells[sensor]),
                        "value_raw": cells[sensor] or None,
                    }


def unify_protocols(landing):
    sources = {
        "envelope": (envelopes.samples(landing), "{device_id}"),
        "mqtt": (mqtt_ingest(landing), "{provider_id}"),
        "opcua_change": (opcua_subscription_ingest(landing), "{server_id}/{device_id}"),
        "opcua_poll": (
            landing.sql(ingest_sql.POLLED_READINGS),
            "{server_id}/{device_id}",
        ),
        "modbus": (
            landing.sql(ingest_sql.REGISTER_READINGS),
            "{gateway_id}/{device_id}",
        ),
        "csv": (csv_ingest(landing), "{device_id}"),
    }
    for source, (readings, device_template) in sources.items():
        for date, rows in v.group_by(readings, lambda row: row["ts"].date()).items():
            yield {
                "source": source,
                "ts_date": date,
                "n_samples": len(rows),
                "n_numeric": sum(row["value"] is not None for row in rows),
                "n_devices": len({device_template.format_map(row) for row in rows}),
                "n_series": len(
                    {(device_template.format_map(row), row["sensor"]) for row in rows}
                ),
                "first_ts": min(row["ts"] for row in rows),
                "last_ts": max(row["ts"] for row in rows),
            }
