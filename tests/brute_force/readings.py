"""Reference implementations of the jobs over stored readings that are hard to express in SQL."""

import json
import re
from datetime import timedelta

from tests.brute_force import values as v


def sorted_readings(landing):
    timestamped = (
        row | {"value": v.number(row["value"])}
        for row in landing["readings"]
        if row["ts"]
    )
    return sorted(timestamped, key=lambda row: row["ts"])


def numeric_readings(landing):
    return [row for row in sorted_readings(landing) if row["value"] is not None]


def custom_step_deadband(landing):
    return _apply_deadband(numeric_readings(landing))


def stream_deadband(landing):
    return _apply_deadband(
        sorted(numeric_readings(landing), key=lambda row: row["seq"])
    )


def _apply_deadband(rows):
    for series in v.group_by_series(rows).values():
        last_emitted_index = None
        for index, row in enumerate(series):
            if (
                last_emitted_index is None
                or abs(row["value"] - series[last_emitted_index]["value"]) > 1
            ):
                yield v.pick(row, "seq", "device_id", "sensor", "ts", "value") | {
                    "skipped": index and index - last_emitted_index - 1
                }
                last_emitted_index = index


def envelope_encode(landing):
    by_device_minute = v.group_by(
        sorted_readings(landing),
        lambda row: (row["device_id"], row["ts"].replace(second=0, microsecond=0)),
    )
    for (device, minute), rows in by_device_minute.items():
        data = {}
        for row in rows:
            value = row["value_raw"] if row["value"] is None else row["value"]
            data.setdefault(row["sensor"], []).append(
                {"timestamp": f"{row['ts']:%Y-%m-%dT%H:%M:%S.%f}", "value": value}
            )
        yield {
            "device_id": device,
            "minute_start": minute,
            "n_sensors": len(data),
            "n_samples": len(rows),
            "first_ts": rows[0]["ts"],
            "last_ts": rows[-1]["ts"],
            "payload": json.dumps({"metadata": {"deviceID": device}, "data": data}),
        }


def line_protocol_export(landing):
    def escape(text):
        return re.sub("[,= ]", r"\\\g<0>", re.sub("[\r\n]", " ", text))

    for row in numeric_readings(landing):
        if 1970 <= row["ts"].year <= 2261 and row["sensor"]:
            tags = {
                "device_id": row["device_id"],
                "site": v.string(v.get(v.parse_json(row["metadata"]), "site")),
            }
            key = "raw_data" + "".join(
                f",{name}={escape(text)}" for name, text in tags.items() if text
            )
            field = escape(row["sensor"])
            nanos = (row["ts"] - v.EPOCH) // timedelta(microseconds=1) * 1000
            line = f"{key} {field}={row['value']} {nanos}"
            yield {
                "seq": row["seq"],
                "series_key": key,
                "field_key": field,
                "value": row["value"],
                "time_ns": nanos,
                "line": line,
            }
