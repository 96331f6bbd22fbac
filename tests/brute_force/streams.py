"""Row-by-row reference implementations of jobs that keep state across arrivals or loads."""

import statistics
from datetime import timedelta
from itertools import groupby

from tests.brute_force import envelopes, topics, vendor_json
from tests.brute_force import values as v
from tests.brute_force.topics import METERED_SENSORS, WINDOW_WIDTH

MINUTE = timedelta(minutes=1)


def _arrivals(landing):
    return [
        row | {"value": v.number(row["value"])}
        for row in landing["readings"]
        if row["ts"]
    ]


def _closed_windows(series):
    """Return the samples of each closed window, keyed by window start, with a `late` flag on each sample."""
    origin = max_ts = series[0]["ts"]
    windows = {}
    for row in series:
        start = row["ts"] - (row["ts"] - origin) % WINDOW_WIDTH
        windows.setdefault(start, []).append(
            row | {"late": start < origin or max_ts - start > WINDOW_WIDTH}
        )
        max_ts = max(max_ts, row["ts"])
    return {
        start: rows for start, rows in windows.items() if max_ts - start > WINDOW_WIDTH
    }


def late_backfill(landing):
    def aggregate(rows):
        non_null = [row["value"] for row in rows if row["value"] is not None]
        return (
            statistics.median(non_null)
            if non_null and sensor == "vibration"
            else v.mean(non_null)
        )

    for (device, sensor), series in v.group_by_series(_arrivals(landing)).items():
        for start, rows in _closed_windows(series).items():
            on_time = [row for row in rows if not row["late"]]
            yield {
                "device_id": device,
                "sensor": sensor,
                "window_start": start,
                "n": len(rows),
                "n_late": len(rows) - len(on_time),
                "value": aggregate(rows),
                "previous_value": aggregate(on_time),
                "action": (
                    "kept" if on_time == rows else "restated" if on_time else "inserted"
                ),
            }


def stream_masked_grid(landing):
    for (device, sensor), series in v.group_by_series(_arrivals(landing)).items():
        emitted = [
            row
            for rows in _closed_windows(series).values()
            for row in rows
            if not row["late"]
        ]
        emitted = [
            row
            for row in emitted
            if row["value"] is not None and sensor != "operator_badge"
        ]
        if not emitted:
            continue
        start, max_ts = min(row["ts"] for row in emitted), max(
            row["ts"] for row in emitted
        )
        rows_by_minute = v.group_by(
            emitted, lambda row: row["ts"] - (row["ts"] - start) % MINUTE
        )
        while max_ts - start > MINUTE:
            values = [row["value"] for row in rows_by_minute.get(start, [])]
            if sensor in ("pressure", "vibration"):
                values = [min(max(value, 3.0), 7.0) for value in values]
            aggregates = {
                "n": len(values),
                "v_sum": sum(values, 0.0),
                "v_mean": v.mean(values),
            }
            yield {
                "device_id": device,
                "sensor": sensor,
                "window_start": start,
            } | aggregates
            start += MINUTE


def stream_merge_messages(landing):
    current_minute, buffers = None, {}
    for message in envelopes.parsed(landing):
        minute = message["landed_at"].replace(second=0, microsecond=0)
        if current_minute is None or minute > current_minute:
            for device, (metadata, data) in buffers.items():
                site = {"site": v.string(metadata.get("site"))}
                for sample in envelopes.extract_samples(
                    {"device_id": device, "minute_start": current_minute, "data": data}
                ):
                    yield v.pick(
                        sample,
                        "device_id",
                        "minute_start",
                        "sensor",
                        "pos",
                        "ts",
                        "value",
                    ) | site
            current_minute, buffers = minute, {}
        if message["data"] is not None:
            metadata, data = buffers.setdefault(message["device_id"], ({}, {}))
            metadata |= envelopes.members(message["metadata"]) | metadata
            for sensor, items in message["data"].items():
                data.setdefault(sensor, []).extend(items)


def mesh_from_config(landing):
    points = [
        *vendor_json.path_map(landing),
        *vendor_json.path_map_lists(landing),
        *vendor_json.batch_points(landing),
    ]
    anonymized = []
    for (_, sensor), series in v.group_by_series(
        point | {"sensor": point["field"]} for point in points
    ).items():
        series.sort(key=lambda point: point["msg_id"])
        if sensor == "torque_nm":
            anonymized += series[4::5]
        else:
            non_null = (point for point in series if point["value"] is not None)
            anonymized += [
                point
                | {"value": 1.0 + sum(point["value"] > 10 * n for n in range(1, 5))}
                for point in non_null
            ]
    closed = (
        window
        for window in topics.closed_windows(anonymized)
        if window["value"] is not None
    )
    return [
        v.pick(window, "device_id", "sensor", "ts", "value", ts="window_start")
        for window in closed
    ]


def flow_rule_alarms(landing):
    non_null = (row for row in _arrivals(landing) if row["value"] is not None)
    monitored = sorted(
        (row for row in non_null if row["sensor"] in ("pressure", "vibration")),
        key=lambda row: row["ts"],
    )
    for device, rows in v.group_by(monitored, lambda row: row["device_id"]).items():
        latest, records = {}, {}
        for row in rows:
            latest[row["sensor"]] = row["value"]
            status = (
                "alarm"
                if latest.get("vibration", 0) > 7
                else "ok" if 3 <= latest.get("pressure", 5) <= 7 else "warning"
            )
            records[row["ts"]] = status, latest.get("vibration")
        runs = [
            (status, list(timestamps))
            for status, timestamps in groupby(records, lambda ts: records[ts][0])
        ]
        for (status, timestamps), (_, next_timestamps) in zip(
            runs, [*runs[1:], (None, [None])]
        ):
            if status != "ok":
                peak = max(
                    (records[ts][1] for ts in timestamps if records[ts][1] is not None),
                    default=None,
                )
                interval = {
                    "device_id": device,
                    "start_ts": timestamps[0],
                    "end_ts": next_timestamps[0],
                }
                yield interval | {
                    "status": status,
                    "n_records": len(timestamps),
                    "peak_vibration": peak,
                }


def incremental_billing(landing):
    metered = (
        row
        for row in _arrivals(landing)
        if row["sensor"] in METERED_SENSORS and row["value"] is not None
    )
    for device, rows in v.group_by(metered, lambda row: row["device_id"]).items():
        on_time, watermark = [], None
        for load_date, batch in sorted(
            v.group_by(rows, lambda row: row["landed_at"].date()).items()
        ):
            on_time += [
                row for row in batch if watermark is None or row["ts"] > watermark
            ]
            for window_end, bill in _history_bills(
                sorted(on_time, key=lambda row: (row["ts"], row["seq"]))
            ):
                if watermark is None or window_end > watermark:
                    watermark = window_end
                    yield {
                        "device_id": device,
                        "window_end": window_end,
                        "load_date": load_date,
                    } | bill


def _history_bills(samples, width=timedelta(seconds=10)):
    if len({row["sensor"] for row in samples}) < len(METERED_SENSORS):
        return
    voltage_ts = [row["ts"] for row in samples if row["sensor"] == "voltage_1"]
    latest, previous, increments = {}, None, {}
    for ts, rows in groupby(samples, lambda row: row["ts"]):
        latest = latest | {row["sensor"]: row["value"] for row in rows}
        if previous and len(latest) == 4:
            seconds = (ts - previous[0]).total_seconds()
            previous_amps = previous[1].get("current_1", 0)
            kwh = (
                (
                    latest["voltage_1"] * latest["current_1"]
                    + latest["voltage_2"] * latest["current_2"]
                )
                * seconds
                / 3.6e6
            )
            window = max(-((voltage_ts[0] - ts) // width) - 1, 0)
            increments.setdefault(window, []).append(
                (
                    kwh,
                    seconds,
                    previous_amps != 0 and latest["current_1"] < previous_amps,
                )
            )
        if not previous or len(latest) == 4:
            previous = ts, latest
    total_kwh, total_seconds, quantity = 0.0, 0.0, 0
    for window_index in range(-((voltage_ts[0] - voltage_ts[-1]) // width) - 1):
        kwh, seconds, units = map(
            sum, zip((0.0, 0.0, 0), *increments.get(window_index, []))
        )
        total_kwh = total_kwh + kwh
        total_seconds = total_seconds + seconds
        quantity = quantity + units
        costs = {
            "fixed_cost": 0.0031623 * total_seconds,
            "risk_cost": 200 * max(0.0, 1 - quantity / 5760),
        }
        price = 0.145 * total_kwh + sum(costs.values())
        prices = {"total_price": price, "price_per_unit": price / max(quantity, 1)}
        yield voltage_ts[0] + (window_index + 1) * width, dict(
            kwh=kwh, total_kwh=total_kwh, quantity=quantity
        ) | costs | prices
