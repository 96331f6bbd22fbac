"""Message-by-message reference implementations of stateful jobs over an envelope stream."""

import statistics
from datetime import timedelta
from operator import itemgetter

from tests.brute_force import values as v
from tests.brute_force.envelopes import samples

WINDOW_WIDTH = timedelta(seconds=5)
METERED_SENSORS = ("voltage_1", "current_1", "voltage_2", "current_2")


def _group_by_message(rows):
    return v.group_by(rows, lambda row: row["msg_id"]).values()


def topic_downsample(landing):
    return closed_windows(samples(landing))


def closed_windows(rows):
    for (device, sensor), series in v.group_by_series(rows).items():
        origin = max_ts = series[0]["ts"]
        open_windows = {}
        for message_samples in _group_by_message(series):
            for sample in message_samples:
                start = sample["ts"] - (sample["ts"] - origin) % WINDOW_WIDTH
                if sample["ts"] >= origin and start + WINDOW_WIDTH >= max_ts:
                    open_windows.setdefault(start, []).append(sample["value"])
            max_ts = max(max_ts, *(sample["ts"] for sample in message_samples))
            for start in [
                start for start in open_windows if start + WINDOW_WIDTH < max_ts
            ]:
                window = open_windows.pop(start)
                non_null = [value for value in window if value is not None]
                value = (
                    statistics.median(non_null)
                    if non_null and sensor == "vibration"
                    else v.mean(non_null)
                )
                yield {
                    "device_id": device,
                    "sensor": sensor,
                    "window_start": start,
                    "n": len(window),
                    "value": value,
                }


def topic_anonymize(landing):
    """Yield the anonymized samples. `noisy_value` holds the value before noise is added."""
    for (_, sensor), series in v.group_by_series(samples(landing)).items():
        full_blocks = series[: len(series) - len(series) % 5]
        emitted_by_sensor = {
            "operator_badge": [],
            "door": series,
            "spindle.temp": series,
            "voltage_1": series[4::5],
        }
        for sample in emitted_by_sensor.get(sensor, full_blocks):
            value, noisy_value = sample["value"], None
            if sensor not in ("door", "voltage_1"):
                if value is None:
                    continue
                if sensor == "current_1":
                    value, noisy_value = None, value
                elif sensor == "spindle.temp":
                    value = 1.0 + sum(value > bin_edge for bin_edge in (10, 20, 30, 40))
                else:
                    value = min(max(value, 3.0), 7.0)
            yield v.pick(sample, "msg_id", "sensor", "pos", "device_id", "ts") | {
                "value": value,
                "noisy_value": noisy_value,
            }


def topic_billing(landing):
    metered = (
        sample
        for sample in samples(landing)
        if sample["sensor"] in METERED_SENSORS and sample["value"] is not None
    )
    for device, device_samples in v.group_by(
        metered, lambda sample: sample["device_id"]
    ).items():
        if voltage_ts := [
            sample["ts"] for sample in device_samples if sample["sensor"] == "voltage_1"
        ]:
            yield from _compute_bills(device, device_samples, origin=voltage_ts[0])


def _compute_bills(device, device_samples, origin):
    def get_window_index(ts):
        return max(-((origin - ts) // WINDOW_WIDTH) - 1, 0)

    readings_by_ts, n_closed = {}, 0
    for message_samples in _group_by_message(device_samples):
        for sample in message_samples:
            if get_window_index(sample["ts"]) >= n_closed:
                readings_by_ts.setdefault(sample["ts"], {})[sample["sensor"]] = sample[
                    "value"
                ]
        n_closed = max(
            [
                n_closed,
                *(
                    get_window_index(sample["ts"])
                    for sample in message_samples
                    if sample["sensor"] == "voltage_1"
                ),
            ]
        )

    latest, previous, increments = {}, None, {}
    for ts in sorted(readings_by_ts):
        latest = latest | readings_by_ts[ts]
        if previous and len(latest) == 4:
            seconds = (ts - previous[0]).total_seconds()
            kwh = (
                (
                    latest["voltage_1"] * latest["current_1"]
                    + latest["voltage_2"] * latest["current_2"]
                )
                * seconds
                / 3.6e6
            )
            voltage_dropped = (
                "voltage_1" in previous[1]
                and latest["voltage_1"] < previous[1]["voltage_1"]
            )
            increments.setdefault(get_window_index(ts), []).append(
                (kwh, seconds, voltage_dropped)
            )
        if not previous or len(latest) == 4:
            previous = ts, latest

    total_kwh, total_seconds, quantity = 0.0, 0.0, 0
    for window_index in range(n_closed if len(latest) == 4 else 0):
        kwh, seconds, units = map(
            sum, zip((0.0, 0.0, 0), *increments.get(window_index, []))
        )
        total_kwh = total_kwh + kwh
        total_seconds = total_seconds + seconds
        quantity = quantity + units
        price = (
            0.145 * total_kwh + 0.5 * total_seconds + 200 * max(0, 1 - quantity / 200)
        )
        yield {
            "device_id": device,
            "window_end": origin + (window_index + 1) * WINDOW_WIDTH,
            "kwh": kwh,
            "total_kwh": total_kwh,
            "quantity": quantity,
            "total_price": price,
            "price_per_unit": price / max(quantity, 1),
        }


def to_partitioned_records(envelopes):
    """Convert messages, given in arrival order, to the records an external producer would write to four partitions."""
    offsets, records = {}, []
    for row in envelopes:
        partition_offsets = offsets.setdefault((row["topic"], row["msg_id"] % 4), {})
        position = {
            "partition_no": row["msg_id"] % 4,
            "record_offset": partition_offsets.setdefault(
                row["msg_id"], len(partition_offsets)
            ),
        }
        timestamp = {"landed_at": row["landed_at"].replace(microsecond=0)}
        records.append(
            v.pick(row, "topic", "msg_key", "payload") | position | timestamp
        )
    return records


def records_to_points(records):
    position_cols = ("topic", "partition_no", "record_offset")
    points = samples(
        {
            "envelopes": [
                row | {"msg_id": tuple(row[name] for name in position_cols)}
                for row in records
            ]
        }
    )
    writes_by_key = v.group_by(
        (row for row in points if row["value"] is not None),
        itemgetter("device_id", "sensor", "ts"),
    )
    return [
        v.pick(
            max(writes, key=itemgetter("landed_at", *position_cols, "pos")),
            "device_id",
            "sensor",
            "ts",
            "value",
            *position_cols,
        )
        | {"n_writes": len(writes)}
        for writes in writes_by_key.values()
    ]
