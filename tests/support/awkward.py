"""Rows that probe the edges of every table. All of them, broken text included, are made up for the tests."""

import json
import math
import random
from datetime import datetime, timezone

from tests.support.landing import (
    at,
    message,
    add_sequence_numbers,
    make_reading,
    sample,
    make_series,
    format_timestamp,
)

FIRST_ID = 10**15
METERED_SENSORS = ("voltage_1", "current_1", "voltage_2", "current_2")

EDGE_CASE_VALUES = [
    1,
    2.0,
    -0.5,
    1e-7,
    1e22,
    12345678901234567890123,
    " 7.5 ",
    "+3",
    ".5",
    "5.",
    "1E3",
    "1e999",
    "0x10",
    "1_0",
    "1d",
    "1,5",
    "7\n",
    "\t7",
    "٣",
    "NaN",
    "Infinity",
    "",
    "true",
    "True",
    " true",
    "null",
    'say "hi"\\',
    "ü€😀",
    True,
    False,
    None,
    [1, 2],
    {"a": 1},
]
EDGE_CASE_TIMESTAMPS = [
    "2024-03-05 09:00:03",
    "2024-03-05T09:00:03.1",
    "2024-03-05T09:00:03.1234567",
    "2024-03-05T09:00:03.",
    "2024-03-05T09:00:03Z",
    "2024-03-05T09:00:03\n",
    " 2024-03-05T09:00:03",
    "2024-03-05",
    "2024-02-30T00:00:00",
    "2024-03-05T24:00:00",
    "2024-03-05T23:59:60",
    "2024-03-05T09:00:03:00000",
    "0000-01-01T00:00:00",
    "",
    None,
    1709629203,
    1709629203.25,
    1.709629203e9,
    "1709629203",
    -1,
    253402300800,
    True,
    {"t": 1},
]
INVALID_JSON = [
    None,
    "",
    " ",
    "{",
    "{'a': 1}",
    '{"data": {}} x',
    '{"data": {}}]',
    '{"data": {}}, 1',
    "12 volts",
    "NaN",
    '{"data": {"a": [{"value": NaN}]}}',
    '{"data": {},}',
    "[1,]",
    "01",
    '{"data": {}} // note',
]


def generate_unordered_samples(device, seed, n_samples, duration_seconds):
    """Generate out-of-order metered samples on a coarse time grid, so ties, corrections and window boundaries are common."""
    rng = random.Random(seed)
    return [
        make_reading(
            rng.randrange(2 * duration_seconds) / 2,
            rng.choice([0, 1, 2, 5, -3, None]),
            rng.choice(METERED_SENSORS),
            device,
        )
        for _ in range(n_samples)
    ]


def _readings():
    extreme_timestamps = [
        datetime(1969, 12, 31, 23, 59, 58, 500, timezone.utc),
        datetime(2300, 1, 1, tzinfo=timezone.utc),
    ]
    site_metadata = [
        '{"site": "a b,c=d"}',
        '{"site": ""}',
        '{"site": 5}',
        '[{"site": "x"}]',
        "{'site': 'x'}",
        '{"site": "x"} y',
    ]
    rows = [
        *(
            make_reading(second, second, "pressure", "edges")
            for second in (0, 5, 10, 10, 20, 60, 60.000001, 120, 180)
        ),
        *make_series(
            [None, math.nan, math.inf, -math.inf, "text"] * 5, "vibration", "no numbers"
        ),
        *make_series([0.0, -0.0, 0.0, 0.0, 0.0] * 5, "voltage_1", "lacks sensors"),
        *make_series([1e70, 2e70, 3e70, 5e70] * 4 + [1e70, 0, 1e70], "huge", "edges"),
        *make_series(
            [-30, -30.000001, 130, 130.000001, 0, 3, 7, 10, 10.000001, 50, 100, 200]
            * 2,
            "limits",
            "edges",
        ),
        *make_series(
            [" Open", "OPEN ", "", " ", None, "ÖPEN", "\topen", "open"], "door", "edges"
        ),
        *(
            make_reading(1, n * n % 1009 or None, "vibration", "stuck clock")
            for n in range(2500)
        ),
        make_reading(30, 1, "vibration", "stuck clock"),
        *make_series([1e-70, 2e-70, 3e-70, 5e-70] * 3, "tiny", "edges"),
        *(make_reading(None, 1, "voltage_1", "no times") for _ in range(3)),
        *(
            make_reading(0, 1, f"year {ts.year}", "far", ts=ts)
            for ts in extreme_timestamps
        ),
        *(
            row
            for name in ("default", "Quantity", "", "a,b =c\r\nd\\")
            for row in make_series(range(12), name, "new\nline")
        ),
        *(
            make_reading(second, second, sensor, "one row")
            for second in (0,)
            for sensor in METERED_SENSORS
        ),
        *(
            make_reading(second, second % 4, sensor, "late joiner")
            for second in range(30)
            for sensor in METERED_SENSORS[:3]
        ),
        make_reading(40, 1, "current_2", "late joiner"),
        *(
            row
            for sensor in ("current_1", "vibration")
            for row in make_series(range(25), sensor, "perfect fit")
        ),
    ]
    for index, metadata in enumerate(site_metadata):
        rows += [
            row | {"metadata": metadata}
            for row in generate_unordered_samples(
                f"erratic {index}", index, 12 + 25 * index, 60
            )
        ]
    return add_sequence_numbers(rows, first=FIRST_ID)


def _envelopes():
    providers = {
        "zeta": {"location": None, "dataStreams": {"a": None}},
        "alpha": {"location": "hall", "dataStreams": {"a": {}, "b": {}}},
        "text": "dataStreams",
        "list": {"location": 5, "dataStreams": ["c"]},
    }
    valid_data = {"a": [sample(0, 1)], "b": [sample(0, 2)], "c": [sample(0, 3)]}
    metadata_cases = [
        providers,
        None,
        "text",
        5,
        [1],
        {},
        {"deviceID": 7},
        {"deviceID": "", "site": None, "é": "=|", "n": 2.0},
    ]
    payloads = [
        *INVALID_JSON,
        *(
            "null",
            "5",
            '"text"',
            [],
            {},
            {"metadata": {}},
            {"Data": {}},
            {"data": None, "metadata": None},
        ),
        *(
            {"data": data, "metadata": {}}
            for data in ([], "{}", {"a": None}, {"a": {}}, {"a": [1]}, {"a": [None]})
        ),
        *(
            {"data": data}
            for data in (
                {},
                {"a": []},
                {"a": [[sample(0, 1)]]},
                {"a": "[]"},
                {"door": [sample(0, 1)]},
            )
        ),
        {
            "data": {
                "values": [
                    sample(second, value)
                    for second, value in enumerate(EDGE_CASE_VALUES)
                ],
                "none": [],
            }
        },
        {
            "data": {
                "times": [{"timestamp": ts, "value": 1} for ts in EDGE_CASE_TIMESTAMPS]
            }
        },
        {
            "data": {
                "keys": [
                    {},
                    {"value": 1},
                    {"timestamp": None},
                    sample(0, 1) | {"unit": "V"},
                ]
            },
            "extra": 1,
        },
        {
            "data": {
                "a.b": [sample(0, 1.0)],
                "a-b": [sample(1, 2)],
                "a.b.": [],
                '"\\': [sample(2, 3)],
                "": [{}],
            }
        },
        ' {"d\\u0061ta": {"\\u0061": [{"timestamp": "2024-03-05T09:00:03", "v\\u0061lue": 1}]}} \n',
        *({"metadata": value, "data": valid_data} for value in metadata_cases),
    ]
    rows = [message(payload, key="awkward") for payload in payloads]
    rng = random.Random(1)
    for index in range(240):
        base_second = index // 8
        data = {
            sensor: [
                sample(base_second + rng.randint(-6, 3), rng.choice([0, 1, 5, 9, None]))
                for _ in range(rng.randint(1, 3))
            ]
            for sensor in rng.sample([*METERED_SENSORS, "vibration"], rng.randint(1, 2))
        }
        rows.append(
            message(
                {"data": data},
                key=f"erratic {rng.choice([0, 0, 0, 0, 1, 1, 2, 3])}-{index % 3}",
            )
        )
    rows = add_sequence_numbers(rows, "msg_id", FIRST_ID)
    return rows + rows[::7]


def _foreign_messages():
    ts = format_timestamp(0)
    value_timestamp_pairs = [
        *((value, ts) for value in EDGE_CASE_VALUES),
        *((1, timestamp) for timestamp in EDGE_CASE_TIMESTAMPS),
        ([], ts),
        ([], []),
        (1, [ts]),
        ([1], [ts]),
        ([1, 2], [ts]),
        ([1, [2], None], [ts, ts, "never"]),
        ([1, 2], [ts, [ts]]),
    ]

    def make_body(value, timestamp, field="torque"):
        return {"field": field, "timestamp": timestamp, "value": {"val": value}}

    def make_axes_payload(value, timestamp=ts):
        return {"data_body": {"field": "accel", "timestamp": timestamp, "value": value}}

    bodies = [make_body(*pair) for pair in value_timestamp_pairs]
    bodies += [make_body(1, ts, name) for name in ("speed", "Torque", None, ["torque"])]
    bodies += [{"field": "torque"}, {"timestamp": ts, "value": {"val": 1}}, 5, None]
    payloads_by_topic = {
        "vendor-single": [
            *({"data_body": body} for body in bodies),
            [[{"data_body": [make_body(1, ts), [[make_body(2, ts)], []]]}], 7],
            {
                "data_body": {
                    "field": "torque",
                    "timestamp": ts,
                    "value": [{"val": 1}, {}, {"val": [2, 3]}],
                }
            },
        ],
        "vendor-keyed": [
            {
                "data": {
                    "torque": [
                        {"value": value, "timestamp": timestamp}
                        for value, timestamp in value_timestamp_pairs
                    ]
                }
            },
            {
                "data": [
                    {"torque": [{"value": 1}, {"timestamp": ts}]},
                    {"torque": {"value": 2, "timestamp": ts}},
                ]
            },
        ],
        "vendor-axes": [
            make_axes_payload({"val3": 3, "val2": None, "val1": "1"}),
            make_axes_payload({"val1": 1, "val2": 2}),
            make_axes_payload(
                {"val1": 1, "val2": [2], "val3": 3}, [ts, 1709629203, "never"]
            ),
            make_axes_payload({"val1": 1, "val2": 2, "val3": 3}, [ts, ts]),
        ],
        "vendor-batch": [
            {"data": [{"body": body} for body in bodies]},
            {"data": {"body": [make_body([8, 9], ts), make_body(7, ts)]}},
        ],
    }
    rows = [
        message(payload, topic, None)
        for topic, payloads in payloads_by_topic.items()
        for payload in [*INVALID_JSON, *payloads]
    ]
    rows = add_sequence_numbers(rows, "msg_id", FIRST_ID)
    return rows + rows[::7]


def make_workpiece(machine, *levels, **overrides):
    vibration_fields = {
        f"vibration_level_{index}": level for index, level in enumerate(levels, start=1)
    }
    return {
        "id": f"{machine} {levels}",
        "machine_id": machine,
        **vibration_fields,
        "quality_class": "?",
        "timestamp": format_timestamp(0),
    } | overrides


def _fact_messages():
    product = {
        "id": "p",
        "price": 600,
        "category": "spare",
        "status": "returned",
        "timestamp": "never",
    }
    workpieces = [
        *(
            make_workpiece("1", level, 0, 0)
            for level in (40, -41, 42, None, -(2**31), 2**31, 1.0, 1e2, "1", True, [1])
        ),
        *(
            make_workpiece(machine, 42, -42, 202)
            for machine in ("1", "2", "3", "1 ", "9", 1, None)
        ),
        make_workpiece("1", 0, 0, 0, id="again"),
        make_workpiece("2", 99, 0, 0, id="again", quality_class=None),
        make_workpiece("3", 0, 0, 0, id="again", timestamp="never"),
        make_workpiece("1", 0, 0, zz=1),
        make_workpiece("1", "x", 0, 0, zz=1, ID=None),
    ]
    products = [
        product | {"price": price}
        for price in (600, 500.0, 0, -1e-3, 5e2, None, "5", True)
    ]
    products += [
        product | {"category": None, "status": None},
        product | {"category": "Spare", "status": "new"},
    ]
    invalid_payloads = [*INVALID_JSON, [], "null", {}]
    rows = [
        message(payload, "inspection-a") for payload in workpieces + invalid_payloads
    ]
    rows += [
        message(payload, "products") for payload in products + invalid_payloads
    ] + [message(product, "Products")]
    rows = add_sequence_numbers(rows, "msg_id", FIRST_ID)
    return rows + rows[::7]


def make_catalog_entry(
    provider_id, stream_id, provider_title="box", stream_title="temp", location="hall"
):
    return {
        "provider_id": provider_id,
        "provider_title": provider_title,
        "location": location,
        "stream_id": stream_id,
        "stream_title": stream_title,
        "measurement": "heat",
    }


def _mqtt_mappings():
    streams = [
        None,
        make_catalog_entry(None, "s"),
        make_catalog_entry("p", "s"),
        make_catalog_entry("p", "s", stream_title="second listing"),
        make_catalog_entry("p", "untitled", stream_title=None),
        make_catalog_entry("1", "1", provider_title=None, location=None),
        make_catalog_entry("q", "s", provider_title="", location=""),
    ]
    rows = [
        ("odd", "metrics", streams),
        ("odd", "metrics", [make_catalog_entry("x", "s")]),
        ("off", None, streams),
        ("off", "metrics", streams),
    ]
    rows += [("bare", "metrics", None)]
    return add_sequence_numbers(
        [dict(zip(("topic", "converter_type", "streams"), row)) for row in rows],
        "mapping_no",
        FIRST_ID,
    )


def _mqtt_messages():
    start_ms = int(at(0).timestamp() * 1000)

    def make_payload(provider="p", stream="s", **overrides):
        return json.dumps(
            {
                "body": {
                    "dataProviderId": provider,
                    "id": stream,
                    "timestamp": start_ms,
                    "value": {"val": 1},
                }
                | overrides
            }
        )

    stream_keys = [
        ("p", "untitled"),
        ("1", "1"),
        ("q", "s"),
        (1, 1),
        ("x", "s"),
        (None, "s"),
    ]
    text_payloads = [
        *(
            make_payload(value={"val": value}, timestamp=start_ms + 999 * index)
            for index, value in enumerate(EDGE_CASE_VALUES)
        ),
        *(
            make_payload(timestamp=ts)
            for ts in (
                0,
                -1,
                253402300799999,
                253402300800000,
                1.5,
                float(start_ms),
                str(start_ms),
                None,
                10**30,
            )
        ),
        *(make_payload(value=value) for value in (None, 5, {}, [{"val": 1}])),
        *(
            make_payload(
                *ids, timestamp=start_ms + 4000 * step, value={"val": 0.1 * step}
            )
            for ids in stream_keys
            for step in range(4)
        ),
        *INVALID_JSON,
        *("null", "[1]", '"text"', '{"body": []}', "� ~0 ~1 ~"),
    ]
    payloads = [text if text is None else text.encode() for text in text_payloads]
    payloads += [
        b"\xff" + make_payload().encode() + b"\xc3",
        b"\xef\xbf\xef\xbf\xbd\xbd",
        b"~\xff0",
        b"\xed\xa0\x80a\xf0\x9f\x98",
    ]
    rows = [{"topic": "odd", "payload": payload} for payload in payloads]
    rows += [
        {"topic": topic, "payload": make_payload().encode()}
        for topic in ("off", "bare", "Odd")
    ]
    return add_sequence_numbers(
        [row | {"landed_at": at(index)} for index, row in enumerate(rows)],
        first=FIRST_ID,
    )


def node(
    node_id, parent_id, name="n", node_type="FolderType", server=FIRST_ID, **overrides
):
    return {
        "server_id": server,
        "node_id": node_id,
        "parent_id": parent_id,
        "display_name": name,
        "node_class": "Variable" if node_type == "BaseDataVariableType" else "Object",
        "type_definition": node_type,
        "data_type_id": 11,
        "node_access": None,
        "user_access": None,
    } | overrides


def make_variable_node(node_id, parent_id, **overrides):
    return node(node_id, parent_id, "v", "BaseDataVariableType") | overrides


def _opcua_nodes():
    containers = [
        (name, node_type)
        for name in ("Views", "Server", "AccessLevels", "Int16", "types", None)
        for node_type in (
            "FolderType",
            "BaseObjectType",
            "BaseDataVariableType",
            "Other",
            None,
        )
    ]
    return [
        node("root", None, "Types"),
        make_variable_node("root variable", None),
        make_variable_node("below root variable", "root variable"),
        *(
            node(f"{name} {node_type}", "root", name, node_type)
            for name, node_type in containers
        ),
        *(
            make_variable_node(f"in {name} {node_type}", f"{name} {node_type}")
            for name, node_type in containers
        ),
        *(
            make_variable_node(f"type {type_id}", "root", data_type_id=type_id)
            for type_id in (0, 1, 12, None)
        ),
        make_variable_node(
            "denied", "root", node_access=["read", "write"], user_access=["read"]
        ),
        make_variable_node("no rights", "root", node_access=["read"]),
        make_variable_node("below denied", "denied"),
        *(
            make_variable_node(
                f"chain {depth}", f"chain {depth - 1}" if depth else "root"
            )
            for depth in range(70)
        ),
        *(
            make_variable_node(f"lost {depth}", f"lost {depth - 1}")
            for depth in range(5)
        ),
        make_variable_node("self", "self"),
        *(
            make_variable_node(
                f"ring {cycle_length}-{i}",
                f"ring {cycle_length}-{(i + 1) % cycle_length}",
            )
            for cycle_length in (2, 3, 8, 300)
            for i in range(cycle_length)
        ),
        *(
            make_variable_node(
                f"a tail {depth}", f"a tail {depth - 1}" if depth else "ring 3-1"
            )
            for depth in range(300)
        ),
    ]


def _opcua_changes():
    json_values = [
        *INVALID_JSON,
        *map(
            json.dumps,
            [
                *EDGE_CASE_VALUES,
                EDGE_CASE_VALUES,
                [5, 5],
                [],
                [[], [[]]],
                [1, [2, [3, [4, [5, [6, [7, [8]]]]]]]],
            ],
        ),
    ]
    rows = [
        {"node_id": "type 1", "source_ts": at(0), "value_json": text}
        for text in json_values
    ]
    rows += [{"node_id": "type 1", "source_ts": None, "value_json": "1"}]
    rows += [
        {"node_id": node_id, "source_ts": at(1), "value_json": "1"}
        for node_id in ("chain 69", "denied", "self", "unknown")
    ]
    rows = add_sequence_numbers(
        [row | {"server_id": FIRST_ID, "landed_at": at(0)} for row in rows],
        "change_id",
        FIRST_ID,
    )
    return rows + rows[::7]


def _opcua_polls():
    string_values = [
        value for value in EDGE_CASE_VALUES if value is None or isinstance(value, str)
    ]
    poll_arrays = [
        ([f"n{i}" for i in range(len(string_values))], string_values, None),
        (
            ["type 1", None, "root", "type 1", "root"],
            ["1", "2", "3", "4"],
            [at(1), at(2), None],
        ),
        (["a"], ["1", "2"], [at(1), at(2)]),
        (["a"], None, None),
        ([], [], []),
    ]
    rows = [
        dict(
            zip(("nodes", "node_values", "source_ts"), row),
            server_id=FIRST_ID,
            poll_ts=at(9),
        )
        for row in poll_arrays
    ]
    return add_sequence_numbers(rows, "poll_id", FIRST_ID)


def _modbus_polls():
    poll = {
        "gateway_id": 1,
        "ts": at(0),
        "topic": "a/b=c d%",
        "unit": -1,
        "read_method": "read_input",
        "start_address": 2**31 - 1,
    }
    rows = [
        poll | {"registers": registers} for registers in ([7, 7, None, 65535], [], None)
    ]
    return add_sequence_numbers(
        [*rows, poll | {"registers": [1], "read_method": "Read_Input"}],
        "poll_id",
        FIRST_ID,
    )


def _csv_files():
    ts = format_timestamp(0)
    contents = [
        "",
        "\n",
        f"\nID;Time;Force\na;{ts};1",
        "ID;Time;Force",
        f'ID;"Time";Force;Force;Note\r\n"a;""b""";{ts};"1,5";2;x\r\n\r\n'
        f';"{ts}";"";;"\r\n"";{ts}; 3 ;;"x;y"\r\nb;{ts};1;2\r\n',
        f"ID;Speed;Time\nID;Speed;Time\na;true;{ts}\na;true;{ts}\n \na;1;{ts};\nc\rd;1;{ts}\n",
        f"ID;time;Force\na;{ts};1\n",
        f"ID;Time;Note\na;{ts};no sensors\n",
    ]
    return add_sequence_numbers(
        [{"file_name": "../same name.csv", "content": content} for content in contents],
        "file_id",
        FIRST_ID,
    )


def _sensor_policies():
    rows = [
        ("time_aggregator", "limits", "std", "5s", None),
        ("time_aggregator", "huge", "sum", "1234567890", None),
        ("time_aggregator", "Quantity", "first", "003", "not JSON"),
        ("time_aggregator", "", "max", "5s\n", None),
        ("anonymizer", "limits", "thresholder", "5", "not JSON"),
        ("other", "limits", None, None, None),
    ]
    return [
        dict(
            zip(("component", "sensor", "method_name", "window_size", "settings"), row)
        )
        for row in rows
    ]


TABLES = {
    "readings": _readings(),
    "envelopes": _envelopes(),
    "foreign_messages": _foreign_messages(),
    "fact_messages": _fact_messages(),
    "mqtt_messages": _mqtt_messages(),
    "mqtt_mappings": _mqtt_mappings(),
    "opcua_nodes": _opcua_nodes(),
    "opcua_changes": _opcua_changes(),
    "opcua_polls": _opcua_polls(),
    "modbus_polls": _modbus_polls(),
    "csv_files": _csv_files(),
    "sensor_policies": _sensor_policies(),
}
