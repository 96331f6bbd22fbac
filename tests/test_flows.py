"""Tests for config-driven flows and the CLI."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from millrace import cli
from millrace.config import ConfigError
from millrace.jobs import flows
from millrace.jobs.anonymization import THRESHOLD_RULE
from millrace.jobs.messages import KEYED_TORQUE_MAPPING
from millrace.plans.flow import Flow, StepFailed
from millrace.sinks import envelopes, points
from millrace.sinks.workspace import Workspace
from millrace.streaming.components import run_available_now
from tests.brute_force import envelopes as brute_force
from tests.support.ahead import concurrently
from tests.support.awkward import METERED_SENSORS
from tests.support.compare import assert_rows_equal, counts, collect_rows, timeline
from tests.support.faults import stop_before_commit
from tests.support.landing import (
    at,
    local,
    message,
    add_sequence_numbers,
    offset,
    make_reading,
    create_readings_df,
    received,
    sample,
    make_series,
)

EXAMPLES = sorted((Path(__file__).parent.parent / "examples").glob("*.json"))


def make_flow_config(*steps, **settings):
    return {
        "steps": [{"name": name, "config": config} for name, config in steps],
        **settings,
    }


def machine_messages():
    """Return one minute of messages from a single machine, in timestamp order."""
    payloads = (
        {
            "data": {
                sensor: [sample(second, second % 7)]
                for sensor in (*METERED_SENSORS, "a.b")
            }
        }
        for second in range(60)
    )
    return add_sequence_numbers(map(message, payloads), "msg_id")


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ({}, "missing 'steps'"),
        (
            make_flow_config(("store", {"table": "a"}), ("smoother", {})),
            "step 2: unknown step 'smoother'",
        ),
        (
            make_flow_config(("agg", {"default": ["average", 5]})),
            "step 1: sensor 'default': unknown method",
        ),
        (
            make_flow_config(("billing", {"window_size": 5})),
            "step 1: missing 'node_sets'",
        ),
        (
            make_flow_config(
                (
                    "anonymizer",
                    {
                        "default": {
                            "name": "randomizer",
                            "window": 1,
                            "distribution": {"name": "win_dist"},
                        }
                    },
                )
            ),
            "seed",
        ),
        (
            make_flow_config(("store", {"table": "../elsewhere"})),
            "table must consist of",
        ),
        (
            make_flow_config(
                ("agg", {"sensor_config": {"default": ["max", 1]}, "fill": True})
            ),
            "unknown option 'fill'",
        ),
        (
            make_flow_config(("webhook", {"url": "file:///etc/hosts"})),
            "url must start with",
        ),
        (
            make_flow_config(("point_store", {"measurement": "m", "mapper": "other"})),
            "unknown kind of tags",
        ),
        (
            make_flow_config(
                (
                    "time_aggregator",
                    {"sensor_config": {"default": ["max", 1]}, "origin": "noon"},
                )
            ),
            "origin",
        ),
        (make_flow_config(("store", {"table": "a"}), input="facts"), "unknown input"),
        (
            make_flow_config(("store", {"table": "a"}), input="foreign_messages"),
            "missing 'mapping'",
        ),
        (
            make_flow_config(("store", {"table": "a"}), ("buffer", {})),
            "step 2: buffer must be the first step",
        ),
    ],
)
def test_invalid_flow_raises_config_error(settings, complaint):
    with pytest.raises(ConfigError, match=complaint):
        Flow.from_config(settings)


@concurrently
def test_failing_step_aborts_flow_and_is_named_in_error(spark, workspace):
    def make_failing_step(_):
        return lambda readings_df, _: readings_df.withColumn(
            "value", F.raise_error("no luck").cast("double")
        )

    flow = Flow.from_config(
        make_flow_config(
            ("store", {"table": "a"}), ("broken", {}), ("store", {"table": "b"})
        ),
        {"broken": make_failing_step},
    )
    with pytest.raises(StepFailed, match=r"step 2 \(broken\)"):
        flow.run(
            create_readings_df(spark, make_series([1])), workspace.output("flow", [])
        )
    assert workspace.table("a").loads() and not workspace.table("b").loads()


@concurrently
def test_rerun_after_crash_between_writes_completes_both(spark, landing, workspace):
    landing.deliver("envelopes", machine_messages())
    with stop_before_commit(workspace, "points", after=1), pytest.raises(
        StepFailed, match="step 3"
    ):
        flows.flow_raw_and_downsampled(spark, landing.path, workspace.root)
    result_df = flows.flow_raw_and_downsampled(spark, landing.path, workspace.root)
    assert_rows_equal(result_df, brute_force.flow_raw_and_downsampled(landing))
    assert len(points.point_store(workspace).loads()) == 2


@concurrently
def test_flows_can_be_chained_through_topic(landing, workspace):
    producer_config = make_flow_config(
        ("anonymizer", {"default": {"name": "skip_n", "N": 10}}),
        ("publish", {"topic": "thinned"}),
        name="a",
    )
    consumer_config = make_flow_config(
        ("aggregator", {"default": ["sum", 3]}),
        ("store", {"table": "sums"}),
        source_topic="thinned",
    )
    landing.deliver("envelopes", machine_messages())
    for config in (producer_config, consumer_config):
        run_available_now(
            workspace, Flow.from_config(config).component(workspace, landing.path)
        )
    assert timeline(workspace.table("sums").read())["a.b"] == [
        (29, 2 + 5 + 1),
        (59, 4 + 0 + 3),
    ]


@concurrently
def test_stores_forward_points_and_documents(spark, workspace):
    forward_config = {"forward": {"folder": "webhook"}}
    flow_config = make_flow_config(
        ("point_store", {"measurement": "a b=c", "tags": "metadata", **forward_config}),
        ("document_store", {"collection": "documents", **forward_config}),
    )
    rows = [
        make_reading(0, value, "a.b", metadata='{"site": "x,y", "note": ""}')
        for value in (1, 2.5)
    ]
    Flow.from_config(flow_config).run(
        create_readings_df(spark, rows), workspace.output("flow", [])
    )
    (document,) = collect_rows(workspace.table("documents").read())
    expected_line = (
        rf"a\ b=c,device_id=d,site=x\,y a.b=2.5 {at(0).timestamp():.0f}000000000"
    )
    assert sorted(delivery["body"] for delivery in received(workspace)) == [
        expected_line,
        document["document"],
    ]


def test_cli_rejects_invalid_flow_before_writing(landing, tmp_path, capsys):
    (tmp_path / "flow.json").write_text(
        json.dumps(make_flow_config(("store", {"table": "a"}), ("smoother", {})))
    )
    assert (
        cli.main(
            ["flow", str(tmp_path / "flow.json"), landing.path, str(tmp_path / "out")]
        )
        == 1
    )
    assert "smoother" in capsys.readouterr().err and not (tmp_path / "out").exists()


def test_cli_lists_and_runs_jobs(landing, workspace, tmp_path, capsys):
    assert cli.main(["jobs"]) == 0
    assert "count_window" in capsys.readouterr().out
    landing.deliver("readings", add_sequence_numbers(make_series(range(10))))
    config_path = tmp_path / "options.json"
    config_path.write_text(json.dumps({"policy": {"default": ["sum", 4]}}))
    assert (
        cli.main(
            [
                "job",
                "count_window",
                landing.path,
                workspace.root,
                "--config",
                str(config_path),
            ]
        )
        == 0
    )
    assert counts(workspace.table("count_window_result").read(), "value") == {
        6: 1,
        22: 1,
    }


@pytest.mark.parametrize("path", EXAMPLES, ids=lambda path: path.stem)
def test_example_flows_are_valid(path):
    Flow.from_config(json.loads(path.read_text()))


@pytest.mark.parametrize("n_samples", [100, 950])
def test_pack_by_period_produces_consecutive_parts(spark_as_if_huge, n_samples):
    packed_df = envelopes.pack_by_period(
        create_readings_df(spark_as_if_huge, make_series(range(n_samples))), 10**12, 100
    )
    spans = sorted(
        (row["part"], offset(row["first_ts"]), row["n_samples"])
        for row in collect_rows(packed_df)
    )
    assert spans == [
        (start // 100, start, min(100, n_samples - start))
        for start in range(0, n_samples, 100)
    ]


def test_unsupported_step_config_is_rejected_before_writing(landing, workspace):
    store_step = ("store", {"table": "a"})
    rules = flows.ALARMS_FLOW["steps"][0]["config"]
    open_window_config = {
        "sensor_config": {"default": ["max", 1]},
        "include_open": True,
    }
    open_window_flow = Flow.from_config(
        make_flow_config(store_step, ("agg", open_window_config))
    )
    with pytest.raises(ConfigError, match="step 2: include_open"):
        open_window_flow.component(workspace, landing.path)
    unknown_sensor_flow = Flow.from_config(
        make_flow_config(store_step, ("rules", rules | {"sensors": ["pressure"]}))
    )
    with pytest.raises(ConfigError, match="step 2: rule 'vibration'"):
        unknown_sensor_flow.run_stored(workspace, landing.path)
    assert not local(workspace.root).exists()


@concurrently
def test_streaming_vendor_json_matches_batch_with_windowed_anonymization_and_gap_filling(
    spark, landing, workspace
):
    schema = [KEYED_TORQUE_MAPPING, KEYED_TORQUE_MAPPING | {"field_name": "thinned"}]
    masking_rules = {
        "default": THRESHOLD_RULE | {"substitution": ["delete", "mean"]},
        "thinned": {"name": "skip_n", "N": 3},
    }
    flow = Flow.from_config(
        make_flow_config(
            ("anonymizer", {"sensor_config": masking_rules, "window_size": 4}),
            (
                "agg",
                {
                    "sensor_config": {"default": ["sum", 3]},
                    "fill_empty": True,
                    "origin": "epoch",
                },
            ),
            ("store", {"table": "result"}),
            input="foreign_messages",
            mapping={"schema": schema},
        )
    )
    seconds = [*range(0, 14, 2), *range(40, 60, 2)]
    payloads = (
        {"data": {"torque": [sample(second, second % 11), sample(second + 1, 5)]}}
        for second in seconds
    )
    rows = add_sequence_numbers(map(message, payloads), "msg_id")
    for delivery in (rows[:7], rows[7:]):
        landing.deliver("foreign_messages", delivery)
        run_available_now(workspace, flow.component(workspace, landing.path))
    single_pass_df = flow.run_stored(Workspace(spark), landing.path)
    assert counts(single_pass_df, "n")[0] > 10
    assert_rows_equal(
        workspace.table("result").read().drop("seq"), single_pass_df.drop("seq")
    )
