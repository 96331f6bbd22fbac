"""Tests for job side outputs: published messages, exports, quarantined records and metrics."""

import json

import pytest
from pyspark.sql import functions as F

from millrace import rejects
from millrace.jobs import flows, history, messages
from millrace.plans import unify
from millrace.plans.flow import Flow
from millrace.sources import envelopes
from tests.brute_force import readings
from tests.brute_force.values import pick
from tests.support import awkward
from tests.support.compare import assert_rows_equal, counts, collect_rows
from tests.support.landing import (
    local,
    add_sequence_numbers,
    received,
    sample,
    format_timestamp,
)


def read_decoded(workspace, topic):
    decoded_df = envelopes.decode(workspace.topic(topic).read())
    return rejects.accepted(decoded_df)


def reports(workspace):
    return {
        row["writer"]: {name: int(n) for name, n in row["figures"]}
        for row in collect_rows(workspace.reports())
    }


def test_pipeline_stages_report_metrics_and_can_be_rerun(spark, plant, workspace):
    stored_rows = collect_rows(
        flows.mqtt_to_downsampled_store(spark, plant.path, workspace.root)
    )
    Flow.from_config(flows.DOWNSAMPLE_MQTT_FLOW).run_stored(workspace, plant.path)
    metrics = reports(workspace)
    assert metrics["mqtt"]["accepted"] == metrics["downsample"]["received"]
    assert metrics["downsample.3-report"]["out"] == metrics["load-points"]["received"]
    assert (
        metrics["downsample.3-report"]["out"]
        == read_decoded(workspace, "downsampled").count()
    )
    assert metrics["load-points.2-report"]["out_with_number"] == len(stored_rows)


def test_replayed_history_round_trips_losslessly(spark, plant, workspace):
    messages.envelope_encode(spark, plant.path, workspace.root)
    columns = ("device_id", "sensor", "ts", "value")
    numeric_df = read_decoded(workspace, "replay").filter(
        F.col("value").isNotNull() & envelopes.sample_string_value().isNull()
    )
    normalizers = {"value": lambda value: (value + 0.0).hex()}
    assert_rows_equal(
        numeric_df.select(*columns),
        (pick(row, *columns) for row in readings.numeric_readings(plant)),
        **normalizers
    )


def test_rejected_messages_keep_original_payload(spark, plant, workspace):
    messages.envelope_quarantine(spark, plant.path, workspace.root)
    payloads = {row["msg_id"]: row["payload"] for row in plant["envelopes"]}
    expected_rows = (
        {"seq": seq, "payload": payloads[seq]}
        for seq in counts(workspace.quarantine().read(), "seq")
    )
    assert_rows_equal(
        workspace.table("rejected_messages").read(), expected_rows, payload=str
    )
    assert (
        workspace.table("samples").read().count()
        == messages.envelope_decode(spark, plant.path).count()
    )


def test_line_protocol_files_are_sorted_by_timestamp(spark, plant, workspace):
    lines_df = history.line_protocol_export(spark, plant.path, workspace.root)
    lines_per_file = [
        file.read_text().split("\n")[:-1]
        for file in local(workspace.root).glob("tables/line_protocol/*/part-*")
    ]
    assert sorted(line for file in lines_per_file for line in file) == sorted(
        row["line"] for row in collect_rows(lines_df)
    )
    for file in lines_per_file:
        timestamps = [int(line.rpartition(" ")[2]) for line in file]
        assert timestamps == sorted(timestamps)


def test_reloading_one_source_leaves_other_sources_unchanged(spark, landing, workspace):
    for table, rows in awkward.TABLES.items():
        landing.deliver(table, rows)
    history.unify_protocols(spark, landing.path, workspace.root)
    table = workspace.table(unify.TABLE)
    loads_before = set(table.loads())
    counts_before = counts(table.read(), "source")
    assert (
        counts(workspace.quarantine().read(), "writer").keys() == counts_before.keys()
    )

    landing.deliver(
        "modbus_polls",
        [awkward.TABLES["modbus_polls"][0] | {"poll_id": 1, "registers": [5]}],
    )
    history.unify_protocols(spark, landing.path, workspace.root)
    assert {load.writer for load in loads_before ^ set(table.loads())} == {"modbus"}
    assert counts(table.read(), "source") - counts_before == {"modbus": 1}
