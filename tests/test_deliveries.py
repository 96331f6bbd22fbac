"""A second delivery adds to what the first left, and no way of cutting a backlog changes a result."""

import json
import random

import pytest

from millrace.jobs import flows, history
from millrace.sinks.workspace import Workspace
from tests.support.ahead import concurrently, run_in_background
from tests.support.compare import counts, collect_rows
from tests.support.landing import (
    LandingData,
    at,
    local,
    message,
    add_sequence_numbers,
    make_reading,
    received,
    sample,
)


def list_commit_markers(workspace):
    return set(local(workspace.root).glob("**/_COMMITTED"))


@pytest.fixture(scope="module")
def after_two_deliveries(request, spark, plant, tmp_path_factory):
    """Each job's rows after two overlapping deliveries in separate folders, and what a further run still wrote."""
    folder = tmp_path_factory.mktemp("deliveries")
    first = LandingData(folder / "first")
    second = LandingData(folder / "second")
    for table in ("readings", "envelopes"):
        rows = random.Random(0).sample(plant[table], len(plant[table]))
        first.deliver(table, rows[: len(rows) // 2 + 50])
        second.deliver(table, rows[len(rows) // 2 :])

    def run(job):
        workspace = Workspace(spark, str(folder / job.__name__))
        for landing in (first, second):
            job(spark, landing.path, workspace.root)
        before = list_commit_markers(workspace)
        return (
            collect_rows(job(spark, second.path, workspace.root)),
            list_commit_markers(workspace) - before,
        )

    yield from run_in_background(request, spark, "job", run)


@concurrently
def test_a_file_that_is_replaced_by_a_correction_of_the_same_size_is_applied(
    spark, landing, workspace
):
    for seq, value in ((1, 1), (2, 9)):
        landing.deliver(
            "readings", [make_reading(0, value) | {"seq": seq}], name="today"
        )
        assert counts(
            history.incremental_rollup(spark, landing.path, workspace.root), "v_last"
        ) == {value: 1}


@concurrently
def test_a_buffered_webhook_posts_only_the_minutes_that_a_delivery_touches(
    spark, landing, workspace
):
    envelope = message({"data": {"s": [sample(0, 1)]}})
    rows = add_sequence_numbers(
        (envelope | {"landed_at": at(60 * minute)} for minute in (0, 1, 2, 3, 2)),
        "msg_id",
    )
    for delivery in (rows[:3], rows):
        landing.deliver("envelopes", delivery)
        result = flows.flow_buffered_webhook(spark, landing.path, workspace.root)
    assert counts(result, "n_messages") == {1: 3, 2: 1}
    assert list(counts(received(workspace), "delivery_id").values()) == [1] * 5


@concurrently
def test_a_flow_posts_no_envelope_again_when_its_history_grows(
    spark, landing, workspace
):
    rows = add_sequence_numbers(
        make_reading(60 * minute + second, 1)
        for minute in range(3)
        for second in range(5)
    )
    for delivery in (rows[:10], rows[10:]):
        landing.deliver("readings", delivery)
        flows.flow_from_config(spark, landing.path, workspace.root)
    assert [
        len(json.loads(delivery["body"])["data"]["s"])
        for delivery in received(workspace)
    ] == [1, 1, 1]
