"""An open window is stored in state as one partial aggregate that yields the same result as its raw samples."""

import random

from millrace.functions.statistics import AGGREGATION_METHODS
from millrace.operators.downsample import TimePolicy, downsample_by_time
from millrace.operators.summaries import SUMMARY_FINALIZERS
from millrace.sinks.tables import Load
from millrace.sinks.workspace import Output
from millrace.streaming import time_windows
from millrace.streaming.state import StateStore
from tests.support.ahead import concurrently
from tests.support.compare import assert_rows_equal, counts, collect_rows, timeline
from tests.support.landing import (
    add_sequence_numbers,
    make_reading,
    create_readings_df,
    make_series,
)


def run_batch(workspace, batch_id, rows, policy_config):
    """Process one micro-batch and return the closed windows and the updated open-window state."""
    state, next_state = (
        StateStore(workspace.spark, f"{workspace.root}/state", batch_id + offset)
        for offset in (0, 1)
    )
    output = Output(workspace, Load("aggregator", str(batch_id)), state)
    closed_df = time_windows.downsample_batch(
        create_readings_df(workspace.spark, rows),
        TimePolicy.from_config(policy_config),
        output,
    )
    return collect_rows(closed_df), next_state.load(time_windows.OPEN_SAMPLES_STATE)


@concurrently
def test_stalled_event_time_keeps_one_summary_row_and_all_methods_stay_exact(
    spark, workspace
):
    rng = random.Random(0)
    policy_config = {"default": ["mean", 5]} | {
        method: [method, 5] for method in AGGREGATION_METHODS
    }
    values_by_device = {
        "lively": [0.5, 2, -1, None],
        "zeros": [0, 0, 3],
        "silent": [None],
        "far from zero": [1e6 + 0.25, 1e6],
    }
    # The first window stays open for three batches: the sample at t=5 opens the second window without closing it.
    seconds_by_batch = [[0, 3, 3, 1], [3] * 30, [2, 5, 3], [4, 6, 17]]
    rows = add_sequence_numbers(
        make_reading(
            second,
            rng.choice(values_by_device[device]),
            method,
            device,
            metadata=f"{batch_id} {second}",
            batch=batch_id,
        )
        for batch_id, seconds in enumerate(seconds_by_batch)
        for second in seconds
        for method in AGGREGATION_METHODS
        for device in values_by_device
    )
    closed_windows = []
    for batch_id in range(len(seconds_by_batch)):
        windows, state_df = run_batch(
            workspace,
            batch_id,
            [row for row in rows if row["batch"] == batch_id],
            policy_config,
        )
        closed_windows += windows
        if batch_id == 1:
            expected = {
                method: len(values_by_device)
                * (1 if method in SUMMARY_FINALIZERS else 34)
                for method in AGGREGATION_METHODS
            }
            assert counts(state_df, "sensor") == expected
    single_pass_df = downsample_by_time(
        create_readings_df(spark, rows), TimePolicy.from_config(policy_config)
    )
    assert_rows_equal(
        closed_windows,
        single_pass_df,
        seq=lambda _: None,
        value_raw=lambda text: text and float(text),
    )


@concurrently
def test_partial_aggregate_is_finalized_with_updated_policy(workspace):
    sensors = ("method", "wider", "median", "passed")
    rows = add_sequence_numbers(
        sorted(
            (row for sensor in sensors for row in make_series(range(12), sensor)),
            key=lambda row: row["ts"],
        )
    )
    run_batch(workspace, 0, rows[:12], {"default": ["sum", 5]})
    updated_config = {
        "default": ["min", 5],
        "wider": ["sum", 8],
        "median": ["median", 5],
        "passed": {"method": None},
    }
    assert timeline(run_batch(workspace, 1, rows[12:], updated_config)[0]) == {
        "method": [(0, 0), (5, 5)],
        "wider": [(0, sum(range(8)))],
        "median": [(0, 3), (5, 7)],
        "passed": [(second, second) for second in range(2, 12)],
    }
