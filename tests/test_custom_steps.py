"""Tests that user-defined steps over sliced series match a single sequential run."""

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext

from millrace.jobs import deadband
from millrace.jobs.deadband import custom_step_deadband
from millrace.operators.custom import apply_per_series
from millrace.operators.ordering import LONG_SERIES_SETTING
from tests.brute_force import readings as brute_force
from tests.support.compare import assert_rows_equal
from tests.support.landing import add_sequence_numbers, create_readings_df, make_series


def test_step_with_cumulative_state_matches_sequential_run(spark_as_if_huge):
    def compute_running_sum(batch, state):
        sums = (state or 0) + np.cumsum(batch["value"].to_numpy())
        return pa.record_batch({"seq": batch["seq"], "sum": sums}), float(sums[-1])

    values = [0, 0, 0, 0, 0, 0, 1, -1, 0, 2] * 40
    result_df = apply_per_series(
        create_readings_df(spark_as_if_huge, make_series(values)),
        compute_running_sum,
        "seq bigint, sum double",
    )
    assert_rows_equal(
        result_df,
        add_sequence_numbers({"sum": float(total)} for total in accumulate(values)),
    )


def test_step_with_bounded_lookback_runs_speculatively_without_state_shortcut(
    spark_as_if_huge,
):
    def compute_deltas(batch, state):
        values = batch["value"].to_numpy()
        return pa.record_batch(
            {"seq": batch["seq"], "change": np.diff(values, prepend=state or 0)}
        ), float(values[-1])

    readings_df = create_readings_df(spark_as_if_huge, make_series(range(1, 400)))
    assert_rows_equal(
        apply_per_series(readings_df, compute_deltas, "seq bigint, change double"),
        add_sequence_numbers([{"change": 1.0}] * 399),
    )


@given(
    st.lists(
        st.sampled_from([0, 0.1, -0.1, 0.3, 0.5, -0.5, 1, -1, 3]),
        min_size=1,
        max_size=80,
    ),
    st.sampled_from([0, 0.3, 1, 4]),
)
def test_state_shortcut_matches_full_step_for_any_initial_state(deltas, band):
    values = np.cumsum(deltas, dtype=float)
    summary = deadband.survey_slice(values, band)
    batch = pa.record_batch({"value": values})
    for state in (
        None,
        *([tenths / 10, 2] for tenths in range(-55, 55, 5)),
        [0.3, 0],
        [-0.1, 9],
    ):
        assert (
            deadband.cross_slice(state, summary, band)
            == deadband.keep_notable_changes(batch, state, band)[1]
        )


def test_deadband_handles_low_and_high_variance_segments(spark_as_if_huge, landing):
    rng = random.Random(0)
    values = [
        rng.uniform(0, amplitude)
        for amplitude in (0.5, 9, 1.2, 0.5, 9)
        for _ in range(400)
    ]
    landing.deliver(
        "readings",
        add_sequence_numbers(make_series(values) + make_series([5], "other")),
    )
    assert_rows_equal(
        custom_step_deadband(spark_as_if_huge, landing.path),
        brute_force.custom_step_deadband(landing),
    )


SIGNAL_PATTERNS = {
    "constant": [5] * 20_000,
    "on and off": random.Random(0).choices([0, 1], k=20_000),
    "lively": random.Random(0).choices(range(50), k=20_000),
    "counter": range(20_000),
    "slow ramp": [0.07 * i for i in range(20_000)],
}


@pytest.mark.parametrize("shape", SIGNAL_PATTERNS)
def test_deadband_distributes_long_series_across_tasks(
    spark, landing, configure, monkeypatch, tmp_path, shape
):
    def track_task_workload(func_name, get_input_size):
        original_func = getattr(deadband, func_name)

        def wrapper(*args, band):
            task_context = TaskContext.get()
            with (
                tmp_path
                / f"{func_name}-task-{task_context.stageId()}-{task_context.partitionId()}"
            ).open("a") as counter_file:
                counter_file.write("x" * get_input_size(*args))
            return original_func(*args, band)

        monkeypatch.setattr(deadband, func_name, wrapper)

    track_task_workload("keep_notable_changes", lambda batch, _: len(batch))
    track_task_workload("survey_slice", len)
    track_task_workload("cross_slice", lambda _, summary: len(summary) // 3)
    # Disable AQE partition coalescing, which would merge partitions this small.
    configure(
        {
            LONG_SERIES_SETTING: "50",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    landing.deliver(
        "readings", add_sequence_numbers(make_series(SIGNAL_PATTERNS[shape]))
    )

    assert_rows_equal(
        custom_step_deadband(spark, landing.path),
        brute_force.custom_step_deadband(landing),
    )
    assert (
        max(counter_file.stat().st_size for counter_file in tmp_path.glob("*-task-*"))
        < 0.3 * 20_000
    )
    assert (
        sum(counter_file.stat().st_size for counter_file in tmp_path.glob("keep_*"))
        == 20_000
    )
