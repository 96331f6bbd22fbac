"""Incremental flows match a full recompute after every load, read only affected data, and recover from crashes."""

import random

import pytest

from millrace.config import ConfigError
from millrace.jobs import flows, flows_sql
from millrace.jobs.anonymization import EVERY_FIFTH_RULE, BINNING_RULE, THRESHOLD_RULE
from millrace.plans.flow import Flow, StepFailed
from millrace.plans.revisions import Journal
from millrace.sinks.workspace import Workspace
from tests.support.ahead import concurrently
from tests.support.compare import assert_rows_equal, counts, collect_rows
from tests.support.faults import find_unneeded_files, stop_before_commit, unreadable
from tests.support.landing import at, local, add_sequence_numbers, make_reading

DAY, HOUR = 86_400, 3600
MASKS = {
    "default": BINNING_RULE,
    "pressure": THRESHOLD_RULE | {"substitution": ["delete", "mean"]},
    "vibration": EVERY_FIFTH_RULE,
}
WIDTHS = {
    "default": ["mean", 7 * HOUR],
    "vibration": ["median", 30 * HOUR],
    "door": {"method": None},
}
EPOCH_ALIGNED_CONFIG = {"sensor_config": WIDTHS, "origin": "epoch"}
# The last digit of a mean of means depends on summation order, so compare `value_raw` numerically.
NORMALIZERS = {"release by time": {"value_raw": lambda text: text and float(text)}}


def make_flow(steps, **settings):
    step_configs = [{"name": name, "config": config} for name, config in steps]
    return Flow.from_config({"input": "readings", "steps": step_configs, **settings})


def generate_out_of_order_loads(seed, n_loads):
    """Generate five days of sparse series that arrive out of order, shifting count and time window boundaries."""
    rng = random.Random(seed)
    sensors = ["pressure", "pressure", "vibration", "vibration", "speed", "door"]

    def make_random_reading(device):
        second = rng.randrange(5 * 24) * HOUR + rng.choice([0, 0, 1, 7])
        value = rng.choice([1, 4, 5.5, 9, None])
        return make_reading(
            second,
            value,
            rng.choice(sensors),
            device,
            landed_at=at(rng.randrange(n_loads) * DAY),
        )

    return add_sequence_numbers(
        make_random_reading(f"machine {i}") for i in range(40) for _ in range(3 * i + 1)
    )


@concurrently
def test_change_log_is_exactly_once_across_crashes(spark, landing, workspace):
    landing.deliver("readings", generate_out_of_order_loads(1, n_loads=2))
    for table in ("windows", "window_changes"):
        with stop_before_commit(
            workspace, table, after=table == "windows"
        ), pytest.raises(StepFailed, match="purpose"):
            flows.incremental_flow(spark, landing.path, workspace.root)
    expected = landing.sql(flows_sql.WINDOW_CHANGES)
    assert counts(expected, "action").keys() == {"inserted", "restated", "deleted"}
    for _ in range(2):
        assert_rows_equal(
            flows.incremental_flow(spark, landing.path, workspace.root), expected
        )
    action_counts = counts(expected, "action")
    assert (
        Journal(workspace, "windows").read().count()
        == action_counts["inserted"] - action_counts["deleted"]
    )


@concurrently
def test_incremental_load_reads_only_affected_devices_and_dates(
    spark, landing, workspace
):
    def make_daily_readings(day, landing_day):
        samples = (
            (second, sensor, device)
            for second in range(12)
            for sensor in ("pressure", "s")
            for device in "ab"
        )
        return [
            make_reading(
                day * DAY + second, 5, *series, landed_at=at(landing_day * DAY)
            )
            for second, *series in samples
        ]

    def is_affected(row):
        day = (row["ts"] - at(0)).days
        return day == 4 or (row["device_id"], day) == ("a", 1)

    landing.deliver(
        "readings",
        add_sequence_numbers(
            row for day in range(5) for row in make_daily_readings(day, landing_day=4)
        ),
    )
    flows.incremental_flow(spark, landing.path, workspace.root)
    late_and_new_samples = [
        (DAY + 1, 9, "s", "a"),
        (5 * DAY, 1, "new sensor", "b"),
        (5 * DAY + 9, 1, "new sensor", "b"),
    ]
    extra_readings = (
        make_reading(*sample, landed_at=at(5 * DAY)) for sample in late_and_new_samples
    )
    landing.deliver(
        "readings",
        add_sequence_numbers(
            [*make_daily_readings(5, landing_day=5), *extra_readings], first=1000
        ),
    )
    partition_dirs = (local(workspace.root) / "tables").glob("*/load=*/ts_date=*")
    with unreadable(
        file
        for folder in partition_dirs
        for file in find_unneeded_files(folder, is_affected)
    ):
        change_log = collect_rows(
            flows.incremental_flow(spark, landing.path, workspace.root)
        )
    assert_rows_equal(change_log, landing.sql(flows_sql.WINDOW_CHANGES))
    assert counts(change_log, "action")["restated"] == 1


@concurrently
def test_windowed_anonymization_and_gap_filling_read_only_affected_dates(
    spark, landing, workspace
):
    def make_daily_readings(*days):
        seconds = (
            day * DAY + minute * 60 for day in days for minute in range(0, 150, 10)
        )
        return [
            make_reading(second, 5, sensor, device)
            for second in seconds
            for sensor in MASKS
            for device in "ab"
        ]

    def is_affected(row):
        day = (row["ts"].date() - at(0).date()).days
        return day >= 3 or (row["device_id"], day) == ("a", 1)

    steps = [
        ("anonymizer", {"sensor_config": MASKS, "window_size": HOUR}),
        (
            "time_aggregator",
            {"sensor_config": {"default": ["sum", HOUR]}, "fill_empty": True},
        ),
    ]
    landing.deliver("readings", add_sequence_numbers(make_daily_readings(0, 1, 2, 3)))
    make_flow(steps, incremental=True).run_stored(workspace, landing.path)
    landing.deliver(
        "readings",
        add_sequence_numbers(
            [*make_daily_readings(6), make_reading(DAY + 5 * HOUR, 6, "pressure", "a")],
            first=1000,
        ),
    )
    partition_dirs = (local(workspace.root) / "tables").glob("*/load=*/ts_date=*")
    with unreadable(
        file
        for folder in partition_dirs
        for file in find_unneeded_files(folder, is_affected)
    ):
        incremental_df = make_flow(steps, incremental=True).run_stored(
            workspace, landing.path
        )
    assert_rows_equal(
        incremental_df, make_flow(steps).run_stored(Workspace(spark), landing.path)
    )
