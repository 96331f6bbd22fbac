"""Downsampling tests with inputs small enough to verify by hand."""

import pandas as pd
import pytest

from millrace.config import ConfigError
from millrace.functions.statistics import AGGREGATION_METHODS
from millrace.functions.times import EPOCH
from millrace.jobs.downsampling import policy_downsample
from millrace.operators.downsample import (
    CountPolicy,
    TimePolicy,
    downsample_by_count,
    downsample_by_time,
)
from tests.support.compare import counts, timeline
from tests.support.landing import make_reading, create_readings_df, make_series

SAMPLES = [(0, 1), (1, 2), (4, 6), (5, 10), (6, 20), (11, 7), (23, 9), (26, 4)]


@pytest.fixture
def readings(spark):
    """Return identical samples for three sensors, each named after its aggregation method."""
    return create_readings_df(
        spark,
        [
            make_reading(*sample, sensor)
            for sensor in ("mean", "median", "last")
            for sample in SAMPLES
        ],
    )


def policy(policy_cls, size):
    return policy_cls.from_config(
        {"default": ["mean", size], "median": ["median", size], "last": ["last", size]}
    )


def test_time_windows_start_at_first_sample_and_exclude_open_window(readings):
    assert timeline(downsample_by_time(readings, policy(TimePolicy, "5s"))) == {
        "mean": [(0, 3), (5, 15), (10, 7), (20, 9)],
        "median": [(0, 2), (5, 15), (10, 7), (20, 9)],
        "last": [(0, 6), (5, 20), (10, 7), (20, 9)],
    }


def test_includes_empty_and_open_windows_when_enabled(readings):
    policy_with_sum = TimePolicy.from_config(
        {"default": ["mean", 5], "last": ["sum", 5]}
    )
    result = timeline(
        downsample_by_time(
            readings, policy_with_sum, include_open=True, fill_empty=True
        )
    )
    assert result["mean"] == [(0, 3), (5, 15), (10, 7), (15, None), (20, 9), (25, 4)]
    assert result["last"] == [(0, 9), (5, 30), (10, 7), (15, 0), (20, 9), (25, 4)]


def test_fixed_origin_shifts_window_boundaries(readings):
    result = timeline(downsample_by_time(readings, policy(TimePolicy, 5), origin=EPOCH))
    assert result["mean"] == [(-2, 1.5), (3, 12), (8, 7)]


def test_sample_on_end_boundary_does_not_close_window(spark):
    assert downsample_by_time(
        create_readings_df(spark, make_series(range(6))), policy(TimePolicy, 5)
    ).isEmpty()


def test_count_windows_use_last_timestamp_and_exclude_partial_window(readings):
    assert timeline(downsample_by_count(readings, policy(CountPolicy, 3))) == {
        "mean": [(4, 3), (11, 37 / 3)],
        "median": [(4, 2), (11, 10)],
        "last": [(4, 6), (11, 7)],
    }


def test_aggregation_methods_match_pandas(spark):
    values = [4.0, None, 1.5, 4.0, -2.0, 9.0, None]
    rows = [
        row
        for method in AGGREGATION_METHODS
        for row in [*make_series(values, method), make_reading(99, 0, method)]
    ]
    time_policy = TimePolicy.from_config(
        {"default": [None, None]}
        | {method: [method, 10] for method in AGGREGATION_METHODS}
    )
    result = timeline(downsample_by_time(create_readings_df(spark, rows), time_policy))
    groups = pd.Series(values).groupby([0] * len(values))
    for method in AGGREGATION_METHODS:
        expected = groups.agg(pd.Series.kurt if method == "kurtosis" else method)[0]
        assert result[method] == [(0, pytest.approx(float(expected)))], method


def test_large_policy_join_matches_small_policy_result(readings):
    entries = {"default": ["mean", 5], "last": ["last", 10]}
    large_policy = TimePolicy.from_config(
        entries | {f"unused {i}": ["max", i] for i in range(1, 100)}
    )
    result = timeline(downsample_by_time(readings, large_policy))
    assert result == timeline(
        downsample_by_time(readings, TimePolicy.from_config(entries))
    )
    assert result["last"] == [(0, 20), (10, 7)]


@pytest.mark.parametrize("name", [None, "", "None"])
def test_sensors_without_method_pass_through(readings, name):
    passthrough_policy = CountPolicy.from_config({"default": {"method": name}})
    assert (
        timeline(downsample_by_count(readings, passthrough_policy))["mean"] == SAMPLES
    )


@pytest.mark.parametrize(
    ("entries", "complaint"),
    [
        ({"a": ["mean", 5]}, "missing 'default'"),
        ({"default": {"method": "mean"}}, "missing 'window_size'"),
        ({"default": ["average", 5]}, "unknown method 'average'"),
        ({"default": ["mean", "5min"]}, "seconds"),
        ({"default": ["mean", 0]}, "seconds"),
        ({"default": ["mean", True]}, "seconds"),
        ({"default": "mean"}, "expected an object"),
    ],
)
def test_invalid_policy_raises_config_error(entries, complaint):
    with pytest.raises(ConfigError, match=complaint):
        TimePolicy.from_config(entries)


def test_invalid_table_entries_are_reported(spark, plant, workspace):
    policy_downsample(spark, plant.path, workspace.root)
    error_counts = counts(workspace.table("configuration_errors").read(), "sensor")
    assert {
        "limits",
        "huge",
        "",
    } <= error_counts.keys() and "default" not in error_counts


def test_large_policy_table_is_not_collected_to_driver(spark):
    policy_df = spark.range(150_000).selectExpr(
        "'count_aggregator' AS component",
        "concat('s', id) AS sensor",
        "CASE id % 3 WHEN 0 THEN 'max' WHEN 1 THEN 'None' ELSE 'blur' END AS method_name",
        "'2' AS window_size",
    )
    policy = CountPolicy.from_table(policy_df)
    assert list(policy.entries) == ["default"] and policy.errors.count() == 50_000
    rows = [
        row
        for sensor in ("s149997", "s149998", "s149999", "unlisted")
        for row in make_series([1, 2], sensor)
    ]
    result_df = downsample_by_count(create_readings_df(spark, rows), policy)
    assert timeline(result_df) == {"s149997": [(1, 2)], "s149998": [(0, 1), (1, 2)]}
