"""Tests for anonymization: hand-checkable cases, noise distributions, and leakage of original values."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from millrace.config import ConfigError
from millrace.jobs import anonymization
from millrace.operators.anonymize import anonymize
from millrace.operators.mask_policy import MaskPolicy
from tests.brute_force import readings as stored
from tests.brute_force.values import group_by_series
from tests.support.compare import assert_rows_equal, counts, collect_rows, timeline
from tests.support.landing import create_readings_df, make_series


def threshold(window, substitution, **options):
    return {
        "name": "thresholder",
        "window": window,
        "threshold": [3, 7],
        "substitution": substitution,
        **options,
    }


def noise(low, high):
    return {
        "name": "randomizer",
        "window": 2,
        "distribution": {"name": "random", "range": [low, high]},
    }


BINS = anonymization.BINNING_RULE
CASES = {
    "remainder withheld": (threshold(5, [3, 7]), [1, 3, 5, 7, 9, 2], [3, 3, 5, 7, 7]),
    "upper substitute stays": (threshold(3, [0, 1]), [1, 2, 9], [1, 0, 1]),
    "nulls count, then go": (threshold(3, [3, 7]), [1, None, 9], [3, 7]),
    "nulls kept": (
        threshold(3, [3, 7], keep_nulls=True),
        [1, "secret", 9],
        [3, None, 7],
    ),
    "delete and mean": (threshold(4, ["delete", "mean"]), [1, 5, None, 30], [5, 12]),
    "every third": ({"name": "skip_n", "N": 3}, [1, 2, 6, 10, 20, 7, 9, 4], [6, 7]),
    "other spelling": ({"name": "skipN", "N": 2}, [1, 2, 3], [2]),
    "noise excludes its upper end": (noise(1, 2), [0.5, 1.5, 2.5], [1.5, 2.5]),
    "clamped bins": (BINS, [-5, 0, 10, 10.5, 50, 51], [1, 1, 1, 2, 5, 5]),
    "blanked bins": (
        BINS | {"out_of_range": "null"},
        [-5, 0, 10, 10.5, 50, 51],
        [None, None, 1, 2, 5, None],
    ),
    "open-ended bins": (
        {"name": "categorizer", "cats": [-math.inf, 0, math.inf], "labels": False},
        [0, 1],
        [0, 1],
    ),
    "even bins": (
        {"name": "categorizer", "cats": {"low": 0, "high": 10, "num": 3}},
        [-1, 0, 5, 7, 10, 11],
        [0, 0, 1, 2, 2, 3],
    ),
    "hidden": ({"name": "hider"}, [1, 2], []),
    "default": ({"name": None}, [1, 2], [1, 2]),
}


@pytest.fixture(scope="module")
def released(spark):
    """Anonymize all cases in a single run, using a separate sensor for each case."""
    rows = [
        row
        for name, (_, values, _) in CASES.items()
        for row in make_series(values, name)
    ]
    policy = MaskPolicy.from_config(
        {name: entry for name, (entry, _, _) in CASES.items()}
    )
    return collect_rows(anonymize(create_readings_df(spark, rows), policy, seed="test"))


@pytest.mark.parametrize("case", CASES)
def test_masking_method_returns_expected_values(released, case):
    assert [value for _, value in timeline(released).get(case, [])] == CASES[case][2]


def test_value_raw_does_not_leak_original_values(released):
    assert all(
        (row["value_raw"] and float(row["value_raw"])) == row["value"]
        for row in released
    )


def test_writes_string_labels_to_value_raw(spark):
    policy = MaskPolicy.from_config(
        {
            "default": {
                "name": "categorizer",
                "cats": [0, 1, 2],
                "labels": ["cool", "hot"],
            }
        }
    )
    result_df = anonymize(create_readings_df(spark, make_series([1, 2])), policy)
    assert timeline(result_df, "value_raw") == {"s": [(0, "cool"), (1, "hot")]}
    assert timeline(result_df) == {"s": [(0, None), (1, None)]}


def full_blocks(plant, block_size):
    for rows in group_by_series(stored.sorted_readings(plant)).values():
        for start in range(0, len(rows) - block_size + 1, block_size):
            yield start // block_size, [
                row
                for row in rows[start : start + block_size]
                if row["value"] is not None
            ]


def test_integer_noise_is_uniform(spark, plant):
    original_values = {
        row["seq"]: row["value"] for _, block in full_blocks(plant, 5) for row in block
    }
    noisy_values = {
        row["seq"]: row["value"]
        for row in collect_rows(anonymization.add_noise(spark, plant.path, seed="test"))
    }
    assert noisy_values.keys() == original_values.keys()
    noise_samples = [
        noisy_values[seq] - value
        for seq, value in original_values.items()
        if abs(value) < 1e9
    ]
    assert all(abs(sample - round(sample)) < 1e-6 for sample in noise_samples)
    assert {round(sample) for sample in noise_samples} <= set(range(1, 100))
    assert abs(statistics.mean(noise_samples) - 50) < 150 / math.sqrt(
        len(noise_samples)
    )
    assert abs(
        statistics.correlation(noise_samples[1:], noise_samples[:-1])
    ) < 5 / math.sqrt(len(noise_samples))


def test_block_noise_divided_by_block_stddev_is_standard_normal(spark, plant):
    noisy_rows = {
        row["seq"]: row
        for row in collect_rows(
            anonymization.noise_window_dist(spark, plant.path, seed="test")
        )
    }
    z_scores = []
    for block_no, block in full_blocks(plant, 10):
        stddev = (
            statistics.stdev(row["value"] for row in block) if len(block) > 1 else 0
        )
        for row in block:
            noisy_row = noisy_rows.pop(row["seq"])
            assert noisy_row["block_no"] == block_no
            if stddev:
                z_scores.append((noisy_row["value"] - row["value"]) / stddev)
            else:
                assert noisy_row["value"] == row["value"]
    assert not noisy_rows
    tolerance = 5 / math.sqrt(len(z_scores))
    assert (
        abs(statistics.mean(z_scores)) < tolerance
        and abs(statistics.stdev(z_scores) - 1) < tolerance
    )


def test_noise_depends_on_seed_but_not_on_row_order_or_partitioning(spark):
    readings_df = create_readings_df(spark, make_series(range(200)))
    policy = MaskPolicy.from_config({"default": noise(0, 1000)})
    baseline_df = anonymize(readings_df, policy, "one")
    assert_rows_equal(
        baseline_df,
        anonymize(readings_df.orderBy(F.desc("seq")).repartition(3), policy, "one"),
    )
    assert baseline_df.intersect(anonymize(readings_df, policy, "two")).count() < 5


def test_anonymized_output_follows_policy_table(spark, plant, workspace):
    anonymized_rows = collect_rows(
        anonymization.policy_anonymize(spark, plant.path, workspace.root, seed="test")
    )
    original_rows = {row["seq"]: row for row in stored.sorted_readings(plant)}
    values_by_sensor = {
        sensor: [value for _, value in pairs]
        for sensor, pairs in timeline(anonymized_rows, "value_raw").items()
    }
    with pytest.raises(ConfigError, match="another seed"):
        anonymization.policy_anonymize(
            spark, plant.path, workspace.root, seed="changed"
        )

    assert counts(workspace.table("configuration_errors").read(), "sensor").keys() == {
        "humidity",
        "limits",
    }
    assert not {"operator_badge", "humidity", "limits"} & values_by_sensor.keys()
    assert set(values_by_sensor["spindle.temp"]) <= {"cool", "warm", "hot"}
    assert all(
        float(text) in (0, 10) or 2 <= float(text) <= 9
        for text in values_by_sensor["pressure"]
    )
    assert len(values_by_sensor["door"]) == sum(
        row["sensor"] == "door" for row in original_rows.values()
    )
    downsampled_counts = [
        len(rows) // 4
        for (_, sensor), rows in group_by_series(original_rows.values()).items()
        if sensor == "voltage_1"
    ]
    assert len(values_by_sensor["voltage_1"]) == sum(downsampled_counts)
    added_noise = {
        round(row["value"] - original_rows[row["seq"]]["value"])
        for row in anonymized_rows
        if row["sensor"] == "current_1"
    }
    assert added_noise == set(range(-3, 4))


@pytest.mark.parametrize(
    ("entry", "complaint"),
    [
        ({}, "missing 'name'"),
        ({"name": "blur"}, "unknown method"),
        ({"name": "skip_n", "N": 0}, "positive"),
        ({"name": "thresholder", "window": 5}, "missing 'threshold', 'substitution'"),
        (threshold(5, [3, "median"]), "unknown substitute"),
        (noise(2, 1), "lower end first"),
        (noise(0.5, 2), "whole numbers"),
        (BINS | {"labels": [1]}, "list of 5"),
        (BINS | {"cats": [2, 1]}, "rising"),
    ],
)
def test_rejects_invalid_policy_entries(entry, complaint):
    with pytest.raises(ConfigError, match=complaint):
        MaskPolicy.from_config({"default": entry})


def test_noise_requires_seed(spark):
    with pytest.raises(ConfigError, match="seed"):
        anonymize(
            create_readings_df(spark, []),
            MaskPolicy.from_config({"default": noise(1, 9)}),
        )


def test_noise_job_fails_without_configured_seed(spark, plant, monkeypatch):
    monkeypatch.delenv(anonymization.SEED_ENV_VAR, raising=False)
    with pytest.raises(ConfigError, match="seed"):
        anonymization.add_noise(spark, plant.path)
