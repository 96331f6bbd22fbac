"""Tests for billing, using cases small enough to verify by hand."""

import pytest

from millrace.config import ConfigError
from millrace.operators.billing import BillingPlan, compute_bills, bills_to_readings
from tests.brute_force import topics
from tests.support.compare import timeline
from tests.support.landing import (
    add_sequence_numbers,
    make_reading,
    create_readings_df,
    sample,
    make_series,
)

SETTINGS = {
    "window_size": 2,
    "node_sets": [["ns=3;i=1.u", "`i`"]],
    "price_per_consumption": 0.5,
    "fix_costs": 0.25,
    "risk_costs": 200,
    "minimum_acceptance": 4,
}
VOLTAGE, CURRENT = SETTINGS["node_sets"][0]


def compute_costs(spark, rows, **overrides):
    return timeline(
        bills_to_readings(
            compute_bills(
                create_readings_df(spark, rows),
                BillingPlan.from_config(SETTINGS | overrides),
            )
        )
    )


def test_computes_all_billing_metrics(spark):
    rows = make_series([100, 200, 300, 100, 200, 300, 100, 200], VOLTAGE) + make_series(
        [36, 36, 36, 18, 18, 18, 9, 9], CURRENT
    )
    expected = {
        "Current Consumption": [0.005, 0.0015, 0.00175],
        "Accumulated Consumption": [0.005, 0.0065, 0.00825],
        "Consumption Price": [0.0025, 0.00325, 0.004125],
        "Fix costs": [0.5, 1, 1.5],
        "Quantity": [0, 1, 2],
        "Risk costs": [200, 150, 100],
        "Total Price": [200.5025, 151.00325, 101.504125],
        "Price/Unit": [200.5025, 151.00325, 50.7520625],
        "Consumption/Quantity": [0.0025, 0.00325, 0.0020625],
        "Fix/Quantity": [0.5, 1, 0.75],
        "Risk/Quantity": [200, 150, 50],
    }
    assert compute_costs(spark, rows) == {
        metric: [
            (window_end, pytest.approx(value))
            for window_end, value in zip((2, 4, 6), values)
        ]
        for metric, values in expected.items()
    }


def test_data_gap_emits_empty_windows_and_is_billed_when_readings_resume(spark):
    rows = [
        make_reading(second, 60, sensor)
        for second in (0, 1, 8, 9)
        for sensor in (VOLTAGE, CURRENT)
    ]
    result = compute_costs(spark, rows)
    assert result["Fix costs"] == [(2, 0.25), (4, 0.25), (6, 0.25), (8, 2)]
    assert result["Current Consumption"] == [(2, 0.001), (4, 0), (6, 0), (8, 0.007)]


def test_quantity_respects_counter_sensor_and_ignore_fall_from_zero(spark):
    rows = make_series([1] * 6, VOLTAGE) + make_series([0, -1, 5, 4, 4, 4], CURRENT)
    assert compute_costs(spark, rows, counter_sensor=CURRENT)["Quantity"] == [
        (2, 1),
        (4, 2),
    ]
    assert compute_costs(
        spark, rows, counter_sensor=CURRENT, ignore_fall_from_zero=True
    )["Quantity"] == [(2, 0), (4, 1)]


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ({"window_size": 5}, "missing 'node_sets'"),
        (SETTINGS | {"node_sets": [["a"]]}, "list of 2"),
        (SETTINGS | {"fix_costs": "0.5"}, "fix_costs must be a number"),
        (SETTINGS | {"minimum_acceptance": 0}, "positive"),
        (SETTINGS | {"counter_sensor": "other"}, "not one of the metered sensors"),
    ],
)
def test_rejects_invalid_billing_plans(settings, complaint):
    with pytest.raises(ConfigError, match=complaint):
        BillingPlan.from_config(settings)
