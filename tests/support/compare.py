"""Helpers for comparing results as multisets of rows, ignoring row order."""

import json
import math
from collections import Counter

from pyspark.sql import DataFrame

from tests.support.landing import offset

# JSON string columns, compared without regard to whitespace or key order.
JSON_COLUMNS = ("payload", "body", "document")


def collect_rows(result):
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def timeline(readings, column="value"):
    """Return each sensor's (seconds since START, value) pairs in time order."""
    points_by_sensor = {}
    for row in sorted(collect_rows(readings), key=lambda row: (row["ts"], row["seq"])):
        points_by_sensor.setdefault(row["sensor"], []).append(
            (offset(row["ts"]), row[column])
        )
    return points_by_sensor


def counts(rows, column):
    return Counter(row[column] for row in collect_rows(rows))


def canonical_json(text):
    return None if text is None else json.dumps(json.loads(text), sort_keys=True)


def assert_rows_equal(actual, expected, **normalizers):
    """Assert that both results have the same rows, ignoring order and floating-point rounding.

    `normalizers` maps column names to functions applied to both sides before comparison.
    """
    normalizers = dict.fromkeys(JSON_COLUMNS, canonical_json) | normalizers
    actual_rows, expected_rows = (
        _sort_rows(collect_rows(result), normalizers) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert list(actual_row) == list(expected_row)
        mismatched_columns = [
            name
            for name in expected_row
            if not _values_equal(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{len(actual_rows)} rows for {len(expected_rows)}\n got      {actual_row}\n expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sort_rows(rows, normalizers):
    rows = [
        {
            name: normalizers[name](value) if name in normalizers else value
            for name, value in row.items()
        }
        for row in rows
    ]

    def sort_key(row):
        non_float_values = [
            str(value) for value in row.values() if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value + 0.0:.6g}" for value in row.values() if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _values_equal(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected and type(actual) is type(expected)
