"""Tests for rule evaluation, priority ordering, and validation."""

import json

import pytest
from millrace.config import ConfigError
from millrace.operators.rules import Rule, apply_rules
from tests.support.compare import counts, collect_rows
from tests.support.landing import add_sequence_numbers


@pytest.fixture
def one_fact(spark):
    return spark.sql("SELECT 'kept' AS a, named_struct('a', 1, 'b', 'start') AS fact")


def test_rules_apply_in_descending_priority_without_chaining(one_fact):
    rules = [
        Rule("low", 1, "a = 1", {"b": "'low'"}),
        Rule("high", 9, "a = 1", {"a": "a + 1", "b": "'high'"}),
        Rule("chained", 0, "a = 2", {"b": "'chained'"}),
    ]
    expected = [{"a": "kept", "fact": {"a": 2, "b": "low"}, "fired": ["high", "low"]}]
    assert (
        collect_rows(apply_rules(one_fact, rules))
        == collect_rows(apply_rules(one_fact, rules[::-1]))
        == expected
    )


@pytest.mark.parametrize(
    ("condition", "assignments"),
    [
        ("c = 1", {"b": "'x'"}),
        ("a = 1", {"c": "1"}),
        ("a = 1", {"b": "c"}),
        ("a = = 1 (", {"b": "'x'"}),
        ("a", {"a": "1"}),
    ],
)
def test_invalid_rules_raise_config_error(one_fact, condition, assignments):
    with pytest.raises(ConfigError, match="'faulty'"):
        apply_rules(one_fact, [Rule("faulty", 1, condition, assignments)])
