"""Classification of facts using condition/assignment rules.

Conditions and assignments are Spark SQL expressions over the fact's fields, so an entire rule set compiles to
a single projection, with no shuffle and no calls to an external rule engine.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace import config
from millrace.config import ConfigError


@dataclass(frozen=True)
class Rule:
    name: str
    priority: float
    condition: str
    assignments: Mapping[str, str]

    @classmethod
    def from_config(cls, settings: Mapping[str, Any]) -> Self:
        """Parse a rule like `{"name": ..., "priority": 10, "when": "price > 500", "set": {"status": "'review'"}}`."""
        name, priority, condition, assignments = config.require_keys(
            settings, "name", "priority", "when", "set"
        )
        config.require_keys(assignments)
        return cls(
            config.text(name, "name"),
            config.validate_number(priority, "priority"),
            config.text(condition, "when"),
            {
                field: config.text(value, f"the value of {field}")
                for field, value in assignments.items()
            },
        )


def apply_rules(facts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Update the `fact` struct and add a `fired` column with the names of the matching rules.

    Every rule is evaluated against the input fact, so rules do not chain. Rules fire in descending priority
    order; if several set the same field, the lowest-priority rule is applied last and takes precedence.
    """
    validate_rules(facts, rules)
    sorted_rules = sorted(rules, key=lambda rule: (rule.priority, rule.name))

    def resolve_field(name: str) -> Column:
        value = F.col("_row.fact")[name]
        for rule in reversed(sorted_rules):
            if name in rule.assignments:
                value = F.when(
                    F.expr(rule.condition), F.expr(rule.assignments[name])
                ).otherwise(value)
        return value

    fields = (
        resolve_field(field.name).cast(field.dataType).alias(field.name)
        for field in facts.schema["fact"].dataType
    )
    matches = (
        F.when(F.expr(rule.condition), rule.name) for rule in reversed(sorted_rules)
    )
    return facts.select(F.struct("*").alias("_row"), "fact.*").select(
        *(F.col("_row")[name].alias(name) for name in facts.columns if name != "fact"),
        F.struct(*fields).alias("fact"),
        F.array_compact(F.array(*matches).cast("array<string>")).alias("fired"),
    )


def validate_rules(facts: DataFrame, rules: Sequence[Rule]) -> None:
    """Raise `ConfigError` if a rule is invalid SQL or references a field outside the fact. Does not read data."""
    fields_df = facts.select("fact.*")
    for rule in rules:
        if unknown_fields := sorted(set(rule.assignments) - set(fields_df.columns)):
            raise ConfigError(
                f"rule {rule.name!r} sets unknown fields: {', '.join(unknown_fields)}"
            )
        try:
            fields_df.filter(rule.condition).selectExpr(*rule.assignments.values())
        except AnalysisException as error:
            raise ConfigError(
                f"rule {rule.name!r} is invalid: {error.getMessage()}"
            ) from error


def build_vibration_rules(limits: Mapping[str, Sequence[int]]) -> list[dict[str, Any]]:
    """Build the rule configs that grade workpieces from each machine's three vibration limits.

    Grade A has all levels within their limits, B has one above its limit and C has two. A level exactly at its
    limit counts as neither within nor above, so no rule matches that record.
    """
    rules = []
    for machine, machine_limits in limits.items():
        within_count_sql, above_count_sql = (
            " + ".join(
                f"int(abs(bigint(vibration_level_{level})) {comparison} {limit})"
                for level, limit in enumerate(machine_limits, start=1)
            )
            for comparison in "<>"
        )
        for n_above, grade in enumerate("ABC"):
            n_within = len(machine_limits) - n_above
            rules.append(
                {
                    "name": f"machine {machine}, grade {grade}",
                    "priority": len(rules) + 1,
                    "when": f"machine_id = {machine!r} AND {within_count_sql} = {n_within} AND {above_count_sql} = {n_above}",
                    "set": {"quality_class": repr(grade)},
                }
            )
    return rules
