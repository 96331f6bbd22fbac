"""Sensor policies: one entry per sensor name, and a `default` entry for all other sensors.

A sensor-specific entry fully overrides the default; the two are never merged. A policy is loaded either from a
config, which is embedded in the query plan, or from a table of any size, which is validated and joined on the
executors.
"""

import json
import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import Any, ClassVar, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.config import ConfigError, require_keys
from millrace.functions.json_values import typed_literal
from millrace.operators.relational import (
    prepare_lookup,
    with_columns_evaluated_once,
    latest_per_key,
)
from millrace.session import materialize

log = logging.getLogger(__name__)

DEFAULT = "default"
ENTRY_COLUMN = "_entry"
PASS = "pass"
WITHHOLD = "withhold"
# Method names that pass a sensor through unchanged.
PASS_THROUGH_NAMES = (None, "", "None")

# Spark looks up keys in a map literal by linear search, so larger configs use a hash join instead.
MAX_INLINE_ENTRIES = 32


@dataclass(frozen=True)
class SensorPolicy:
    """Base class for validated per-sensor policies. Subclasses define the entry schema and parsing.

    Sensors without a valid entry are withheld, so a misconfiguration never leaks unprocessed data. `methods` lists
    the methods in use, and `flags` lists the `FLAGS` set by at least one entry. For a policy backed by a `table`,
    `entries` holds only the default, and `errors` has the `sensor` and `error` of each invalid entry.
    """

    entries: Mapping[str, Mapping[str, Any]]
    methods: list[str]
    flags: list[str]
    table: DataFrame | None = None
    errors: DataFrame | None = None

    COMPONENT: ClassVar[str]
    SCHEMA: ClassVar[str]
    OPTIONS: ClassVar[tuple[str, ...]]
    FLAGS: ClassVar[tuple[str, ...]] = ()

    @classmethod
    def parse_entry(cls, settings: Any) -> dict[str, Any]:
        """Validate one config entry and return its `SCHEMA` fields, including `method`."""
        raise NotImplementedError

    @classmethod
    def parse_row(cls) -> Column:
        """Return an expression that validates a policy table row into a struct of `entry` and a nullable `error`."""
        raise NotImplementedError

    @classmethod
    def from_config(cls, config: Mapping[str, Any]) -> Self:
        """Parse `{sensor: entry}`, raising `ConfigError` if any entry is invalid or the default is missing."""
        require_keys(config, DEFAULT)
        entries, errors = {}, []
        for sensor, settings in config.items():
            try:
                entries[sensor] = cls.parse_entry(settings)
            except ConfigError as error:
                errors.append(f"sensor {sensor!r}: {error}")
        if errors:
            raise ConfigError("; ".join(errors))
        flags = [
            flag
            for flag in cls.FLAGS
            if any(fields.get(flag) for fields in entries.values())
        ]
        return cls(
            entries, sorted({fields["method"] for fields in entries.values()}), flags
        )

    @classmethod
    def from_table(cls, policies: DataFrame) -> Self:
        """Load this component's rows from a policy table.

        Only the default entry and a summary (method names, flags and error count) are collected to the driver.
        """
        withhold_entry = {"method": WITHHOLD}
        error = F.col("parsed.error")
        effective_entry = F.when(error.isNull(), F.col("parsed.entry")).otherwise(
            typed_literal(withhold_entry, cls.SCHEMA)
        )
        df = with_columns_evaluated_once(
            policies.filter(F.col("component") == cls.COMPONENT), parsed=cls.parse_row()
        )
        df = materialize(
            df.select("sensor", effective_entry.alias(ENTRY_COLUMN), error)
        )
        default_json, methods, n_errors, *flag_values = df.agg(
            F.max(F.when(F.col("sensor") == DEFAULT, F.to_json(ENTRY_COLUMN))),
            F.collect_set(entry("method")),
            F.count("error"),
            *(F.bool_or(entry(flag)) for flag in cls.FLAGS),
        ).first()
        if n_errors:
            log.error(
                "%d %s entries are invalid, and their sensors are withheld",
                n_errors,
                cls.COMPONENT,
            )
        default = json.loads(default_json) if default_json else withhold_entry
        return cls(
            {DEFAULT: default},
            sorted({*methods, default["method"]}),
            [flag for flag, is_set in zip(cls.FLAGS, flag_values) if is_set],
            prepare_lookup(df).drop("error"),
            df.select("sensor", "error").dropna(),
        )

    def only(self, df: DataFrame, methods: Collection[str]) -> DataFrame:
        """Filter to rows whose sensor uses one of `methods`. Config-based policies allow predicate pushdown."""
        matching_methods = [method for method in self.methods if method in methods]
        if matching_methods in ([], self.methods):
            return df.filter(F.lit(bool(matching_methods)))
        if self.table is not None:
            with_entry_df = df if ENTRY_COLUMN in df.columns else self.attach(df)
            return with_entry_df.filter(entry("method").isin(matching_methods)).select(
                *df.columns
            )
        default_matches = self.entries[DEFAULT]["method"] in methods
        overrides = sorted(
            name
            for name, fields in self.entries.items()
            if (fields["method"] in methods) != default_matches
        )
        return df.filter(
            ~F.col("sensor").isin(overrides)
            if default_matches
            else F.col("sensor").isin(overrides)
        )

    def without(self, df: DataFrame, methods: Collection[str]) -> DataFrame:
        return self.only(
            df, [method for method in self.methods if method not in methods]
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Add each row's policy entry as `ENTRY_COLUMN`. Use `entry` to access its fields."""
        default = typed_literal(self.entries[DEFAULT], self.SCHEMA)
        table = self.table
        if table is None:
            if len(self.entries) == 1:
                return df.withColumn(ENTRY_COLUMN, default)
            entries_by_sensor = typed_literal(
                self.entries, f"map<string, struct<{self.SCHEMA}>>"
            )
            if len(self.entries) <= MAX_INLINE_ENTRIES:
                return df.withColumn(
                    ENTRY_COLUMN,
                    F.coalesce(
                        F.try_element_at(entries_by_sensor, F.col("sensor")), default
                    ),
                )
            single_row_df = df.sparkSession.range(1, numPartitions=1)
            table = prepare_lookup(
                single_row_df.select(
                    F.explode(entries_by_sensor).alias("sensor", ENTRY_COLUMN)
                )
            )
        df = df.drop(ENTRY_COLUMN)
        return df.join(table, "sensor", "left").select(
            *df.columns, F.coalesce(ENTRY_COLUMN, default).alias(ENTRY_COLUMN)
        )


def entry(name: str) -> Column:
    """Return a field of the policy entry column added by `SensorPolicy.attach`."""
    return F.col(ENTRY_COLUMN)[name]


def resolve_entries(series: DataFrame, policies: DataFrame) -> DataFrame:
    """Join each distinct row of `series` to its effective policy table entry per component, without validating it."""
    candidates_df = series.withColumn(
        "_named", F.explode(F.array_distinct(F.array("sensor", F.lit(DEFAULT))))
    )
    matched_df = candidates_df.join(
        prepare_lookup(policies.withColumnRenamed("sensor", "_named")), "_named"
    )
    matched_df = matched_df.withColumn("_own", F.col("_named") != DEFAULT)
    resolved_df = latest_per_key(matched_df, [*series.columns, "component"], ["_own"])
    return resolved_df.withColumn("is_default", ~F.col("_own")).drop("_named", "_own")
