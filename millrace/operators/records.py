"""Rule-based classification of aligned sensor records, and grouping of consecutive records into episodes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import config
from millrace.config import ConfigError, Settings
from millrace.operators.alignment import align_sensors
from millrace.operators.ordering import Ordering, lead_scan, previous, total
from millrace.operators.rules import Rule, apply_rules, validate_rules


@dataclass(frozen=True)
class RecordRules:
    """Rules over records that have one field per sensor, plus extra `fields` initialized from SQL expressions."""

    sensors: Mapping[str, str]
    fields: Mapping[str, str]
    rules: Sequence[Rule]

    @classmethod
    def from_config(cls, settings: Settings) -> Self:
        """Parse the config. `sensors` is a list, or `{field: sensor}` if sensor names are unsuitable as field names."""
        sensors, fields, rules = config.require_keys(
            settings, "sensors", "fields", "rules"
        )
        config.require_keys(fields)
        if not isinstance(sensors, Mapping):
            sensors = {name: name for name in config.names(sensors, "sensors")}
        config.names(config.items(list(sensors.values()), "sensors"), "sensors")
        column_names = [
            name.lower() for name in ("device_id", "ts", "fired", *sensors, *fields)
        ]
        if len(set(column_names)) < len(column_names):
            raise ConfigError(
                "fields need different names, other than device_id, ts and fired"
            )
        initial_exprs = {
            name: config.text(expr, f"the start value of {name}")
            for name, expr in fields.items()
        }
        return cls(
            sensors,
            initial_exprs,
            [Rule.from_config(rule) for rule in config.items(rules, "rules")],
        )

    def check(self, spark: SparkSession) -> None:
        """Validate that rules and initial values are valid SQL over the record's fields, without reading data."""
        placeholder_cols = (
            F.lit(0.0).alias(f"value_{i}") for i in range(len(self.sensors))
        )
        try:
            validate_rules(
                spark.range(0).select(*placeholder_cols).select(self._fact()),
                self.rules,
            )
        except AnalysisException as error:
            raise ConfigError(
                f"a start value is invalid: {error.getMessage()}"
            ) from error

    def classify(self, readings: DataFrame) -> DataFrame:
        """Return one record per device and timestamp, with the matching rules in `fired`.

        A sensor's field is null until its first reading.
        """
        facts = align_sensors(readings, list(self.sensors.values())).select(
            "device_id", "ts", self._fact()
        )
        return apply_rules(facts, self.rules).select(
            "device_id", "ts", "fact.*", "fired"
        )

    def _fact(self) -> Column:
        sensor_cols = (
            F.col(f"value_{i}").alias(name) for i, name in enumerate(self.sensors)
        )
        return F.struct(
            *sensor_cols,
            *(F.expr(expr).alias(name) for name, expr in self.fields.items()),
        ).alias("fact")


def episodes(
    records: DataFrame,
    field: str,
    peak_fields: Sequence[str],
    weight: Column | None = None,
) -> DataFrame:
    """Return one row per run of a device's consecutive records with the same `field`, regardless of time gaps.

    `end_ts` is the timestamp of the next record, if any. The maximum of each of `peak_fields` is returned as
    `peak_<name>`. If `weight` is given, each input row counts as that many records.
    """
    ordering = Ordering(records, ["device_id"], ["ts"])
    current_value = F.struct(field)
    df = ordering.scan(
        records, _before=previous(current_value), _next=lead_scan(F.col("ts"))
    )
    df = ordering.scan_derived(
        df, _run=total((~current_value.eqNullSafe(F.col("_before"))).cast("int"))
    )
    runs = df.groupBy("device_id", "_run", field).agg(
        F.min("ts").alias("start_ts"),
        F.max_by("_next", "ts").alias("end_ts"),
        (F.count("*") if weight is None else F.sum(weight)).alias("n_records"),
        *(F.max(name).alias(f"peak_{name}") for name in peak_fields),
    )
    return runs.drop("_run")
