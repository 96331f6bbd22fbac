"""Points for a time-series store.

A point is keyed by measurement, device, tags, field and timestamp, and the latest arrival overwrites
earlier ones. Tags are (key, value) pairs sorted by key, so that equal sets compare equal.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import json_values as J
from millrace.functions.times import utc_date
from millrace.operators.relational import latest_per_key
from millrace.sinks.tables import KeyedTable, Load
from millrace.sinks.workspace import Workspace
from millrace.sources.envelopes import sample_string_value

_POINT_KEY = ["ts", "device_id", "field", "tags"]
_TAGS_TYPE = "array<struct<key: string, value: string>>"


def no_tags() -> Column:
    return F.array().cast(_TAGS_TYPE)


def build_tags(**values: Column) -> Column:
    """Build a sorted tag array from the keyword arguments, dropping null values."""
    return _drop_null_tags(
        F.array(*(F.struct(F.lit(key), value) for key, value in values.items())).cast(
            _TAGS_TYPE
        )
    )


@dataclass(frozen=True)
class TagExtractor:
    """Extracts tags from metadata: `read` parses it (needed once per message) and `pick` selects a sample's tags."""

    read: Callable[[], Column]
    pick: Callable[[Column], Column] = lambda tags: tags

    def __call__(self) -> Column:
        return self.pick(self.read())


def _parse_string_tags() -> Column:
    string_values = F.transform_values(
        J.as_object(F.try_parse_json("metadata")), lambda _, value: J.as_string(value)
    )
    return _drop_null_tags(F.map_entries(string_values))


def _parse_providers() -> Column:
    # Unlike a variant, a map from `from_json` preserves the original key order.
    providers_json = F.when(
        F.col("metadata").contains("dataStreams"), F.col("metadata")
    )

    def parse_provider(provider: Column) -> Column:
        location = J.as_string(J.get_field(provider["value"], "location"))
        name = F.when(
            J.get_field(provider["value"], "untitled").isNull(), provider["key"]
        )
        sensors = J.object_keys(J.get_field(provider["value"], "dataStreams"))
        return F.struct(
            sensors.alias("sensors"),
            build_tags(location=location, provider=name).alias("tags"),
        )

    return F.transform(
        F.map_entries(F.from_json(providers_json, "map<string, variant>")),
        parse_provider,
    )


def _first_provider_tags(providers: Column) -> Column:
    matching_providers = F.filter(
        providers,
        lambda provider: F.array_contains(provider["sensors"], F.col("sensor")),
    )
    return F.coalesce(F.get(matching_providers, 0)["tags"], no_tags())


# `metadata` extracts every top-level string field of the metadata. `provider` extracts the `location` and name of
# the first provider whose `dataStreams` contain the sensor.
TAG_EXTRACTORS = {
    "none": TagExtractor(no_tags),
    "metadata": TagExtractor(_parse_string_tags),
    "provider": TagExtractor(_parse_providers, _first_provider_tags),
}


def get_tag(key: str) -> Column:
    """Return the value of a point's tag `key`, or null if it is missing."""
    return F.try_element_at(F.map_from_entries("tags"), F.lit(key))


def to_points(readings: DataFrame, measurement: str, tags: Column) -> DataFrame:
    """Convert each reading to a point with the sensor as its field. `value_text` holds values sent as strings."""
    has_sent_json = "sent_json" in readings.columns
    return readings.select(
        F.lit(measurement).alias("measurement"),
        "device_id",
        tags.alias("tags"),
        F.col("sensor").alias("field"),
        "ts",
        "value",
        (
            sample_string_value()
            if has_sent_json
            else F.when(F.col("value").isNull(), F.col("value_raw"))
        ).alias("value_text"),
        "seq",
        (F.col("pos") if "pos" in readings.columns else F.lit(0)).alias("pos"),
        F.lit(True).alias("stands"),
        utc_date("ts").alias("ts_date"),
    )


def build_point_revision(
    active_df: DataFrame, retracted_df: DataFrame, revision: int
) -> DataFrame:
    """Build the points that supersede earlier revisions.

    A retracted point with no replacement becomes a tombstone (`stands` is false).
    """
    combined_df = active_df.unionByName(retracted_df.withColumn("stands", F.lit(False)))
    version_columns = {"seq": F.lit(revision).cast("bigint"), "pos": F.lit(0)}
    return latest_per_key(
        combined_df, _POINT_KEY, ["stands", "seq", "pos"]
    ).withColumns(version_columns)


class PointStore(KeyedTable):
    def read(self, loads: Collection[Load] | None = None) -> DataFrame:
        return super().read(loads).filter("stands").drop("stands")


def point_store(workspace: Workspace, name: str = "points") -> PointStore:
    return PointStore(
        workspace.spark,
        workspace.table(name).path,
        _POINT_KEY,
        ["seq", "pos"],
        ["measurement", "ts_date"],
    )


def _drop_null_tags(tags: Column) -> Column:
    return F.coalesce(
        F.sort_array(F.filter(tags, lambda tag: tag["value"].isNotNull())), no_tags()
    )
