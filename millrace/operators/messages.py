"""Envelope-level operators for the output of `sources.envelopes.unpack_envelopes`. Samples are not parsed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import json_values as J
from millrace.functions.times import floor_timestamp
from millrace.operators.relational import with_columns_evaluated_once
from millrace.sources.envelopes import element_count


def hide(envelopes: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Remove `sensors`, including their names, and count the removed elements in `n_hidden`.

    Envelopes with no remaining elements are dropped.
    """
    df = with_columns_evaluated_once(envelopes, lists=F.col("lists"))
    visible_lists = F.map_filter("lists", lambda sensor, _: ~sensor.isin(*sensors))
    n_hidden = element_count(F.col("lists")) - element_count(visible_lists)
    return df.filter(element_count(visible_lists) > 0).withColumns(
        {"lists": visible_lists, "n_hidden": n_hidden}
    )


def concat_lists_by_key(entries: Column) -> Column:
    """Build a map of lists from (key, value) entries, concatenating the lists of duplicate keys in order."""
    return F.transform_values(
        _group_values_by_key(entries), lambda _, lists: F.flatten(lists)
    )


def merge_envelopes_by_period(envelopes: DataFrame, period: int) -> DataFrame:
    """Merge each device's envelopes by tumbling window of `period` microseconds on `landed_at`.

    Lists are concatenated in arrival order, and the first value of each metadata key is kept. The result has
    `period_start`, `n_messages`, `lists`, and `metadata` as a map from keys to JSON strings.
    """
    message = F.struct(
        "msg_id",
        F.map_entries("lists").alias("lists"),
        J.members(F.col("metadata")).alias("members"),
    )
    grouped_df = envelopes.groupBy(
        "device_id", floor_timestamp("landed_at", period).alias("period_start")
    ).agg(F.sort_array(F.collect_list(message)).alias("messages"))
    flat_df = with_columns_evaluated_once(
        grouped_df,
        lists=F.flatten("messages.lists"),
        members=F.flatten("messages.members"),
    )
    return flat_df.select(
        "device_id",
        "period_start",
        F.size("messages").cast("bigint").alias("n_messages"),
        concat_lists_by_key(F.col("lists")).alias("lists"),
        F.transform_values(
            _group_values_by_key(F.col("members")), lambda _, values: values[0]
        ).alias("metadata"),
    )


def _group_values_by_key(entries: Column) -> Column:
    """Map each key to its values in their original order, using a single sort. `entries` must be a precomputed column."""
    key_positions = F.sort_array(
        F.transform(
            entries, lambda item, i: F.struct(item["key"].alias("key"), i.alias("at"))
        )
    )

    def build_map(sorted_keys: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            return ~F.get(sorted_keys, i - 1)["key"].eqNullSafe(
                F.get(sorted_keys, i)["key"]
            )

        def build_entry(start: Column, end: Column) -> Column:
            values = F.transform(
                F.sequence(start, end - 1),
                lambda i: entries[sorted_keys[i]["at"]]["value"],
            )
            return F.when(end.isNotNull(), F.struct(sorted_keys[start]["key"], values))

        boundaries = F.filter(F.sequence(F.lit(0), F.size(sorted_keys)), is_boundary)
        return F.map_from_entries(
            F.array_compact(
                F.zip_with(boundaries, F.array_remove(boundaries, 0), build_entry)
            )
        )

    return F.get(F.transform(F.array(key_positions), build_map), 0)
