"""Line protocol, a time-series database ingestion format: `measurement,tag=a field=1.5 1709539200000000000`."""

import math
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import apply_replacements
from millrace.functions.times import EPOCH
from millrace.sinks.tables import Load, Table

# Epoch nanoseconds overflow a signed 64-bit integer during 2262.
MAX_TIMESTAMP_EXCLUSIVE = datetime(2262, 1, 1, tzinfo=timezone.utc)
LINES_PER_REQUEST = 5000


def to_lines(points: DataFrame) -> DataFrame:
    """Serialize points to line protocol, adding `series_key`, `field_key`, `time_ns` and `line`.

    Only points with a numeric value, a field name and a timestamp from 1970 to 2261 are kept. The device id is the
    first tag, and empty tags are omitted.
    """
    in_range = (F.col("ts") >= EPOCH) & (F.col("ts") < MAX_TIMESTAMP_EXCLUSIVE)
    device_tag = _format_tag(F.lit("device_id"), F.col("device_id"))
    tags = F.transform("tags", lambda tag: _format_tag(tag["key"], tag["value"]))
    keyed_df = points.filter(
        in_range & F.col("value").isNotNull() & (F.col("field") != "")
    ).withColumns(
        {
            "series_key": F.concat_ws(
                ",", _escape(F.col("measurement"), ", "), device_tag, tags
            ),
            "field_key": _escape(F.col("field")),
            "time_ns": F.unix_micros("ts") * 1000,
        }
    )
    field = F.concat_ws("=", "field_key", "value")
    return keyed_df.withColumn("line", F.concat_ws(" ", "series_key", field, "time_ns"))


def write_lines(lines: DataFrame, table: Table, load: Load) -> None:
    """Write the lines to a text table, sorting each file by timestamp without a shuffle.

    Ties are broken by arrival order, so a correction is loaded after the value it replaces.
    """
    table.write(
        lines.sortWithinPartitions("time_ns", "seq").select(
            F.col("line").alias("value")
        ),
        load,
    )


def to_requests(lines: DataFrame) -> DataFrame:
    """Batch lines into deliveries for a database write endpoint, with about `LINES_PER_REQUEST` lines per `body`."""
    n_requests = max(math.ceil(lines.count() / LINES_PER_REQUEST), 1)
    body = F.array_join(F.sort_array(F.collect_list("line")), "\n").alias("body")
    bodies_df = lines.groupBy(F.pmod(F.xxhash64("line"), F.lit(n_requests))).agg(body)
    return bodies_df.select(F.md5("body").alias("delivery_id"), "body")


def _format_tag(key: Column, value: Column) -> Column:
    return F.when(
        (key != "") & (value != ""), F.concat(_escape(key), F.lit("="), _escape(value))
    )


def _escape(text: Column, special_chars: str = ",= ") -> Column:
    """Replace line breaks with spaces and backslash-escape each of `special_chars`."""
    return apply_replacements(
        text, ("\r", " "), ("\n", " "), *((char, f"\\{char}") for char in special_chars)
    )
