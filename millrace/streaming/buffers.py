"""Buffering of an envelope stream, flushing each device's buffered messages as a single merged message.

The clock is the maximum `landed_at` seen across all messages. All buffers are flushed when it enters a new period.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace import rejects
from millrace.functions import json_values as J
from millrace.functions.times import floor_timestamp
from millrace.operators.messages import merge_envelopes_by_period
from millrace.operators.ordering import Ordering, ScanFrame, max_scan
from millrace.operators.relational import union_all
from millrace.session import materialize, run_concurrently
from millrace.sinks.envelopes import build_data_json, envelope_text, message_columns
from millrace.sinks.workspace import Output
from millrace.sources import envelopes

PENDING_STATE = "waiting"
CLOCK_STATE = "clock"


def merge_batch(messages: DataFrame, period: int, output: Output) -> DataFrame:
    """Return the merged messages flushed by this micro-batch, each numbered by the start of its buffering period.

    Malformed payloads are quarantined, but still advance the clock.
    """
    unpacked = materialize(envelopes.unpack_envelopes(messages).drop("extras"))
    arrival_times = unpacked.select(
        "msg_id", floor_timestamp("landed_at", period).alias("landed_at")
    )
    prev_clock = output.state.load(CLOCK_STATE)
    prev_buffered = output.state.load(PENDING_STATE)
    clock_by_message = materialize(
        _running_max_landed_at(
            arrival_times
            if prev_clock is None
            else arrival_times.unionByName(prev_clock, allowMissingColumns=True)
        )
    )
    current_clock = clock_by_message.agg(F.max("landed_at").alias("landed_at"))

    buffered = (
        rejects.accepted(unpacked)
        .select("msg_id", "device_id", "metadata", "lists")
        .join(clock_by_message, "msg_id")
    )
    buffered = union_all(df for df in (buffered, prev_buffered) if df is not None)
    should_flush = F.unix_micros("landed_at") < F.lit(
        current_clock.select(F.unix_micros("landed_at")).first()[0]
    )
    run_concurrently(
        messages.sparkSession,
        lambda: output.state.save(PENDING_STATE, buffered.filter(~should_flush)),
        lambda: output.state.save(CLOCK_STATE, current_clock),
        lambda: output.quarantine(unpacked),
    )
    metadata = J.format_json_object(J.format_json_fields(F.map_entries("metadata")))
    columns = message_columns(
        envelope_text(metadata, build_data_json(F.col("lists"))),
        F.unix_micros("period_start"),
    )
    return merge_envelopes_by_period(buffered.filter(should_flush), period).select(
        *columns
    )


def _running_max_landed_at(arrival_times: DataFrame) -> DataFrame:
    """Return the running maximum of `landed_at` in `msg_id` order. The saved clock has a null id, so it sorts first."""
    df = (
        arrival_times.groupBy("msg_id")
        .agg(F.max("landed_at").alias("landed_at"))
        .withColumn("stream", F.lit(0))
    )
    df = materialize(df)
    df = Ordering(df, ["stream"], ["msg_id"]).scan(
        df, clock=max_scan(F.col("landed_at"), ScanFrame.UP_TO_HERE)
    )
    return df.select("msg_id", F.col("clock").alias("landed_at"))
