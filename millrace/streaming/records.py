"""Streaming rule evaluation over time-aligned sensors.

A record is buffered so that its device's slower sensors can catch up. It is finalized once a message from the same
device has an event time more than `allowed_lateness` past the record's; samples for it in subsequent messages are
late. The watermark is per device: neither other devices nor processing time advance it. The state holds the samples
of pending records, each sensor's last value before them, and each device's open episode.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.alignment import select_sensors
from millrace.operators.ordering import Ordering, ScanFrame, max_scan
from millrace.operators.records import RecordRules, episodes
from millrace.operators.relational import latest_per_key, union_all
from millrace.readings import SERIES_KEY, bare, time_order
from millrace.session import materialize, run_concurrently
from millrace.sinks.envelopes import build_reading_json
from millrace.sinks.workspace import Output
from millrace.streaming.state import StateStore

SAMPLES_STATE = "samples"
OPEN_EPISODES_STATE = "running"


def classify_batch(
    batch: DataFrame, rules: RecordRules, allowed_lateness: int, out: Output
) -> DataFrame:
    """Classify the records finalized by this micro-batch and quarantine late samples."""
    annotated = _annotate_arrivals(
        select_sensors(bare(batch), list(rules.sensors.values())),
        out.state.load(SAMPLES_STATE),
        allowed_lateness,
    )
    on_time = annotated.filter(F.col("reason").isNull())
    run_concurrently(
        batch.sparkSession,
        lambda: out.state.save(SAMPLES_STATE, _samples_to_retain(on_time)),
        lambda: out.quarantine(
            annotated.withColumn("payload", build_reading_json(annotated))
        ),
    )
    record_key = F.struct("device_id", "ts")
    emitted = on_time.filter("was_final").select(record_key.alias("_emitted"))
    return rules.classify(on_time.filter("is_final")).join(
        emitted, record_key == F.col("_emitted"), "left_anti"
    )


def detect_episodes_batch(
    records: DataFrame, field: str, peak_columns: Sequence[str], state: StateStore
) -> DataFrame:
    """Return the episodes that the finalized `records` start, extend or end. Open episodes have a null `end_ts`."""
    df = records.withColumn("_records", F.lit(1).cast("bigint"))
    if (open_episodes := state.load(OPEN_EPISODES_STATE)) is not None:
        column_mapping = {"ts": "start_ts", "_records": "n_records", field: field} | {
            name: f"peak_{name}" for name in peak_columns
        }
        carried_over = open_episodes.select(
            "device_id", *(F.col(old).alias(new) for new, old in column_mapping.items())
        )
        df = union_all([df, carried_over])
    all_episodes = materialize(
        episodes(df, field, peak_columns, weight=F.col("_records"))
    )
    state.save(OPEN_EPISODES_STATE, all_episodes.filter(F.col("end_ts").isNull()))
    return (
        all_episodes if open_episodes is None else all_episodes.exceptAll(open_episodes)
    )


def _annotate_arrivals(
    new_samples: DataFrame, buffered: DataFrame | None, allowed_lateness: int
) -> DataFrame:
    """Union the new and buffered samples, adding `was_final`, `is_final` and, for late samples, a `reason`.

    The two flags indicate whether the sample's record is final before and after this micro-batch, respectively.
    """
    df = new_samples.withColumns({"is_new": F.lit(True), "was_final": F.lit(False)})
    if buffered is not None:
        df = union_all([df, buffered.withColumn("is_new", F.lit(False))])

    ts_micros = F.unix_micros("ts")
    df = Ordering(df, ["device_id"], ["seq"], ties=True).scan(
        df,
        known_horizon=max_scan(F.when(~F.col("is_new"), ts_micros), ScanFrame.WHOLE),
        seen=max_scan(ts_micros, ScanFrame.BEFORE),
        horizon=max_scan(ts_micros, ScanFrame.WHOLE),
    )
    is_late = F.col("is_new") & (
        ts_micros + allowed_lateness < F.greatest("known_horizon", "seen")
    )
    status_columns = (ts_micros + allowed_lateness < F.col("horizon")).alias(
        "is_final"
    ), F.when(is_late, "record_final").alias("reason")
    return materialize(df.select(*new_samples.columns, "was_final", *status_columns))


def _samples_to_retain(on_time: DataFrame) -> DataFrame:
    """Return one sample per sensor and pending record, plus each sensor's latest finalized sample.

    Deduplicating keeps the state bounded when a device's clock is stuck.
    """
    df = on_time.withColumn("waiting_ts", F.when(~F.col("is_final"), F.col("ts")))
    latest = latest_per_key(df, [*SERIES_KEY, "waiting_ts"], time_order(df))
    return latest.select(*bare(latest).columns, F.col("is_final").alias("was_final"))
