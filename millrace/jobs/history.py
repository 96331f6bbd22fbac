"""Jobs that maintain, audit and export the readings history."""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.json_values import get_top_level_string
from millrace.intake import load_new_files
from millrace.jobs.ingest import CSV_LAYOUT, DISCOVERY
from millrace.operators import diagnostics, rollups
from millrace.operators.relational import repartition_if_few_splits
from millrace.plans import incremental, unify
from millrace.readings import SERIES_KEY, clean_readings
from millrace.session import materialize, run_concurrently
from millrace.sinks import line_protocol, points
from millrace.sinks.history import DATE_COLUMN, scan_history
from millrace.sinks.workspace import Output, Workspace
from millrace.sources import envelopes, landed, messages, opcua

SCAN_START = datetime(2024, 3, 4, 12, tzinfo=timezone.utc)
SCAN_END = datetime(2024, 3, 5, 12, tzinfo=timezone.utc)


def history_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sensors: tuple[str, ...] = ("voltage_1", "current_1"),
    start: datetime = SCAN_START,
    end: datetime = SCAN_END,
) -> DataFrame:
    """Store all readings partitioned by date, then scan `sensors` over a time range with partition pruning."""
    history = incremental.update_history(Workspace(spark, out_dir), data_dir).read()
    return scan_history(history, sensors, start, end).select(
        "seq", *SERIES_KEY, "ts", "value", "value_raw"
    )


def history_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the samples from newly consumed envelopes into the stored history."""
    workspace = Workspace(spark, out_dir)

    def seed_history(readings: DataFrame, out: Output) -> None:
        incremental.upsert_history(clean_readings(readings), out, incoming=False)

    def upsert_batch(batch_df: DataFrame, out: Output) -> None:
        samples = envelopes.decode(messages.deduplicate_messages(batch_df)).drop(
            "metadata", "sent_json", "value_raw"
        )
        incremental.upsert_history(out.accept(samples), out, incoming=True)

    load_new_files(workspace, "start", data_dir, "readings", seed_history)
    load_new_files(workspace, "merge", data_dir, "envelopes", upsert_batch)
    return incremental.read_merged_history(workspace)


def incremental_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update an hourly rollup from daily loads that contain late, duplicate and corrected samples."""
    workspace = Workspace(spark, out_dir)
    incremental.load_by_landing_date(
        workspace, "rollup", data_dir, incremental.update_hourly_rollup
    )
    hourly_stats = rollups.with_mean(incremental.hourly_rollup(workspace).read())
    return hourly_stats.select(
        *SERIES_KEY,
        F.col("window_start").alias("hour_start"),
        "n",
        "v_mean",
        "v_min",
        "v_max",
        "v_last"
    )


def unify_protocols(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all protocols into one readings table, and return daily statistics per source."""
    workspace = Workspace(spark, out_dir)
    sources = unify.build_sources(opcua.Discovery.from_config(DISCOVERY), CSV_LAYOUT)
    run_concurrently(
        spark, *(partial(source.load, workspace, data_dir) for source in sources)
    )
    series_stats = (
        workspace.table(unify.TABLE)
        .read()
        .groupBy("source", DATE_COLUMN, *SERIES_KEY)
        .agg(
            F.count("*").alias("n_samples"),
            F.count("value").alias("n_numeric"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    return series_stats.groupBy("source", DATE_COLUMN).agg(
        F.sum("n_samples").alias("n_samples"),
        F.sum("n_numeric").alias("n_numeric"),
        F.count_distinct("device_id").alias("n_devices"),
        F.count("*").alias("n_series"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def line_protocol_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    measurement: str = "raw_data",
) -> DataFrame:
    """Export the history as line-protocol files, tagged by device and site, for a time-series database."""
    out = Workspace(spark, out_dir).output(
        "line-protocol", landed.paths(data_dir, "readings"), measurement
    )
    tags = points.build_tags(site=get_top_level_string(F.col("metadata"), "site"))
    lines = line_protocol.to_lines(
        points.to_points(
            repartition_if_few_splits(landed.readings(spark, data_dir)),
            measurement,
            tags,
        )
    )
    lines = materialize(
        lines.select("seq", "series_key", "field_key", "value", "time_ns", "line")
    )
    line_protocol.write_lines(
        lines, out.workspace.table("line_protocol", file_format="text"), out.load
    )
    return lines


def sample_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's time delta, value delta and rate of change, forward-filling null values."""
    deltas = diagnostics.with_deltas(landed.readings(spark, data_dir))
    return deltas.select(
        "seq", *SERIES_KEY, "ts", "filled_value", "dt_seconds", "delta", "rate"
    )


def series_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each series' missing, invalid, duplicate, conflicting and out-of-order samples."""
    return diagnostics.compute_health_metrics(landed.read(spark, data_dir, "readings"))


def series_outages(spark: SparkSession, data_dir: str, factor: int = 10) -> DataFrame:
    """Detect gaps longer than `factor` times a series' median sampling interval. Billing would charge these in full."""
    return diagnostics.detect_outages(landed.readings(spark, data_dir), factor)


def state_durations(
    spark: SparkSession, data_dir: str, sensor: str = "door"
) -> DataFrame:
    """Run-length encode the states of a text-valued sensor, which numeric methods cannot downsample."""
    return diagnostics.compute_state_runs(
        landed.readings(spark, data_dir).filter(F.col("sensor") == sensor)
    ).drop("sensor")
