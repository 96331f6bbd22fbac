"""End-to-end flows over messages and readings, from source to table or webhook."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import config, rejects
from millrace.config import Settings
from millrace.functions import json_values as J
from millrace.functions.numbers import finite_or_null
from millrace.functions.text import join_sorted
from millrace.functions.times import MINUTE, floor_timestamp, utc_date
from millrace.intake import load_new_files
from millrace.jobs.anonymization import THRESHOLD_RULE, HIDE_RULE, PASSTHROUGH_RULE
from millrace.jobs.downsampling import TIME_POLICY
from millrace.operators.messages import merge_envelopes_by_period
from millrace.operators.ranges import merge_ranges
from millrace.operators.relational import prepare_lookup, latest_per_key
from millrace.plans import producers
from millrace.plans.flow import Flow
from millrace.plans.incremental import update_history
from millrace.plans.revisions import Journal
from millrace.plans.steps import episode_store
from millrace.readings import SERIES_KEY
from millrace.sinks import envelopes as encoding
from millrace.sinks import points, webhook
from millrace.sinks.history import DATE_COLUMN, prune_to_changed_dates
from millrace.sinks.workspace import Output, Workspace
from millrace.sources import envelopes, landed, messages
from millrace.streaming.components import run_available_now

RAW_STORE_FLOW = {
    "name": "raw-store",
    "steps": [
        {
            "name": "point_store",
            "config": {"measurement": "raw_data", "tags": "metadata"},
        }
    ],
}
RAW_AND_DOWNSAMPLED_FLOW = {
    "name": "raw-and-downsampled",
    "input": "envelopes",
    "incremental": True,
    "steps": [
        {"name": "point_store", "config": {"measurement": "raw"}},
        {
            "name": "time_aggregator",
            "config": {
                "default": ["mean", "5s"],
                "pressure": ["last", "10s"],
                "running": {"method": None},
            },
        },
        {"name": "point_store", "config": {"measurement": "downsampled"}},
    ],
}
SHARE_BLOCKS_FLOW = {
    "name": "share-blocks",
    "input": "readings",
    "incremental": True,
    "steps": [
        {
            "name": "anonymizer",
            "config": {
                "default": PASSTHROUGH_RULE,
                "operator_badge": HIDE_RULE,
                "pressure": THRESHOLD_RULE,
                "vibration": THRESHOLD_RULE,
            },
        },
        {
            "name": "count_aggregator",
            "config": {"default": ["mean", 5], "pressure": ["last", 5]},
        },
        {"name": "store", "config": {"table": "blocks"}},
        {"name": "webhook", "config": {"folder": "webhook"}},
    ],
}
CURRENT_WINDOWS_FLOW = {
    "name": "current-windows",
    "input": "readings",
    "incremental": True,
    "by_landing_date": True,
    "steps": [
        {"name": "store", "config": {"table": "samples"}},
        SHARE_BLOCKS_FLOW["steps"][0],
        {"name": "time_aggregator", "config": TIME_POLICY},
        {"name": "store", "config": {"table": "windows", "log": "window_changes"}},
    ],
}
ALARM_RULES = [
    {
        "name": "pressure",
        "priority": 20,
        "when": "pressure < 3 OR pressure > 7",
        "set": {"status": "'warning'"},
    },
    {
        "name": "vibration",
        "priority": 10,
        "when": "vibration > 7",
        "set": {"status": "'alarm'"},
    },
]
ALARMS_FLOW = {
    "name": "alarms",
    "input": "readings",
    "incremental": True,
    "steps": [
        {
            "name": "rules",
            "config": {
                "sensors": ["pressure", "vibration"],
                "fields": {"status": "'ok'"},
                "rules": ALARM_RULES,
                "table": "records",
                "episodes": {"table": "episodes", "field": "status", "normal": "ok"},
            },
        }
    ],
}
INCIDENT_COLUMNS = ("incident_start", "incident_end", "n_alarms")
DOWNSAMPLE_MQTT_FLOW = {
    "name": "downsample",
    "source_topic": "mqtt",
    "steps": [
        {"name": "time_aggregator", "config": {"default": ["mean", "5s"]}},
        {"name": "publish", "config": {"topic": "downsampled"}},
        {"name": "report", "config": {}},
    ],
}
LOAD_DOWNSAMPLED_FLOW = {
    "name": "load-points",
    "source_topic": "downsampled",
    "steps": [
        {
            "name": "point_store",
            "config": {"measurement": "downsampled", "tags": "provider"},
        },
        {"name": "report", "config": {}},
    ],
}


def flow_from_config(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a configured flow that anonymises, downsamples by count, stores the blocks and posts them to a webhook."""
    workspace = Workspace(spark, out_dir)
    Flow.from_config(SHARE_BLOCKS_FLOW).run_stored(workspace, data_dir)
    return (
        Journal(workspace, "blocks")
        .read()
        .select(*SERIES_KEY, F.col("seq").alias("block_no"), "ts", "value")
    )


def incremental_flow(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update anonymised, downsampled windows from daily loads, and return the per-load change log.

    There is no lateness cutoff, so a late sample may shift its series' block or window boundaries.
    Only the results it can affect are recomputed.
    """
    workspace = Workspace(spark, out_dir)
    Flow.from_config(CURRENT_WINDOWS_FLOW).run_stored(workspace, data_dir)
    change_log = workspace.table("window_changes").read()
    return change_log.select(
        "load_date",
        *SERIES_KEY,
        F.col("ts").alias("window_start"),
        "action",
        "n",
        "value",
    )


def flow_raw_and_downsampled(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store raw samples, downsample the same samples, and store the result under a second measurement."""
    workspace = Workspace(spark, out_dir)
    Flow.from_config(RAW_AND_DOWNSAMPLED_FLOW).run_stored(workspace, data_dir)
    stored_points = points.point_store(workspace).read()
    return stored_points.select(
        "measurement", "device_id", F.col("field").alias("sensor"), "ts", "value"
    )


def flow_raw_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the messages as JSON lines, and store each numeric sample as a point tagged with its metadata."""
    flow = Flow.from_config(RAW_STORE_FLOW)
    workspace = Workspace(spark, out_dir)
    archive = workspace.table("envelope_files", file_format="json")

    def store_batch(batch_df: DataFrame, out: Output) -> None:
        archive.write(batch_df, out.load)
        samples = envelopes.decode(
            messages.deduplicate_messages(archive.read_load(out.load))
        )
        is_non_numeric = F.col("value").isNull()
        flow.run(
            rejects.reject_where(
                samples,
                is_non_numeric,
                "no_number",
                encoding.build_reading_json(samples),
            ),
            out,
        )

    load_new_files(workspace, flow.name, data_dir, "envelopes", store_batch)
    tags = F.array_join(
        F.transform("tags", lambda tag: F.concat_ws("=", tag["key"], tag["value"])), "|"
    ).alias("tags")
    return (
        points.point_store(workspace)
        .read()
        .select("device_id", tags, "field", "ts", "measurement", "value")
    )


def flow_buffered_webhook(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sender: webhook.Sender | None = None,
) -> DataFrame:
    """Merge each device's messages per minute, and post each merged envelope with its fields as JSON strings.

    Only minutes affected by the incoming batch are posted. A previously posted minute is resent in full
    with a new delivery ID.
    """
    workspace = Workspace(spark, out_dir)
    sender = sender or webhook.FolderSender(f"{workspace.root}/webhook")
    buffer_key = ["device_id", "minute_start"]

    def post_batch(batch_df: DataFrame, out: Output) -> None:
        valid_envelopes = out.accept(
            envelopes.unpack_envelopes(messages.deduplicate_messages(batch_df)).drop(
                "extras"
            )
        )
        time_columns = {
            "minute_start": floor_timestamp("landed_at", MINUTE),
            DATE_COLUMN: utc_date("landed_at"),
        }
        stored_batch = out.store(
            "buffered", valid_envelopes.withColumns(time_columns), [DATE_COLUMN]
        )
        changed_keys = prepare_lookup(
            stored_batch.select(*buffer_key, DATE_COLUMN).distinct()
        )
        pending = prune_to_changed_dates(
            workspace.table("buffered").read(), changed_keys
        ).join(changed_keys, buffer_key, "left_semi")
        webhook.deliver_new(
            _build_quoted_deliveries(merge_envelopes_by_period(pending, MINUTE)),
            sender,
            out,
        )

    load_new_files(workspace, "buffered-webhook", data_dir, "envelopes", post_batch)
    return latest_per_key(
        workspace.table(webhook.DELIVERY_LOG_TABLE).read(), buffer_key, ["n_messages"]
    ).drop("delivery_id", "error")


def _build_quoted_deliveries(merged_envelopes: DataFrame) -> DataFrame:
    sample_lists = F.col("lists")
    metadata = F.col("metadata")
    metadata_fields = J.format_json_fields(F.map_entries(metadata))
    deliveries = merged_envelopes.select(
        "device_id",
        F.col("period_start").alias("minute_start"),
        "n_messages",
        F.size(sample_lists).alias("n_sensors"),
        envelopes.element_count(sample_lists).alias("n_samples"),
        join_sorted(F.map_keys(metadata)).alias("metadata_keys"),
        J.as_string(F.try_parse_json(F.try_element_at(metadata, F.lit("site")))).alias(
            "site"
        ),
        webhook.quoted_body(
            J.format_json_object(metadata_fields),
            encoding.build_data_json(sample_lists),
        ).alias("body"),
    )
    delivery_id = F.md5(
        F.concat_ws("\n", "device_id", F.unix_micros("minute_start"), "n_messages")
    )
    return deliveries.withColumn("delivery_id", delivery_id)


def flow_rule_alarms(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = ALARMS_FLOW,
) -> DataFrame:
    """Classify each machine's pressure and vibration by rules, and store its warning and alarm episodes."""
    workspace = Workspace(spark, out_dir)
    Flow.from_config({**settings, "incremental": True}).run_stored(workspace, data_dir)
    return _select_alarm_columns(Journal(workspace, "episodes").read())


def alarm_history_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = ALARMS_FLOW,
    lead_seconds: int = 60,
) -> DataFrame:
    """Extract all of a machine's readings around its alarms from the stored history, for fault analysis.

    Each alarm's time range runs from `lead_seconds` before its start to its end. Overlapping or adjacent
    ranges are merged into one incident.
    """
    workspace = Workspace(spark, out_dir)
    lead_micros = config.duration_micros(lead_seconds)
    alarms = flow_rule_alarms(spark, data_dir, workspace.root, settings).filter(
        F.col("status") == "alarm"
    )
    history = update_history(workspace, data_dir)
    out = workspace.output(
        "alarm-extract",
        [],
        (lead_micros, history.loads(), Journal(workspace, "episodes").loads()),
    )
    alarm_ranges = alarms.withColumns(
        {
            "start": F.timestamp_micros(F.unix_micros("start_ts") - lead_micros),
            "end": F.col("end_ts"),
        }
    )
    incidents = out.store(
        "incidents", merge_ranges(alarm_ranges).toDF("device_id", *INCIDENT_COLUMNS)
    )
    incident_readings = history.within(
        incidents.withColumns(
            {"start": F.col("incident_start"), "end": F.col("incident_end")}
        )
    )
    value = finite_or_null(F.col("value")).alias("value")
    return out.store(
        "extract",
        incident_readings.select(
            "seq", "device_id", *INCIDENT_COLUMNS, "sensor", "ts", value, "value_raw"
        ),
    )


def stream_rule_alarms(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = ALARMS_FLOW,
) -> DataFrame:
    """Update each machine's warning and alarm episodes from a stream. Open episodes have a null `end_ts`."""
    workspace = Workspace(spark, out_dir)
    run_available_now(
        workspace, Flow.from_config(settings).component(workspace, data_dir)
    )
    return _select_alarm_columns(episode_store(workspace, "episodes").read())


def _select_alarm_columns(episodes: DataFrame) -> DataFrame:
    return episodes.select(
        "device_id", "start_ts", "end_ts", "status", "n_records", "peak_vibration"
    )


def mqtt_to_downsampled_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest MQTT payloads, downsample them and load tagged points, in three stages connected by topics."""
    workspace = Workspace(spark, out_dir)
    payloads = landed.stream(spark, data_dir, "mqtt_messages")
    mappings = landed.read(spark, data_dir, "mqtt_mappings")
    run_available_now(
        workspace, producers.mqtt_producer(payloads, mappings, "mqtt", titled_only=True)
    )
    for stage in (DOWNSAMPLE_MQTT_FLOW, LOAD_DOWNSAMPLED_FLOW):
        Flow.from_config(stage).run_stored(workspace, data_dir)
    return (
        points.point_store(workspace)
        .read()
        .select(
            F.col("device_id").alias("provider_id"),
            F.col("field").alias("sensor"),
            "ts",
            *(points.get_tag(key).alias(key) for key in ("provider", "location")),
            "value",
        )
    )
