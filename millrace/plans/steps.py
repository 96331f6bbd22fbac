"""Built-in flow steps.

Each factory validates a step's configuration and returns the step: a function that takes readings and an
`Output` and returns the readings for the next step. Sinks return their input unchanged, so one flow can store
both raw and derived data. A step runs in streaming mode when its output has state. In an incremental flow, it
updates previously written results through `revise`.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import config
from millrace.config import ConfigError, Settings
from millrace.functions.times import EPOCH
from millrace.operators.anonymize import anonymize, anonymize_by_time
from millrace.operators.billing import BillingPlan, compute_bills, bills_to_readings
from millrace.operators.downsample import (
    CountPolicy,
    TimePolicy,
    downsample_by_count,
    downsample_by_time,
)
from millrace.operators.mask_policy import MaskPolicy
from millrace.operators.records import RecordRules, episodes
from millrace.operators.relational import union_all
from millrace.plans import restating
from millrace.plans.incremental import landing_date
from millrace.plans.revisions import Journal, Revision, compute_changes
from millrace.readings import SERIES_KEY, bare, filter_numeric
from millrace.session import materialize
from millrace.sinks import envelopes, line_protocol, points, webhook
from millrace.sinks.documents import sanitize_field_name
from millrace.sinks.tables import KeyedTable
from millrace.sinks.workspace import Output, Workspace
from millrace.streaming import blocks, buffers, time_windows
from millrace.streaming.billing import bill_batch
from millrace.streaming.records import classify_batch, detect_episodes_batch

log = logging.getLogger(__name__)

Step = Callable[[DataFrame, Output], DataFrame]


@dataclass(frozen=True)
class SinkStep:
    """A stateless step that writes the current batch of readings and returns it unchanged.

    In an incremental flow, it accepts derived readings only if it defines `revise` to update earlier output.
    A sink that stores readings unmodified sets `table`, which then also serves as their journal.
    """

    write: Callable[[DataFrame, Output], object]
    revise: Callable[[Revision, Output], object] | None = None
    table: str | None = None

    def __call__(self, readings: DataFrame, out: Output) -> DataFrame:
        self.write(readings, out)
        return readings


@dataclass(frozen=True)
class ValidatedStep:
    """A step with a validation hook. The flow calls `check` with the session and a streaming flag before writing."""

    step: Step
    check: Callable[[SparkSession, bool], None] = lambda spark, is_streaming: None

    def __call__(self, df: DataFrame, out: Output) -> DataFrame:
        return self.step(df, out)


class MessageStep(ValidatedStep):
    """A step that transforms raw messages before they are decoded."""


@dataclass(frozen=True, kw_only=True)
class RestatableStep(ValidatedStep):
    """A step that derives readings. `restate` computes its output changes from the input changes and a journal."""

    restate: Callable[[Revision, Journal, Output], DataFrame]

    @classmethod
    def by_rule(
        cls, step: Step, restate_fn: Callable[[Revision, Journal], DataFrame], **kwargs
    ) -> Self:
        """Build a step from a function like those in `restating`. The initial load runs `step` directly instead."""

        def restate(revision: Revision, journal: Journal, out: Output) -> DataFrame:
            return (
                restate_fn(revision, journal)
                if revision.number
                else compute_changes(step(revision.added, out))
            )

        return cls(step, restate=restate, **kwargs)


@dataclass(frozen=True, kw_only=True)
class ObserverStep(ValidatedStep):
    """A pass-through step that derives its own tables from all readings and updates them through `revise`."""

    revise: Callable[[Revision, Output], object]


def buffer(settings: Settings) -> Step:
    """Merge each device's envelopes per `period` seconds of landing time, and publish them if `topic` is set."""
    config.validate_allowed_keys(settings, "period", "topic")
    period = _period(settings)
    topic = (
        config.validate_folder_name(settings["topic"], "topic")
        if "topic" in settings
        else None
    )

    def step(messages: DataFrame, out: Output) -> DataFrame:
        merged = buffers.merge_batch(messages, period, out)
        merged = materialize(merged.withColumn("topic", F.lit(topic).cast("string")))
        if topic:
            out.publish(topic, merged)
        return merged

    return MessageStep(
        step,
        lambda _, is_streaming: _raise_config_error_if(
            not is_streaming, "messages wait only on a stream"
        ),
    )


def anonymizer(settings: Settings) -> Step:
    """A `MaskPolicy`, either bare or as `sensor_config` beside `seed` and, for release by time, `window_size`."""
    policy_config, options = _split_settings(settings, "seed", "window_size")
    return make_masking_step(MaskPolicy.from_config(policy_config), options)


def make_masking_step(policy: MaskPolicy, options: Settings) -> Step:
    seed = options.get("seed")
    policy.check_seed(seed)
    window_micros = (
        config.duration_micros(options["window_size"])
        if "window_size" in options
        else None
    )

    def run_batch(readings: DataFrame) -> DataFrame:
        return bare(
            anonymize_by_time(readings, policy, window_micros, seed)
            if window_micros
            else anonymize(readings, policy, seed)
        )

    def step(readings: DataFrame, out: Output) -> DataFrame:
        if out.state and window_micros:
            return time_windows.anonymize_batch(
                readings, policy, window_micros, seed, out
            )
        if out.state:
            return blocks.anonymize_batch(bare(readings), policy, seed, out.state)
        return run_batch(bare(readings))

    restate_fn = (
        partial(restating.timed_masks, width=window_micros)
        if window_micros
        else restating.masks
    )
    return RestatableStep.by_rule(step, partial(restate_fn, policy=policy, seed=seed))


def time_aggregator(settings: Settings) -> Step:
    """Build a time-window aggregation step from a `TimePolicy` config.

    The policy is either the whole config or nested under `sensor_config`, alongside `origin`, `include_open`,
    `fill_empty` and `keep_samples`.
    """
    policy_config, options = _split_settings(
        settings, "origin", "include_open", "fill_empty", "keep_samples"
    )
    return make_time_window_step(TimePolicy.from_config(policy_config), options)


def make_time_window_step(policy: TimePolicy, options: Settings) -> Step:
    origin = _parse_origin(options.get("origin", "first"))
    fill_empty = bool(options.get("fill_empty"))
    include_open = bool(options.get("include_open"))

    def run_batch(readings: DataFrame) -> DataFrame:
        return downsample_by_time(
            readings,
            policy,
            origin=origin,
            include_open=include_open,
            fill_empty=fill_empty,
        )

    def step(readings: DataFrame, out: Output) -> DataFrame:
        if out.state is None:
            return run_batch(bare(readings))
        keep_samples = bool(options.get("keep_samples"))
        return time_windows.downsample_batch(
            readings, policy, out, origin, fill_empty, keep_samples
        )

    def check(_: SparkSession, is_streaming: bool) -> None:
        _raise_config_error_if(
            is_streaming and include_open,
            "include_open can only be used on stored data",
        )

    restate_fn = restating.gapless_windows if fill_empty else restating.time_windows
    return RestatableStep.by_rule(
        step,
        partial(restate_fn, policy=policy, origin=origin, include_open=include_open),
        check=check,
    )


def count_aggregator(settings: Settings) -> Step:
    """Build a count-window aggregation step from a `CountPolicy` config, optionally nested under `sensor_config`."""
    return make_count_window_step(CountPolicy.from_config(_split_settings(settings)[0]))


def make_count_window_step(policy: CountPolicy) -> Step:
    def step(readings: DataFrame, out: Output) -> DataFrame:
        if out.state:
            return blocks.downsample_batch(readings, policy, out.state)
        return downsample_by_count(bare(readings), policy)

    return RestatableStep.by_rule(step, partial(restating.count_blocks, policy=policy))


def rules(settings: Settings) -> Step:
    """Align sensors into records, classify them with `RecordRules`, and write them to `table`.

    Readings pass through unchanged. If `episodes` is configured, runs of consecutive records whose `field` differs
    from `normal` are written to its `table` (see `episode_store`). In streaming mode, a record waits `wait` seconds
    of its device's event time for lagging sensors. In an incremental flow, both tables are journals.
    """
    config.validate_allowed_keys(
        settings, "sensors", "fields", "rules", "table", "episodes", "wait"
    )
    classifier = RecordRules.from_config(settings)
    wait_micros = config.duration_micros(settings.get("wait", 10))
    table = config.validate_folder_name(
        *config.require_keys(settings, "table"), "table"
    )
    if "episodes" in settings:
        episodes_table, field, normal_value = config.require_keys(
            settings["episodes"], "table", "field", "normal"
        )
        config.validate_folder_name(episodes_table, "table")
        config.validate_choice(field, classifier.fields, "field")

    def step(readings: DataFrame, out: Output) -> DataFrame:
        classified = (
            classify_batch(readings, classifier, wait_micros, out)
            if out.state
            else classifier.classify(readings)
        )
        records = out.store(table, classified)
        peak_columns = list(classifier.sensors)
        if "episodes" in settings:
            episodes_df = (
                detect_episodes_batch(records, field, peak_columns, out.state)
                if out.state
                else episodes(records, field, peak_columns)
            )
            episode_store(out.workspace, episodes_table).write(
                episodes_df.filter(~F.col(field).eqNullSafe(normal_value)), out.load
            )
        return readings

    def find_abnormal_episodes(records: DataFrame) -> DataFrame:
        episodes_df = episodes(records, field, list(classifier.sensors))
        return episodes_df.filter(~F.col(field).eqNullSafe(normal_value)).withColumn(
            "ts", F.col("start_ts")
        )

    def revise(revision: Revision, out: Output) -> None:
        make_journal = partial(Journal, out.workspace, writer=out.load.writer)
        restate_fn = partial(restating.classified_records, rules=classifier)
        records_revision = revision.derive(
            make_journal(table), out.load, classifier.classify, restate_fn
        )
        if "episodes" in settings:
            restate_fn = partial(restating.episodes, derive=find_abnormal_episodes)
            records_revision.derive(
                make_journal(episodes_table),
                out.load,
                find_abnormal_episodes,
                restate_fn,
            )

    return ObserverStep(step, lambda spark, _: classifier.check(spark), revise=revise)


def episode_store(workspace: Workspace, name: str) -> KeyedTable:
    """Return the episode table of a `rules` step. Streams upsert each episode from its first record until it ends."""
    return workspace.keyed_table(name, key=["device_id", "start_ts"])


def billing(settings: Settings) -> Step:
    """Build a step that applies a `BillingPlan` and emits the cost series, plus the input readings if `with_raw`.

    Bills are also written to the `ledger` table, if configured. In streaming mode, `by_frontier` billing (see
    `streaming.billing`) is the default for readings derived by an earlier step; set it explicitly for readings
    derived by another flow.
    """
    plan = BillingPlan.from_config(settings)
    ledger = (
        config.validate_folder_name(settings["ledger"], "ledger")
        if "ledger" in settings
        else None
    )

    def build_output(readings: DataFrame, bills: DataFrame) -> DataFrame:
        return (
            union_all([bare(readings), bills_to_readings(bills)])
            if settings.get("with_raw")
            else bills_to_readings(bills)
        )

    def step(readings: DataFrame, out: Output) -> DataFrame:
        by_frontier = bool(settings.get("by_frontier", out.is_derived))
        bills = (
            bill_batch(readings, plan, out, by_frontier)
            if out.state
            else compute_bills(readings, plan)
        )
        return build_output(readings, out.store(ledger, bills) if ledger else bills)

    def restate(revision: Revision, _: Journal, out: Output) -> DataFrame:
        journal = Journal(out.workspace, ledger or out.load.writer, out.load.writer)
        restate_fn = partial(restating.bills, plan=plan)
        bills_revision = revision.derive(
            journal,
            out.load,
            lambda df: restating.with_window_end_ts(compute_bills(df, plan)),
            restate_fn,
        )
        retracted = (
            build_output(revision.withdrawn, bills_revision.withdrawn)
            if revision.number
            else None
        )
        return compute_changes(
            build_output(revision.added, bills_revision.added), retracted
        )

    return RestatableStep(step, restate=restate)


def store(settings: Settings) -> Step:
    """Write the readings to `table` unchanged.

    In an incremental flow, the table is a `Journal`. If `log` is set, each load's change log (see
    `restating.build_change_log`) is written to that table.
    """
    table = config.validate_folder_name(
        *config.require_keys(settings, "table"), "table"
    )
    log_table = (
        config.validate_folder_name(settings["log"], "log")
        if "log" in settings
        else None
    )

    def revise(revision: Revision, out: Output) -> None:
        Journal(out.workspace, table).write(revision.changes, out.load)
        if log_table:
            audit_columns = {
                "load_no": F.lit(revision.number),
                "load_date": landing_date(out.load),
            }
            out.store(
                log_table,
                restating.build_change_log(revision).withColumns(audit_columns),
            )

    return SinkStep(
        lambda readings, out: out.workspace.table(table).write(readings, out.load),
        revise,
        table,
    )


def point_store(settings: Settings) -> Step:
    """Upsert numeric readings as points of `measurement`; `tags` is a key of `points.TAG_EXTRACTORS`.

    If `forward` configures a receiver, such as a database's write endpoint, points are also sent as line protocol.
    """
    measurement = config.text(
        *config.require_keys(settings, "measurement"), "measurement"
    )
    extractor_name = settings.get("tags") or settings.get("mapper") or "none"
    extract_tags = points.TAG_EXTRACTORS[
        config.validate_choice(extractor_name, points.TAG_EXTRACTORS, "kind of tags")
    ]
    forward = _make_forwarder(settings)

    def build_points(readings: DataFrame) -> DataFrame:
        return points.to_points(filter_numeric(readings), measurement, extract_tags())

    def upsert(points_df: DataFrame, out: Output) -> None:
        table = points.point_store(out.workspace)
        table.write(points_df, out.load)
        if forward:
            forward(
                line_protocol.to_requests(
                    line_protocol.to_lines(table.read([out.load]))
                ),
                out,
            )

    def revise(revision: Revision, out: Output) -> None:
        if not revision.is_derived:
            return upsert(build_points(revision.added), out)
        current = build_points(revision.around(SERIES_KEY, period=1))
        retracted = build_points(revision.withdrawn)
        return upsert(
            points.build_point_revision(current, retracted, revision.number), out
        )

    return SinkStep(lambda readings, out: upsert(build_points(readings), out), revise)


def document_store(settings: Settings) -> Step:
    """Write one document per device and `period` seconds to `collection`, replacing dots in sensor names.

    Each period is split into consecutive parts of up to `part_samples` samples. If `forward` configures a receiver,
    such as a sender that wraps a database client, the documents are also sent there.
    """
    collection = config.validate_folder_name(
        *config.require_keys(settings, "collection"), "collection"
    )
    pack = _make_envelope_packer(settings)
    forward = _make_forwarder(settings)

    def write(readings: DataFrame, out: Output) -> None:
        packed = pack(
            readings.withColumn("sensor", sanitize_field_name(F.col("sensor")))
        )
        document = envelopes.envelope_text(F.col("metadata"), F.col("data")).alias(
            "document"
        )
        columns = (
            F.col("id").alias("document_id"),
            "device_id",
            "period",
            "part",
            document,
        )
        stored = out.store(collection, packed.select(*columns))
        if forward:
            forward(
                stored.select("document_id", "document").toDF("delivery_id", "body"),
                out,
            )

    return SinkStep(write)


def post_to_webhook(settings: Settings) -> Step:
    """Post one envelope per device and `period` seconds to a receiver; `quoted` sends its members as JSON strings.

    Each period is split into consecutive parts of up to `part_samples` samples. Revised data is resent with a new ID.
    """
    post = _make_webhook_sender(settings)
    pack = _make_envelope_packer(settings)
    build_body = (
        webhook.quoted_body if settings.get("quoted") else envelopes.envelope_text
    )

    def write(readings: DataFrame, out: Output) -> None:
        body = build_body(F.col("metadata"), F.col("data")).alias("body")
        post(pack(readings).select(F.col("id").alias("delivery_id"), body), out)

    def revise(revision: Revision, out: Output) -> None:
        affected_readings = materialize(
            revision.around(["device_id"], _period(settings))
        )
        write(affected_readings, replace(out, load=replace(out.load, complete=True)))

    return SinkStep(write, revise)


def publish(settings: Settings) -> Step:
    """Publish the readings to `topic` as envelopes keyed by device."""
    topic = config.validate_folder_name(
        *config.require_keys(settings, "topic"), "topic"
    )
    return SinkStep(
        lambda readings, out: out.publish(topic, envelopes.encode_per_arrival(readings))
    )


def report(_: Settings) -> Step:
    """Report the total number of readings and the number with a numeric value."""

    def write(readings: DataFrame, out: Output) -> None:
        out.report(
            readings.agg(
                F.count("*").alias("out"), F.count("value").alias("out_with_number")
            )
            .first()
            .asDict()
        )

    return SinkStep(write, lambda revision, out: write(revision.added, out))


def _build_with_defaults(
    make: Callable[[Settings], Step], defaults: Settings, settings: Settings
) -> Step:
    config.require_keys(settings)
    return make({**defaults, **settings})


def _restrict_options(
    make: Callable[[Settings], Step], *allowed_keys: str
) -> Callable[[Settings], Step]:
    def validate_and_build(settings: Settings) -> Step:
        config.validate_allowed_keys(settings, *allowed_keys)
        return make(settings)

    return validate_and_build


# Step factories by name. The second group holds aliases used in gateway configurations. There, `connector`
# is the source, a no-op here because the flow receives its input directly, and device options are ignored.
BUILT_IN_STEPS: dict[str, Callable[[Settings], Step]] = {
    "buffer": buffer,
    "anonymizer": anonymizer,
    "time_aggregator": time_aggregator,
    "count_aggregator": count_aggregator,
    "billing": _restrict_options(
        billing, *BillingPlan.OPTIONS, "with_raw", "ledger", "by_frontier"
    ),
    "rules": rules,
    "store": _restrict_options(store, "table", "log"),
    "point_store": _restrict_options(
        point_store, "measurement", "tags", "mapper", "forward"
    ),
    "document_store": _restrict_options(
        document_store, "collection", "period", "part_samples", "forward"
    ),
    "webhook": _restrict_options(
        post_to_webhook, *webhook.OPTIONS, "period", "part_samples", "quoted"
    ),
    "publish": _restrict_options(publish, "topic"),
    "report": _restrict_options(report),
} | {
    "connector": lambda _: SinkStep(lambda readings, out: None),
    "aggregator_ts": time_aggregator,
    "agg": time_aggregator,
    "aggregator": count_aggregator,
    "payperuse": partial(_build_with_defaults, billing, {"with_raw": True}),
    "influxdbconnector": point_store,
    "mongodbconnector": document_store,
    "webhookconnector": partial(
        _build_with_defaults, post_to_webhook, {"quoted": True}
    ),
}


def _make_webhook_sender(
    receiver_config: Settings,
) -> Callable[[DataFrame, Output], object]:
    """Return a function that posts and logs deliveries. See `webhook.sender_from_config` for the config format."""
    sender_factory = webhook.sender_from_config(receiver_config)
    return lambda deliveries, out: webhook.deliver_new(
        deliveries, sender_factory(out.workspace.root), out
    )


def _make_forwarder(settings: Settings) -> Callable[[DataFrame, Output], object] | None:
    if "forward" in settings:
        return _make_webhook_sender(settings["forward"])
    if settings.get("host") or settings.get("port"):
        log.warning(
            "host and port are not used: the store is a table of the workspace, unless 'forward' is given"
        )
    return None


def _make_envelope_packer(settings: Settings) -> Callable[[DataFrame], DataFrame]:
    part_samples = config.sample_count(
        settings.get("part_samples", envelopes.SAMPLES_PER_PART)
    )
    return partial(
        envelopes.pack_by_period, period=_period(settings), part_samples=part_samples
    )


def _period(settings: Settings) -> int:
    return config.duration_micros(settings.get("period", 60))


def _split_settings(settings: Settings, *option_keys: str) -> tuple[Settings, Settings]:
    """Return a step's sensor policy config and the settings that hold its other options."""
    config.require_keys(settings)
    if "sensor_config" not in settings:
        return settings, {}
    config.validate_allowed_keys(settings, "sensor_config", *option_keys)
    return settings["sensor_config"], settings


def _raise_config_error_if(condition: bool, message: str) -> None:
    if condition:
        raise ConfigError(message)


def _parse_origin(text: Any) -> datetime | None:
    if text in ("first", "epoch"):
        return EPOCH if text == "epoch" else None
    try:
        origin = datetime.fromisoformat(config.text(text, "origin"))
    except ValueError as error:
        raise ConfigError(
            f"origin must be 'first', 'epoch' or a time, got {text!r}"
        ) from error
    return origin if origin.tzinfo else origin.replace(tzinfo=timezone.utc)
