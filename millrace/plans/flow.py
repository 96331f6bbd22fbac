"""Flows: configurable pipelines that apply a sequence of steps to readings.

    {"name": "press-line",
     "input": "envelopes",
     "steps": [{"name": "point_store", "config": {"measurement": "raw"}},
               {"name": "time_aggregator", "config": {"default": {"method": "mean", "window_size": "5s"}}},
               {"name": "point_store", "config": {"measurement": "downsampled"}}]}

`input` names a table in the landing area. If `source_topic` is set instead, the flow consumes messages from
that topic. Messages are parsed as envelopes, or as vendor JSON if a `mapping` is given (see `sources.vendor_json`);
`topics` filters them by topic. The same flow can run in batch over stored data or as a streaming component.

In batch mode, an `incremental` flow recomputes only the results that each delivery can affect (see
`plans.revisions`). With `by_landing_date`, it processes a delivery of readings one landing date at a time.
"""

import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import takewhile
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import config
from millrace.config import ConfigError, Settings
from millrace.intake import load_new_files
from millrace.plans.incremental import load_by_landing_date
from millrace.plans.revisions import Journal, Revision
from millrace.plans.steps import (
    BUILT_IN_STEPS,
    MessageStep,
    ObserverStep,
    RestatableStep,
    ValidatedStep,
    SinkStep,
    Step,
)
from millrace.readings import READING_COLUMNS, clean_readings
from millrace.session import materialize
from millrace.sinks.tables import Load
from millrace.sinks.topics import FolderTopic
from millrace.sinks.workspace import Output, Workspace
from millrace.sources import envelopes, landed, messages, vendor_json
from millrace.streaming.components import Component, consumer

INPUT_TABLES = ("envelopes", "foreign_messages", "readings")
NumberedStep = tuple[int, str, Step]


class StepFailed(RuntimeError):
    """Raised when a step fails, with the original error as its cause. Subsequent steps have not run."""


@dataclass(frozen=True)
class Flow:
    name: str
    input_table: str
    source_topic: str | None
    topics: tuple[str, ...]
    mappings: Sequence[vendor_json.PathMapping]
    steps: tuple[NumberedStep, ...]
    settings: Settings

    @classmethod
    def from_config(
        cls,
        settings: Settings,
        custom_steps: Mapping[str, Callable[[Settings], Step]] | None = None,
    ) -> Self:
        """Validate the config and build the flow. `custom_steps` adds step factories, as in `steps.BUILT_IN_STEPS`."""
        step_factories = BUILT_IN_STEPS | dict(custom_steps or {})
        steps = []
        for number, entry in enumerate(
            config.items(*config.require_keys(settings, "steps"), "steps"), start=1
        ):
            try:
                name, step_settings = config.require_keys(entry, "name", "config")
                step = step_factories[
                    config.validate_choice(name, step_factories, "step")
                ](step_settings)
                if isinstance(step, MessageStep) and (
                    steps or "mapping" in settings or _has_readings_input(settings)
                ):
                    raise ConfigError(
                        f"{name} must be the first step of a flow over envelopes"
                    )
                if settings.get("incremental") and not _supports_incremental_updates(
                    step, steps
                ):
                    raise ConfigError(
                        f"{name} cannot take back what it has written, as an incremental flow requires"
                    )
                steps.append(
                    (number, config.validate_folder_name(name, "a step name"), step)
                )
            except ConfigError as error:
                raise ConfigError(f"step {number}: {error}") from error
        if settings.get("incremental") and "source_topic" in settings:
            raise ConfigError(
                "an incremental flow reads a landed table; run a flow over a topic as a stream"
            )
        if settings.get("by_landing_date") and not (
            settings.get("incremental") and _has_readings_input(settings)
        ):
            raise ConfigError("by_landing_date is for incremental flows over readings")
        name = re.sub(r"\s+", "-", config.text(settings.get("name", "flow"), "name"))
        input_table = config.validate_choice(
            settings.get("input", "envelopes"), INPUT_TABLES, "input"
        )
        uses_mapping = input_table == "foreign_messages" or "mapping" in settings
        return cls(
            config.validate_folder_name(name, "name"),
            input_table,
            (
                config.validate_folder_name(settings["source_topic"], "source_topic")
                if "source_topic" in settings
                else None
            ),
            config.names(settings.get("topics", []), "topics"),
            (
                vendor_json.mappings_from_config(
                    *config.require_keys(settings, "mapping")
                )
                if uses_mapping
                else []
            ),
            tuple(steps),
            settings,
        )

    def run(self, df: DataFrame, out: Output) -> DataFrame:
        """Apply all steps and return the result. If `df` has a `reason` column, invalid rows are split off first."""
        self._check(df.sparkSession, on_stream=out.state is not None)
        return self._through(
            self.steps, out.accept(df) if "reason" in df.columns else df, out
        )

    def run_stored(self, workspace: Workspace, data_dir: str) -> DataFrame | None:
        """Run the flow in batch over its stored input in time order, and return the derived readings, if any.

        Leading sink steps append each new delivery. From the first non-sink step onward, results are recomputed
        from all deliveries so far and overwrite earlier results. To support this, the workspace persists the samples
        decoded from messages. It also persists landed readings if `keep_input` is set, for source files that will be
        moved or deleted. An incremental flow persists every step's result instead, and its steps cannot change later.
        """
        self._check(workspace.spark, on_stream=False)
        if self.settings.get("incremental"):
            return self._run_incrementally(workspace, data_dir)
        if self.source_topic:
            topic = workspace.topic(self.source_topic)
            if not isinstance(topic, FolderTopic):
                raise ConfigError("a Kafka topic can only be read as a stream")
            out = workspace.output(self.name, [topic.path], self.settings)
            return self._through(
                self.steps,
                self._readings(messages.deduplicate_messages(topic.read()), out),
                out,
            )

        leading_sinks = tuple(
            takewhile(lambda step: isinstance(step[-1], SinkStep), self.steps)
        )
        remaining_steps = self.steps[len(leading_sinks) :]
        staging_table = workspace.table(f"{self.name}_input")
        persist_input = remaining_steps and (
            self.settings.get("keep_input") or not _has_readings_input(self.settings)
        )

        def append_delivery(df: DataFrame, out: Output) -> None:
            readings = self._delivered(df, out)
            self._through(leading_sinks, readings, out)
            if persist_input:
                staging_table.write(readings, out.load)

        if leading_sinks or persist_input:
            load_new_files(
                workspace, self.name, data_dir, self.input_table, append_delivery
            )
        if not remaining_steps:
            return None
        if persist_input:
            return self._through(
                remaining_steps,
                staging_table.read(),
                workspace.output(self.name, [], (self.settings, staging_table.loads())),
            )
        out = workspace.output(
            self.name, landed.paths(data_dir, "readings"), self.settings
        )
        return self._through(
            remaining_steps, landed.readings(workspace.spark, data_dir), out
        )

    def component(self, workspace: Workspace, data_dir: str) -> Component:
        """Build a streaming component that processes the flow's input in arrival order.

        State is keyed by step name and position, so a step that is moved starts with empty state.
        """
        self._check(workspace.spark, on_stream=True)
        message_steps = [
            step for step in self.steps if isinstance(step[-1], MessageStep)
        ]

        def process_batch(df: DataFrame, out: Output) -> None:
            readings = self._readings(df, out, message_steps)
            self._through(self.steps[len(message_steps) :], readings, out)

        if self.source_topic:
            return consumer(
                self.name, workspace.topic(self.source_topic).stream(), process_batch
            )
        source = landed.stream(workspace.spark, data_dir, self.input_table)
        return (Component if _has_readings_input(self.settings) else consumer)(
            self.name, source, process_batch
        )

    def _run_incrementally(
        self, workspace: Workspace, data_dir: str
    ) -> DataFrame | None:
        def process_delivery(df: DataFrame, out: Output) -> None:
            revision = Revision.of_input(
                self._delivered(df, out), *self._journal_after(0, out)
            )
            for number, name, step in self.steps:
                with self._running(number, name, out) as step_out:
                    if not isinstance(step, SinkStep):
                        revision.save_anchors()
                    if isinstance(step, RestatableStep):
                        journal, load = self._journal_after(number, out)
                        if not journal.has(load):
                            journal.write(
                                step.restate(revision, journal, step_out), load
                            )
                        revision = Revision(journal, load, is_derived=True)
                    elif step.revise:
                        step.revise(revision, step_out)
                    else:
                        step(revision.added, step_out)

        entries = zip(self.settings["steps"], self.steps)
        step_signature = [
            [name, step.table] if isinstance(step, SinkStep) else entry
            for entry, (_, name, step) in entries
        ]
        workspace.pin(
            f"intake/{self.name}/steps",
            json.dumps(step_signature, sort_keys=True),
            "results of other steps",
        )
        if self.settings.get("by_landing_date"):
            load_by_landing_date(workspace, self.name, data_dir, process_delivery)
        else:
            load_new_files(
                workspace, self.name, data_dir, self.input_table, process_delivery
            )
        last_restatable_number = max(
            (
                number
                for number, _, step in self.steps
                if isinstance(step, RestatableStep)
            ),
            default=None,
        )
        return (
            last_restatable_number
            and self._journal_after(
                last_restatable_number, workspace.output(self.name, [])
            )[0].read()
        )

    def _journal_after(self, number: int, out: Output) -> tuple[Journal, Load]:
        """Return the journal and load for a step's output, reusing the next step's table if it is a table sink."""
        table = f"{self.name}_step{number}"
        part_name = str(number)
        for next_number, name, step in self.steps[number : number + 1]:
            if isinstance(step, SinkStep) and step.table:
                table = step.table
                part_name = f"{next_number}-{name}"
        load = out.part(part_name).load
        return Journal(out.workspace, table, load.writer), load

    def _delivered(self, df: DataFrame, out: Output) -> DataFrame:
        return self._readings(
            (
                df
                if _has_readings_input(self.settings)
                else messages.deduplicate_messages(df)
            ),
            out,
        )

    def _check(self, spark: SparkSession, on_stream: bool) -> None:
        for number, _, step in self.steps:
            try:
                if isinstance(step, ValidatedStep):
                    step.check(spark, on_stream)
            except ConfigError as error:
                raise ConfigError(f"step {number}: {error}") from error

    def _readings(
        self, df: DataFrame, out: Output, message_steps: Sequence[NumberedStep] = ()
    ) -> DataFrame:
        if _has_readings_input(self.settings):
            return clean_readings(df).select(*READING_COLUMNS)
        df = self._through(
            message_steps,
            df.filter(F.col("topic").isin(*self.topics)) if self.topics else df,
            out,
        )
        if self.mappings:
            return vendor_json.to_ordered_readings(
                out.accept(vendor_json.extract(df, self.mappings))
            )
        return out.accept(envelopes.decode(df))

    def _through(
        self, steps: Sequence[NumberedStep], df: DataFrame, out: Output
    ) -> DataFrame:
        """Apply `steps` in order, materializing each result before the next step runs.

        This avoids recomputation when later steps read a result repeatedly, and attributes failures to the right step.
        """
        for number, name, step in steps:
            with self._running(number, name, out) as step_out:
                if (result := step(df, step_out)) is not df:
                    df, out = materialize(result), replace(out, is_derived=True)
        return df

    @contextmanager
    def _running(self, number: int, name: str, out: Output) -> Iterator[Output]:
        try:
            yield out.part(f"{number}-{name}")
        except Exception as error:
            raise StepFailed(
                f"step {number} ({name}) of flow {self.name!r} failed: {error}"
            ) from error


def _supports_incremental_updates(
    step: Step, preceding_steps: Sequence[NumberedStep]
) -> bool:
    """Return whether `step` can run in an incremental flow. Any sink can consume the flow's append-only input."""
    if isinstance(step, SinkStep):
        return bool(step.revise) or not any(
            isinstance(other, RestatableStep) for *_, other in preceding_steps
        )
    return isinstance(step, (RestatableStep, ObserverStep))


def _has_readings_input(settings: Settings) -> bool:
    return settings.get("input") == "readings" and "source_topic" not in settings
