"""Components: named streaming queries that can be started, stopped and restarted independently."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace import config
from millrace.intake import Handler, unseen
from millrace.session import materialize
from millrace.sinks.tables import Load
from millrace.sinks.workspace import Output, Workspace
from millrace.sources.messages import deduplicate_messages
from millrace.streaming.backlog import split_into_loads
from millrace.streaming.state import StateStore


@dataclass(frozen=True)
class Component:
    """A streaming `source` and a handler that writes its rows to a workspace, one load at a time.

    A load is a micro-batch or, for a large micro-batch, one range of its `arrival` column. Replays are idempotent:
    they complete the missing writes and skip the rest.
    """

    name: str
    source: DataFrame
    handle: Handler
    arrival: str | None = "seq"
    output_mode: str = "append"

    def start(self, workspace: Workspace, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. `30 seconds`), or with `availableNow` if omitted."""
        checkpoint = f"{workspace.root}/checkpoints/{config.validate_folder_name(self.name, 'a component name')}"
        saved_state: dict[int, list[str]] = {}

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            # Batch ids restart at 0 with a new checkpoint, so the query id prevents collisions with earlier loads.
            query_id = json.loads(workspace.files.read_text(f"{checkpoint}/metadata"))[
                "id"
            ][:8]
            if workspace.files.exists(f"{checkpoint}/state"):
                # Spark commits its state store while computing the batch, so compute it fully and exactly once.
                batch = materialize(batch)
            with _enable_adaptive_execution(batch.sparkSession):
                for load_id, load_df in split_into_loads(
                    batch, batch_id, self.arrival, f"{checkpoint}/backlog"
                ):
                    state = StateStore(
                        batch.sparkSession,
                        f"{checkpoint}/carried",
                        load_id,
                        saved_state,
                    )
                    self.handle(
                        load_df,
                        Output(
                            workspace, Load(self.name, f"{query_id}-{load_id}"), state
                        ),
                    )
                    state.drop_outdated()

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.source.writeStream.outputMode(self.output_mode)
            .foreachBatch(write_batch)
            .trigger(**trigger)
            .start(checkpointLocation=checkpoint)
        )


def consumer(
    name: str, deliveries: DataFrame, handle: Handler, id_column: str = "msg_id"
) -> Component:
    """Build a component that passes each message to `handle` once, however often or late it is redelivered."""

    def handle_new_messages(batch: DataFrame, output: Output) -> None:
        with unseen(batch, id_column, output) as new_messages:
            handle(deduplicate_messages(new_messages, scan=batch), output)

    return Component(name, deliveries, handle_new_messages, id_column)


def run_available_now(workspace: Workspace, *components: Component) -> None:
    """Run components concurrently until each has processed its currently available input."""
    with _running(workspace, components, every=None) as queries:
        for query in queries:
            query.awaitTermination()


def run_continuously(workspace: Workspace, every: str, *components: Component) -> None:
    """Run components concurrently with trigger interval `every` until any of them terminates."""
    workspace.spark.streams.resetTerminated()
    with _running(workspace, components, every):
        workspace.spark.streams.awaitAnyTermination()


@contextmanager
def _running(
    workspace: Workspace, components: Sequence[Component], every: str | None
) -> Iterator[list[StreamingQuery]]:
    queries = []
    try:
        for component in components:
            queries.append(component.start(workspace, every))
        yield queries
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _enable_adaptive_execution(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable AQE. Stateful streams disable it, but `foreachBatch` queries rely on its skew handling."""
    conf_key = "spark.sql.adaptive.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)
