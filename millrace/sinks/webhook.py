"""Webhook sink with at-least-once delivery.

Tasks post in parallel, and a retried task posts again. Every delivery therefore has a stable id that
the receiver can use to deduplicate.
"""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass, replace
from queue import SimpleQueue
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from millrace import config
from millrace.functions import json_values as J
from millrace.operators.relational import with_columns_evaluated_once, union_all
from millrace.session import materialize
from millrace.sinks.envelopes import envelope_text
from millrace.sinks.http import HttpSender
from millrace.sinks.tables import Load
from millrace.sinks.workspace import Output, Workspace

DELIVERY_LOG_TABLE = "deliveries"
RETRY_LOG_TABLE = "redeliveries"
OPTIONS = ("url", "folder", "sender", "in_flight", "attempts")
PostFn = Callable[[str, str], None]


class WebhookClient(Protocol):
    def connect(self) -> AbstractContextManager[PostFn]:
        """Yield a function of (delivery id, body) that raises if the delivery fails. It is never called concurrently.

        Each task opens `in_flight` connections if the client has that attribute, and one otherwise.
        """


@dataclass(frozen=True)
class FolderSender:
    """Writes deliveries to `folder` as JSON lines of `delivery_id` and `body`, for dry runs and file exports."""

    folder: str


Sender = WebhookClient | FolderSender


def sender_from_config(settings: Mapping[str, Any]) -> Callable[[str], Sender]:
    """Parse a `folder` name, a `sender` instance, or a `url` with optional `in_flight` and `attempts`.

    Returns a factory that takes the workspace root and returns the sender.
    """
    config.require_keys(settings)
    if "sender" in settings:
        return lambda _: settings["sender"]
    if "folder" in settings:
        folder = config.validate_folder_name(settings["folder"], "folder")
        return lambda root: FolderSender(f"{root}/{folder}")
    url = config.text(*config.require_keys(settings, "url"), "url")
    if not url.startswith(("http://", "https://")):
        raise config.ConfigError(
            f"url must start with http:// or https://, got {url!r}"
        )
    limits = {
        name: config.count(settings[name], name)
        for name in ("in_flight", "attempts")
        if name in settings
    }
    return lambda _: HttpSender(url, **limits)


def with_nested_body(messages: DataFrame) -> DataFrame:
    """Add a `body` with the payload's `data` and `metadata` unchanged, or a `reason` if the payload is invalid."""
    document = F.col("document")
    payload = F.col("payload")
    data, metadata = (
        J.get_field_json(payload, document, key) for key in ("data", "metadata")
    )
    parsed_df = with_columns_evaluated_once(messages, document=J.parse_json(payload))
    parsed_df = with_columns_evaluated_once(parsed_df, data=data, metadata=metadata)
    has_required_keys = F.col("data").isNotNull() & F.col("metadata").isNotNull()
    return parsed_df.select(
        *messages.columns,
        F.when(
            has_required_keys, envelope_text(F.col("metadata"), F.col("data"))
        ).alias("body"),
        F.when(document.isNull(), "bad_json")
        .when(~has_required_keys, "missing_key")
        .alias("reason"),
    )


def with_plain_body(messages: DataFrame) -> DataFrame:
    """Like `with_nested_body`, but for messages without an envelope: the body is the entire payload."""
    return messages.withColumns(
        {"body": F.col("payload"), "reason": F.when(F.col("payload").isNull(), "empty")}
    )


def quoted_body(metadata: Column, data: Column) -> Column:
    """Build a body with `metadata` and `data` as JSON-encoded strings, for receivers that accept only flat objects."""
    return envelope_text(J.to_json_string(metadata), J.to_json_string(data))


def deliver(deliveries: DataFrame, sender: Sender) -> DataFrame:
    """Post each non-null `body` with its `delivery_id`, and add an `error` column that is null unless the post failed.

    A failure does not block other deliveries. Bodies are posted every time the result is evaluated, so write it to a
    table once and read it back from there. With a `FolderSender`, Spark's own writer writes the output eagerly.
    """
    if isinstance(sender, FolderSender):
        deliveries = materialize(deliveries)
        deliveries.select("delivery_id", "body").dropna().write.json(
            sender.folder, mode="append"
        )
        return deliveries.withColumn("error", F.lit(None).cast("string"))

    schema = StructType([*deliveries.schema, StructField("error", StringType())])
    return deliveries.mapInArrow(lambda batches: post_batches(batches, sender), schema)


def post_batches(
    batches: Iterator[pa.RecordBatch], client: WebhookClient
) -> Iterator[pa.RecordBatch]:
    """Post one partition's batches for `deliver`, using a connection pool so a slow request does not block others.

    Deliveries start in order, but may arrive out of order when more than one is in flight.
    """
    n_connections = getattr(client, "in_flight", 1)
    connection_pool = SimpleQueue()

    def try_post(delivery_id: str, body: str | None) -> str | None:
        post = connection_pool.get()
        try:
            if body is not None:
                post(delivery_id, body)
        except Exception as error:
            return repr(error)
        finally:
            connection_pool.put(post)
        return None

    with ExitStack() as stack, ThreadPoolExecutor(n_connections) as executor:
        for _ in range(n_connections):
            connection_pool.put(stack.enter_context(client.connect()))
        for batch in batches:
            errors = executor.map(
                try_post, batch["delivery_id"].to_pylist(), batch["body"].to_pylist()
            )
            yield batch.append_column("error", pa.array(errors, pa.string()))


def deliver_new(deliveries: DataFrame, sender: Sender, output: Output) -> None:
    """Post deliveries once per load and append the results to `DELIVERY_LOG_TABLE`.

    A complete load repeats the rows of its writer's earlier loads, so ids that were already delivered are skipped.
    """
    log_table = output.workspace.table(DELIVERY_LOG_TABLE)
    load = replace(output.load, complete=False)
    if log_table.has(load):
        return
    if output.load.complete and log_table.loads(load.writer):
        delivered_df = attempts(output.workspace, load.writer).filter(
            F.col("error").isNull()
        )
        deliveries = deliveries.join(delivered_df, "delivery_id", "left_anti")
    log_table.write(deliver(deliveries, sender), load)


def get_failed_deliveries(log_df: DataFrame) -> DataFrame:
    """Return the deliveries in a `deliver` log that have no successful attempt, ready to be retried."""
    succeeded_df = log_df.filter(F.col("error").isNull()).select("delivery_id")
    failed_df = (
        log_df.dropna(subset=["error", "body"]).select("delivery_id", "body").distinct()
    )
    return failed_df.join(succeeded_df, "delivery_id", "left_anti")


def attempts(workspace: Workspace, writer: str) -> DataFrame:
    """Return `delivery_id`, `error` and `retry` for each attempt logged by `writer`. Only retry 0 has a `body`."""
    log_table = workspace.table(DELIVERY_LOG_TABLE)
    retry_table = workspace.table(RETRY_LOG_TABLE)
    initial_df = (
        log_table.read(log_table.loads(writer))
        .dropna(subset="body")
        .select("delivery_id", "body", "error")
    )
    retry_dfs = (
        [retry_table.read(loads)] if (loads := retry_table.loads(writer)) else []
    )
    return union_all([initial_df.withColumn("retry", F.lit(0)), *retry_dfs])


def retry_failed(workspace: Workspace, writer: str, sender: Sender) -> DataFrame:
    """Retry each of the writer's failed deliveries once, reusing its original id.

    Returns `delivery_id`, `n_attempts`, `delivered` and `last_error` for every delivery that has ever failed. The
    attempts are appended to `RETRY_LOG_TABLE` without their bodies. `DELIVERY_LOG_TABLE` is only read, so the writer
    can keep running concurrently.
    """
    retry_table = workspace.table(RETRY_LOG_TABLE)
    retry_number = len(retry_table.loads(writer)) + 1
    results_df = deliver(get_failed_deliveries(attempts(workspace, writer)), sender)
    retry_table.write(
        results_df.select("delivery_id", "error", F.lit(retry_number).alias("retry")),
        Load(writer, f"retry{retry_number}"),
    )

    has_error = F.col("error").isNotNull()
    return (
        attempts(workspace, writer)
        .groupBy("delivery_id")
        .agg(
            F.count("*").alias("n_attempts"),
            F.bool_or(~has_error).alias("delivered"),
            F.max_by("error", F.when(has_error, F.col("retry"))).alias("last_error"),
        )
        .dropna(subset="last_error")
    )
