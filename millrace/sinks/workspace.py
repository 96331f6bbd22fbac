"""The output directory of a job or a whole deployment:

    tables/<name>/       result tables
    topics/<name>/       published messages
    quarantine/          rejected input from all writers, with rejection reasons
    reports/             metrics per writer and load, as JSON
    checkpoints/<name>/  progress and state of each stream
    intake/<name>/       the files and rows that each batch job has ingested

Rerunning a job on the same directory resumes it.
"""

import hashlib
import json
import logging
import secrets
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import rejects
from millrace.config import ConfigError
from millrace.files import Files
from millrace.session import materialize, new_work_dir, run_concurrently
from millrace.sinks.tables import KeyedTable, Load, Table
from millrace.sinks.topics import FolderTopic, KafkaTopic, Topic
from millrace.streaming.state import StateStore

log = logging.getLogger(__name__)

REPORT_SCHEMA = "writer string, load string, figures map<string, string>"
_HASH_ITERATIONS = 600_000


class Workspace:
    """Without a `root`, a new folder below `spark.checkpoint.dir`. With `kafka` options, topics go to Kafka.

    Readers that must wait for several writers of such a topic need `kafka_partitions`, the number that writers use.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        kafka: Mapping[str, str] | None = None,
        kafka_partitions: int | None = None,
    ):
        if kafka_partitions is not None and kafka_partitions < 1:
            raise ConfigError("a Kafka topic has at least one partition")
        self.spark = spark
        root = root or new_work_dir(spark)
        self.files = Files(spark, root)
        self.root = self.files.qualified(root)
        self._kafka = kafka
        self._kafka_partitions = kafka_partitions

    def table(
        self, name: str, partition_by: Sequence[str] = (), file_format: str = "parquet"
    ) -> Table:
        return Table(
            self.spark, f"{self.root}/tables/{name}", partition_by, file_format
        )

    def keyed_table(
        self,
        name: str,
        key: Sequence[str],
        version: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.root}/tables/{name}", key, version, partition_by
        )

    def topic(self, name: str) -> Topic:
        if self._kafka:
            return KafkaTopic(self.spark, name, self._kafka, self._kafka_partitions)
        return FolderTopic(self.spark, f"{self.root}/topics/{name}", name)

    def quarantine(self) -> Table:
        return Table(self.spark, f"{self.root}/quarantine")

    def reports(self) -> DataFrame:
        return self.spark.read.json(f"{self.root}/reports", REPORT_SCHEMA)

    def output(
        self, writer: str, input_paths: Sequence[str], settings: Any = None
    ) -> "Output":
        """Return the output for a batch job that computes its result from all of `input_paths`.

        A rerun with unchanged inputs and `settings` only completes the missing writes. If either changes, the
        new result replaces the old one. Stores that must retain existing data are loaded through `millrace.intake`.
        """
        fingerprints = [
            Files(self.spark, path).fingerprint(path) for path in input_paths
        ]
        key = hashlib.sha256(repr((fingerprints, settings)).encode()).hexdigest()[:16]
        return Output(self, Load(writer, key, complete=True))

    def pin_seed(self, seed: str) -> None:
        """Pin the seed on first use and reject any other, since the stored noise was generated with it."""
        self.pin("seed-check", seed, "noise that was made with another seed")

    def pin(self, name: str, value: str, conflict_description: str) -> None:
        """Pin `value` under `name` on first use, and raise `ConfigError` if a later value differs.

        `conflict_description` describes the existing data in the error message. The value may contain a secret,
        so only a salted PBKDF2 hash is stored.
        """
        path = f"{self.root}/{name}"
        stored_hash = self.files.read_text(path) if self.files.exists(path) else None
        salt = stored_hash.split()[0] if stored_hash else secrets.token_hex(16)
        value_hash = f"{salt} {hashlib.pbkdf2_hmac('sha256', value.encode(), salt.encode(), _HASH_ITERATIONS).hex()}"
        if stored_hash is None:
            self.files.write_whole(path, value_hash)
        elif stored_hash != value_hash:
            raise ConfigError(
                f"{self.root} holds {conflict_description}; use a new workspace"
            )


@dataclass(frozen=True)
class Output:
    """The write context for a single load. In a stream, `state` holds the state from earlier micro-batches.

    `mark` is a high-water mark published with the load's messages; it tells consumers which id the writer has reached.
    `is_derived` indicates that a step's input readings were produced by an upstream step.
    """

    workspace: Workspace
    load: Load
    state: StateStore | None = None
    mark: int | None = None
    is_derived: bool = False

    def part(self, name: str) -> Self:
        """Return an output for one pipeline step, with its writes and state namespaced by `name`."""
        load = replace(self.load, writer=f"{self.load.writer}.{name}")
        return replace(self, load=load, state=self.state and self.state.part(name))

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` to a table and read it back, so that downstream steps do not recompute it."""
        table = self.workspace.table(name, partition_by)
        table.write(df, self.load)
        return table.read_load(self.load)

    def publish(self, topic: str, messages: DataFrame) -> None:
        self.workspace.topic(topic).publish(messages, self.load, self.mark)

    def accept(self, validated_df: DataFrame) -> DataFrame:
        """Materialize the validated rows, quarantine the rejects, report the counts and return the accepted rows."""
        validated_df = materialize(validated_df)
        collect_counts = validated_df.groupBy("reason").count().collect
        counts = dict(
            run_concurrently(
                validated_df.sparkSession,
                collect_counts,
                lambda: self.quarantine(validated_df),
            )[0]
        )
        n_accepted = counts.pop(None, 0)
        n_rejected = sum(counts.values())
        self.report(
            {
                "received": n_accepted + n_rejected,
                "accepted": n_accepted,
                "rejected": n_rejected,
                **counts,
            }
        )
        return rejects.accepted(validated_df)

    def quarantine(self, validated_df: DataFrame) -> None:
        rejected_df = rejects.rejected(validated_df).withColumn(
            "writer", F.lit(self.load.writer)
        )
        self.workspace.quarantine().write(rejected_df.hint("rebalance"), self.load)

    def report(self, metrics: Mapping[str, Any]) -> None:
        """Log this load's metrics and persist them in the workspace."""
        writer, key = self.load.writer, self.load.key
        log.info("%s, load %s: %s", writer, key, metrics)
        record = json.dumps({"writer": writer, "load": key, "figures": metrics})
        self.workspace.files.write_text(
            f"{self.workspace.root}/reports/{writer}~{key}.json", record
        )
