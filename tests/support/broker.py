"""A file-backed fake Kafka broker that lets tests simulate lag on individual partitions."""

import uuid

import pyarrow as pa
import pyarrow.parquet as pq

from millrace.files import escape_glob
from millrace.sinks.topics import KafkaTopic
from millrace.sinks.workspace import Workspace
from tests.support.landing import create_arrow_table, at, local

RECORD_SCHEMA = """key binary, value binary, topic string, partition int, offset long, timestamp timestamp,
    headers array<struct<key: string, value: binary>>"""


class FakeKafkaWorkspace(Workspace):
    """Workspace that buffers records for each (topic, partition) in `lagging` until `catch_up` publishes them."""

    def __init__(self, spark, root, partitions):
        super().__init__(spark, root)
        self.partitions = partitions
        self.lagging: dict[tuple[str, int], list[pa.Table]] = {}
        self.sent = []

    def topic(self, name):
        broker = self

        class FakeKafkaTopic(KafkaTopic):
            def _send(self, records_df):
                broker._append(records_df.toArrow().to_pylist())

            def _records(self):
                return self.spark.readStream.schema(RECORD_SCHEMA).parquet(
                    escape_glob(str(broker._folder(name)))
                )

        return FakeKafkaTopic(self.spark, name, {}, self.partitions)

    def catch_up(self, topic, partition):
        for batch in self.lagging.pop((topic, partition)):
            self._reveal(topic, batch)

    def _append(self, records):
        log_records = [
            record | {"offset": offset, "timestamp": at(0)}
            for offset, record in enumerate(records, len(self.sent))
        ]
        self.sent += log_records
        for topic_partition in {
            (record["topic"], record["partition"]) for record in log_records
        }:
            batch = create_arrow_table(
                [
                    row
                    for row in log_records
                    if (row["topic"], row["partition"]) == topic_partition
                ],
                RECORD_SCHEMA,
            )
            if topic_partition in self.lagging:
                self.lagging[topic_partition].append(batch)
            else:
                self._reveal(topic_partition[0], batch)

    def _reveal(self, topic, batch):
        pq.write_table(batch, self._folder(topic) / f"{uuid.uuid4().hex}.parquet")

    def _folder(self, topic):
        topic_dir = local(self.root) / "broker" / topic
        topic_dir.mkdir(parents=True, exist_ok=True)
        return topic_dir
