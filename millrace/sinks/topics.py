"""Topics that connect components, backed by a folder or by Kafka (requires the Spark Kafka connector)."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.files import escape_glob
from millrace.sinks.tables import Load, Table
from millrace.sources import landed

ID_HEADER = "msg_id"
WRITER_HEADER = "writer"
# Header and column set only on watermarks: the number of partitions the watermark was sent to.
WATERMARK_COPIES = "mark_copies"
_PARTITION_BITS, _OFFSET_BITS = 9, 12


class Topic(Protocol):
    carries_marks: bool

    def publish(
        self, messages: DataFrame, load: Load, watermark: int | None = None
    ) -> None:
        """Publish rows of `msg_id`, `msg_key` and `payload`. An optional `topic` column routes each row to that topic.

        A `watermark` signals that the writer has sent all of its messages up to that id.
        """

    def stream(self) -> DataFrame:
        """Stream all messages, starting from the earliest. Delivery is at least once."""

    def stream_with_marks(self) -> DataFrame:
        """Like `stream`, but also include each row's `writer` and the watermark rows, flagged by `is_mark`."""


class FolderTopic(Table):
    """A topic stored as a table, partitioned by load and destination topic."""

    carries_marks = True

    def __init__(self, spark: SparkSession, path: str, name: str):
        super().__init__(spark, path, partition_by=["route"])
        self._name = name

    def publish(
        self, messages: DataFrame, load: Load, watermark: int | None = None
    ) -> None:
        df = _with_default_topic(messages, self._name).select(
            "msg_id", "topic", "msg_key", "payload", F.lit(False)
        )
        if watermark is not None:
            watermark_columns = map(F.lit, (watermark, self._name, None, None, True))
            df = df.union(
                df.sparkSession.range(1, numPartitions=1).select(*watermark_columns)
            )
        metadata_columns = {
            "writer": F.lit(load.writer),
            "landed_at": F.current_timestamp(),
            "route": F.col("topic"),
        }
        self.write(
            df.toDF(*df.columns[:-1], "is_mark").withColumns(metadata_columns), load
        )

    def read(self) -> DataFrame:
        return _drop_watermarks(super().read().drop("route"))

    def stream(self) -> DataFrame:
        return _drop_watermarks(self.stream_with_marks())

    def stream_with_marks(self) -> DataFrame:
        schema = f"{landed.MESSAGE_SCHEMA}, writer string, is_mark boolean"
        return self.spark.readStream.schema(schema).parquet(
            f"{escape_glob(self.path)}/load=*/route=*"
        )

    def _save(self, df: DataFrame, folder: str) -> None:
        """Publish a load's files atomically via a staging folder, so consumers cannot see messages out of order."""
        staging_folder = f"{self.path}/_pending-{uuid.uuid4().hex}"
        super()._save(df, staging_folder)
        self._files.rename(staging_folder, folder)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. `options` are passed to the Spark Kafka connector, such as `kafka.bootstrap.servers`.

    A replayed batch is sent again. Its messages keep their ids in a header, so consumers can deduplicate them.

    Kafka guarantees ordering only within a partition, so a watermark must be sent to every partition after its
    messages. This requires setting `partitions` to the number of partitions to use, all of which must exist.
    """

    spark: SparkSession
    name: str
    options: Mapping[str, str]
    partitions: int | None = None

    @property
    def carries_marks(self) -> bool:
        return self.partitions is not None

    def publish(
        self, messages: DataFrame, load: Load, watermark: int | None = None
    ) -> None:
        self._send(
            to_kafka(
                _with_default_topic(messages, self.name), load.writer, self.partitions
            )
        )
        if watermark is not None and self.carries_marks:
            headers = _build_headers(
                {
                    ID_HEADER: watermark,
                    WRITER_HEADER: load.writer,
                    WATERMARK_COPIES: self.partitions,
                }
            )
            fields = {"topic": F.lit(self.name), "value": F.lit(""), "headers": headers}
            partition_ids_df = messages.sparkSession.range(
                self.partitions, numPartitions=1
            )
            self._send(
                partition_ids_df.select(
                    F.col("id").cast("int").alias("partition")
                ).withColumns(fields)
            )

    def stream(self) -> DataFrame:
        return _drop_watermarks(self.stream_with_marks())

    def stream_with_marks(self) -> DataFrame:
        return from_kafka(self._records())

    def _send(self, records: DataFrame) -> None:
        records.write.format("kafka").options(**self.options).save()

    def _records(self) -> DataFrame:
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self.options,
        }
        return self.spark.readStream.format("kafka").options(**options).load()


def to_kafka(
    messages: DataFrame, writer: str = "", num_partitions: int | None = None
) -> DataFrame:
    """Convert messages to Kafka records. Kafka preserves order per key and producer, so one task sends each key.

    Messages without a key need no ordering and are spread across all tasks. If `num_partitions` is given, keys are
    hash-partitioned across that many Kafka partitions. Otherwise Kafka's partitioner assigns them.
    """
    partition_keys = "msg_key", F.when(F.col("msg_key").isNull(), F.col("msg_id"))
    headers = _build_headers({ID_HEADER: F.col("msg_id"), WRITER_HEADER: writer})
    fields = {"key": F.col("msg_key"), "value": F.col("payload"), "headers": headers}
    if num_partitions:
        fields["partition"] = F.pmod(F.xxhash64(*partition_keys), num_partitions).cast(
            "int"
        )
    sorted_df = messages.repartition("topic", *partition_keys).sortWithinPartitions(
        "msg_id"
    )
    return sorted_df.select(
        "topic", *(field.alias(name) for name, field in fields.items())
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages and watermarks. Each copy of a watermark keeps its `partition_no`.

    Records from external producers have no id header, so they keep `partition_no` and `record_offset` to identify
    them uniquely. Offsets are not ordered across partitions, so their id is derived from the record timestamp, with
    the low bits of the partition and offset breaking ties within a millisecond.
    """
    header_id, watermark_copies = (
        _get_header(key).try_cast("bigint") for key in (ID_HEADER, WATERMARK_COPIES)
    )
    is_watermark = header_id.isNotNull() & watermark_copies.isNotNull()
    fallback_id = F.unix_millis("timestamp")
    for name, bits in (("partition", _PARTITION_BITS), ("offset", _OFFSET_BITS)):
        fallback_id = F.shiftleft(fallback_id, bits) + F.col(name) % 2**bits
    return records.select(
        F.coalesce(header_id, fallback_id).alias("msg_id"),
        "topic",
        F.when(header_id.isNull() | is_watermark, F.col("partition")).alias(
            "partition_no"
        ),
        F.when(header_id.isNull(), F.col("offset")).alias("record_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("landed_at"),
        F.coalesce(_get_header(WRITER_HEADER), F.lit("")).alias("writer"),
        is_watermark.alias("is_mark"),
        watermark_copies.alias(WATERMARK_COPIES),
    )


def _build_headers(values: Mapping[str, Column | str | int]) -> Column:
    binary_values = {
        key: F.lit(value).cast("string").cast("binary") for key, value in values.items()
    }
    return F.array(
        *(
            F.struct(F.lit(key).alias("key"), value.alias("value"))
            for key, value in binary_values.items()
        )
    )


def _get_header(key: str) -> Column:
    return F.get(F.filter("headers", lambda header: header["key"] == key), 0)[
        "value"
    ].cast("string")


def _drop_watermarks(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("is_mark").eqNullSafe(True)).drop(
        "writer", "is_mark", WATERMARK_COPIES
    )


def _with_default_topic(messages: DataFrame, default_topic: str) -> DataFrame:
    return (
        messages
        if "topic" in messages.columns
        else messages.withColumn("topic", F.lit(default_topic))
    )
