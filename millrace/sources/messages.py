"""Topic messages: `msg_id` is the arrival sequence number, `msg_key` a device or gateway, and `payload` JSON text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.files import escape_glob
from millrace.operators.relational import repartition_if_few_splits
from millrace.sources import landed

# Records without a message id are identified by topic, partition and offset. `landed_at` is the record timestamp.
RECORD_SCHEMA = """
    topic string, partition_no int, record_offset bigint, msg_key string, payload string, landed_at timestamp"""


def read(
    spark: SparkSession, data_dir: str, table: str, topics: Sequence[str] | None = None
) -> DataFrame:
    """Read and deduplicate the landed messages for `topics` (all topics by default)."""
    return deduplicate_messages(
        _filter_topics(landed.read(spark, data_dir, table), topics)
    )


def stream(
    spark: SparkSession, data_dir: str, table: str, topics: Sequence[str] | None = None
) -> DataFrame:
    """Stream the messages for `topics` from the beginning. Deduplication is left to `components.consumer`."""
    return _filter_topics(landed.stream(spark, data_dir, table), topics)


def read_partitioned_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the records that external producers write to `base_dir/<topic>/<partition>/`, from the earliest offset."""
    return spark.readStream.schema(RECORD_SCHEMA).parquet(
        f"{escape_glob(base_dir)}/[^_.]*/*"
    )


def deduplicate_messages(
    messages: DataFrame, scan: DataFrame | None = None
) -> DataFrame:
    """Drop redelivered duplicates, using map-side partial aggregation. The same content under a new id is kept.

    The result is repartitioned for parallel parsing if the source `scan` has few input splits.
    """
    dedup_cols = [name for name in messages.columns if name != "landed_at"]
    return repartition_if_few_splits(
        messages.groupBy(*dedup_cols).agg(F.min("landed_at").alias("landed_at")),
        scan or messages,
    )


def stable_id() -> Column:
    """Return a deterministic message id that downstream consumers can deduplicate on."""
    return F.concat_ws("-", "msg_id", F.hex(F.xxhash64("topic", "msg_key", "payload")))


def _filter_topics(messages: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    return messages if topics is None else messages.filter(F.col("topic").isin(*topics))
