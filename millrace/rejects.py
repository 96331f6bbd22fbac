"""Row-level validation results, used to report invalid input without failing the job.

A source returns valid and invalid rows in one DataFrame, so the input is parsed only once. Valid rows have a null
`reason`. Invalid rows have a rejection `reason` and keep the offending input in `payload`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Quarantine table schema. `seq` is the input record's ID; `sensor`, `pos` and `detail` locate the error within it.
# `raw` holds the original bytes of a non-text record. If `partition_no` is set, `seq` is an offset in that partition.
REJECT_COLUMN_TYPES = {
    "seq": "bigint",
    "topic": "string",
    "partition_no": "int",
    "device_id": "string",
    "sensor": "string",
    "pos": "int",
    "reason": "string",
    "detail": "string",
    "payload": "string",
    "raw": "binary",
}


def verdict(reason: Column, payload: Column) -> list[Column]:
    """Return the `reason` and `payload` validation columns. `payload` is null for valid rows."""
    return [
        reason.alias("reason"),
        F.when(reason.isNotNull(), payload).alias("payload"),
    ]


def accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("reason").isNull()).drop(
        "reason", "payload", "raw"
    )


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the invalid rows, conformed to the quarantine schema."""
    columns = (
        (F.col(name) if name in validated_df.columns else F.lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in REJECT_COLUMN_TYPES.items()
    )
    return validated_df.filter(F.col("reason").isNotNull()).select(*columns)


def reject_where(
    validated_df: DataFrame, condition: Column, reason: str, payload: Column
) -> DataFrame:
    """Mark valid rows matching `condition` as rejected. Rows that were already rejected keep their reason."""
    should_reject = F.col("reason").isNull() & condition
    return validated_df.withColumns(
        {
            "reason": F.when(should_reject, reason).otherwise(F.col("reason")),
            "payload": F.when(should_reject, payload).otherwise(F.col("payload")),
        }
    )
