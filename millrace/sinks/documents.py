"""Build documents for a document store, where a dot in a key would be interpreted as a path separator."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.messages import concat_lists_by_key
from millrace.operators.relational import with_columns_evaluated_once
from millrace.sinks.envelopes import build_data_json, envelope_text


def sanitize_field_name(sensor: Column) -> Column:
    return F.translate(sensor, ".", "-")


def to_documents(envelopes: DataFrame) -> DataFrame:
    """Add a `document` column to unpacked envelopes.

    Dots in sensor names are replaced with dashes, and lists whose names then collide are concatenated. Null
    metadata becomes an empty string.
    """
    sanitized_entries = F.transform(
        F.map_entries("lists"),
        lambda entry: entry.withField("key", sanitize_field_name(entry["key"])),
    )
    df = with_columns_evaluated_once(
        with_columns_evaluated_once(envelopes, lists=sanitized_entries),
        lists=concat_lists_by_key(F.col("lists")),
    )
    return df.withColumn(
        "document",
        envelope_text(
            F.coalesce("metadata", F.lit('""')), build_data_json(F.col("lists"))
        ),
    )
