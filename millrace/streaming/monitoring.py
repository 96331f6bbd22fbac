"""Streaming monitoring views. All are aggregations, so each task pre-aggregates its rows before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import HOUR, floor_timestamp
from millrace.operators.relational import with_columns_evaluated_once, union_all
from millrace.readings import SERIES_KEY, filter_numeric
from millrace.sources import envelopes


def aggregate_tumbling_windows(
    readings: DataFrame, width: str, watermark_delay: str
) -> DataFrame:
    """Compute the count, mean, min and max per series and clock-aligned window, for append mode.

    A window is emitted and evicted from state once any series is `watermark_delay` past its end. Samples that
    arrive for it after that are dropped.
    """
    return (
        filter_numeric(readings)
        .withWatermark("ts", watermark_delay)
        .groupBy(*SERIES_KEY, F.window("ts", width))
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("v_mean"),
            F.min("value").alias("v_min"),
            F.max("value").alias("v_max"),
        )
        .select(
            *SERIES_KEY,
            F.col("window.start").alias("window_start"),
            "n",
            "v_mean",
            "v_min",
            "v_max"
        )
    )


def get_latest_values(readings: DataFrame) -> DataFrame:
    """Return each series' latest sample by event time and its sample count `n_seen`, for update mode."""
    latest = F.max(F.struct("ts", "seq", "value", "value_raw")).alias("newest")
    return (
        readings.groupBy(*SERIES_KEY)
        .agg(latest, F.count("*").alias("n_seen"))
        .select(*SERIES_KEY, "newest.*", "n_seen")
    )


def compute_ingest_counts(deliveries: DataFrame, new_messages: DataFrame) -> DataFrame:
    """Count one load's `deliveries` by outcome, per topic and hour. Those not in `new_messages` are duplicates."""
    keys = ["topic", floor_timestamp("landed_at", HOUR).alias("hour_start")]
    is_valid = F.col("fault").isNull()
    data = F.col("data")
    message_counts = with_columns_evaluated_once(
        envelopes.parse_envelopes(new_messages),
        samples=F.when(is_valid, envelopes.sample_count(data)).otherwise(0),
        elements=F.when(is_valid, envelopes.element_count(data)).otherwise(0),
    )
    combined = union_all(
        [deliveries.select(*keys), message_counts.select(*keys, "samples", "elements")]
    )
    n_received = F.count_if(F.col("samples").isNull())
    return combined.groupBy("topic", "hour_start").agg(
        n_received.alias("n_received"),
        (n_received - F.count("samples")).alias("n_repeated"),
        F.count_if(F.col("samples") > 0).alias("n_usable"),
        F.count_if(F.col("samples") == 0).alias("n_rejected"),
        F.sum("samples").alias("n_samples"),
        F.sum(F.col("elements") - F.col("samples")).alias("n_bad_samples"),
    )
