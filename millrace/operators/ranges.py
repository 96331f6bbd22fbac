"""Half-open time ranges `[start, end)` per device. A null `end` means the range is unbounded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.ordering import Ordering, ScanFrame, max_scan, total
from millrace.session import materialize

_MAX_TIMESTAMP_MICROS = 2**63 - 1


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Transitively merge each device's overlapping or adjacent ranges. `n_ranges` is the number of ranges merged."""
    end = F.max(F.coalesce(F.unix_micros("end"), F.lit(_MAX_TIMESTAMP_MICROS))).alias(
        "end"
    )
    df = materialize(
        ranges.groupBy("device_id", "start").agg(end, F.count("*").alias("n_ranges"))
    )
    ordering = Ordering(df, ["device_id"], ["start"])
    df = ordering.scan(df, covered_until=max_scan(F.col("end"), ScanFrame.BEFORE))
    starts_after_gap = (F.unix_micros("start") > F.col("covered_until")).eqNullSafe(
        True
    )
    grouped = ordering.scan_derived(
        df, gaps=total(starts_after_gap.cast("int"))
    ).groupBy("device_id", "gaps")
    merged_end = F.timestamp_micros(
        F.nullif(F.max("end"), F.lit(_MAX_TIMESTAMP_MICROS))
    ).alias("end")
    return grouped.agg(
        F.min("start").alias("start"), merged_end, F.sum("n_ranges").alias("n_ranges")
    ).drop("gaps")
