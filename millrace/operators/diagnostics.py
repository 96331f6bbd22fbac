"""Profile series before billing or aggregation: deltas, gaps, state runs and data quality metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import finite_or_null, floor_div
from millrace.functions.text import ascii_lower
from millrace.functions.times import SECOND, seconds_between
from millrace.operators.ordering import (
    Ordering,
    ScanFrame,
    lead_scan,
    max_scan,
    previous,
    row_count_scan,
)
from millrace.operators.relational import prepare_lookup
from millrace.readings import SERIES_KEY, arrival_order, time_order
from millrace.session import materialize


def with_deltas(readings: DataFrame) -> DataFrame:
    """Add the forward-filled `filled_value`, and its `delta` and `rate` over the `dt_seconds` since the prior row."""
    value = F.col("value")
    ordering = Ordering(readings, SERIES_KEY, time_order(readings))
    rows = ordering.scan(readings, _value=previous(value), _ts=previous(F.col("ts")))
    filled = F.coalesce(value, "_value")
    seconds = seconds_between("_ts", "ts")
    delta = filled - F.col("_value")
    new_columns = {
        "filled_value": filled,
        "dt_seconds": seconds,
        "delta": delta,
        "rate": F.try_divide(delta, seconds),
    }
    return rows.withColumns(new_columns).drop("_value", "_ts")


def compute_health_metrics(stored_readings: DataFrame) -> DataFrame:
    """Compute data quality metrics per series. Input rows must have `landed_at` and may have a null `ts`."""
    has_timestamp = F.col("ts").isNotNull()
    rows = stored_readings.withColumn("value", finite_or_null(F.col("value")))
    rows = Ordering(rows, SERIES_KEY, arrival_order(rows)).scan(
        rows, seen=max_scan(F.col("ts"), ScanFrame.BEFORE)
    )
    per_timestamp = rows.groupBy(*SERIES_KEY, "ts").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("value").isNull()).alias("n_no_value"),
        F.count_if(F.col("ts") < F.col("seen")).alias("n_out_of_order"),
        (F.min("value") < F.max("value")).alias("conflicting"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return per_timestamp.groupBy(*SERIES_KEY).agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(has_timestamp, 0).otherwise(F.col("n"))).alias("n_no_time"),
        F.sum("n_no_value").alias("n_no_value"),
        F.sum(F.when(has_timestamp, F.col("n") - 1).otherwise(0)).alias("n_surplus"),
        F.count_if(has_timestamp & F.col("conflicting")).alias("n_conflicts"),
        F.sum("n_out_of_order").alias("n_out_of_order"),
        F.max(seconds_between("ts", "last_landed_at")).alias("max_delay_seconds"),
    )


def detect_outages(readings: DataFrame, factor: int) -> DataFrame:
    """Return the gaps between consecutive samples that exceed `factor` times the series' median sampling interval.

    The median is computed by rank because Spark's exact `median` would hold an entire series in memory.
    """
    rows = Ordering(readings, SERIES_KEY, time_order(readings)).scan(
        readings, gap_start=previous(F.col("ts"))
    )
    interval = F.unix_micros("ts") - F.unix_micros("gap_start")
    intervals = materialize(
        rows.select(*SERIES_KEY, "gap_start", interval.alias("step")).filter(
            F.col("step") > 0
        )
    )

    ranked = Ordering(intervals, SERIES_KEY, ["step", "gap_start"]).scan(
        intervals, rank=row_count_scan(), n=row_count_scan(ScanFrame.WHOLE)
    )
    medians = ranked.filter(F.col("rank") == floor_div(F.col("n") + 1, 2)).select(
        *SERIES_KEY, F.col("step").alias("usual")
    )
    return (
        intervals.join(prepare_lookup(medians), list(SERIES_KEY))
        .filter(F.col("step") > factor * F.col("usual"))
        .select(
            *SERIES_KEY,
            "gap_start",
            F.timestamp_micros(F.unix_micros("gap_start") + F.col("step")).alias(
                "gap_end"
            ),
            (F.col("step") / SECOND).alias("gap_seconds"),
            (F.col("usual") / SECOND).alias("usual_seconds"),
        )
    )


def compute_state_runs(readings: DataFrame) -> DataFrame:
    """Return one row per run of consecutive samples with the same text, ignoring case and surrounding spaces.

    A run ends where the next begins, so the last run of a series has a null `end_ts`.
    """
    state = F.col("state")
    samples = readings.withColumn("state", ascii_lower(F.trim("value_raw"))).filter(
        state != ""
    )
    ordering = Ordering(samples, SERIES_KEY, time_order(samples))
    run_starts = (
        ordering.scan(
            samples,
            before=previous(state),
            row_no=row_count_scan(),
            n_rows=row_count_scan(ScanFrame.WHOLE),
        )
        .filter(~state.eqNullSafe(F.col("before")))
        .select(*SERIES_KEY, *ordering.order, "state", "row_no", "n_rows")
    )
    runs = ordering.scan_derived(
        run_starts,
        run_no=row_count_scan(),
        end_ts=lead_scan(F.col("ts")),
        next_row=lead_scan(F.col("row_no")),
    )
    return runs.select(
        *SERIES_KEY,
        "run_no",
        "state",
        F.col("ts").alias("start_ts"),
        "end_ts",
        seconds_between("ts", "end_ts").alias("seconds"),
        (F.coalesce("next_row", F.col("n_rows") + 1) - F.col("row_no")).alias("n"),
    )
