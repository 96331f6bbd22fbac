"""Measure the error between anonymized values and the originals."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.bins import bin_index
from millrace.functions.numbers import floor_div
from millrace.operators.windows import with_row_numbers
from millrace.readings import SERIES_KEY, filter_numeric


def estimate_after_clamping(low: float, high: float) -> Column:
    return F.least(F.greatest("value", F.lit(low)), F.lit(high))


def estimate_after_thinning(stride: int) -> Column:
    """Forward-fill the values retained by thinning. Rows before the first retained sample are null."""
    fill_window = Window.partitionBy(*SERIES_KEY, floor_div(F.col("row_no"), stride))
    return F.max(F.when(F.col("row_no") % stride == 0, F.col("value"))).over(
        fill_window
    )


def estimate_after_binning(edges: Sequence[float]) -> Column:
    """Return the midpoint of the value's bin, or of the nearest bin if the value is out of range."""
    midpoints = [(left + right) / 2 for left, right in pairwise(edges)]
    return F.get(
        F.lit(midpoints),
        bin_index(F.col("value"), F.lit(list(edges)), clamp=F.lit(True)),
    )


def measure_distortion(
    readings: DataFrame, estimates: Mapping[str, Column]
) -> DataFrame:
    """Return counts of estimated and changed samples, and mean and max absolute error, per sensor and estimate."""
    errors = with_row_numbers(filter_numeric(readings)).select(
        "sensor",
        *(
            F.abs(estimate - F.col("value")).alias(name)
            for name, estimate in estimates.items()
        )
    )
    summaries = (
        F.struct(
            F.lit(name).alias("method_name"),
            F.count(name).alias("n"),
            F.count_if(F.col(name) > 0).alias("n_changed"),
            F.avg(name).alias("mean_error"),
            F.max(name).alias("max_error"),
        )
        for name in estimates
    )
    return (
        errors.groupBy("sensor")
        .agg(F.array(*summaries).alias("methods"))
        .select("sensor", F.inline("methods"))
    )
