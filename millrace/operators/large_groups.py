"""Exact medians and distinct counts for groups that are too large for one task.

Spark's built-in aggregates for these hold all values of a group in memory. That is fastest for typical windows,
but a device with a stuck clock puts its entire history into a single window.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.statistics import AGGREGATION_METHODS, Aggregate
from millrace.operators.ordering import (
    Ordering,
    ScanFrame,
    previous,
    get_skew_threshold,
    total,
)
from millrace.readings import time_order

HOLISTIC_METHODS = ("median", "quantile", "nunique")
MAX_IN_MEMORY_VALUES = 1_000_000


def prepare_aggregation(
    readings: DataFrame,
    keys: Sequence[str],
    methods: Collection[str],
    bounds: DataFrame | None = None,
) -> tuple[DataFrame, Mapping[str, Aggregate]]:
    """Return the DataFrame to group by `keys` and the aggregate functions to use for `methods`.

    If a group is too large, values are first ranked slice by slice. The median is then the mean of the
    middle-ranked values, and the distinct count is the number of value changes. The group size check is skipped
    if `bounds` (from `windows.compute_series_bounds`) shows that even entire series are small enough.
    """
    if not any(method in HOLISTIC_METHODS for method in methods):
        return readings, AGGREGATION_METHODS
    if bounds and get_skew_threshold(bounds, MAX_IN_MEMORY_VALUES) is None:
        return readings, AGGREGATION_METHODS
    ordering = Ordering(
        readings, keys, ["value", *time_order(readings)], longest=MAX_IN_MEMORY_VALUES
    )
    if not ordering.is_sliced:
        return readings, AGGREGATION_METHODS

    has_value = F.col("value").isNotNull().cast("int")
    ranked_df = ordering.scan(
        readings,
        _rank=total(has_value),
        _n_known=total(has_value, ScanFrame.WHOLE),
        _lower=previous(F.col("value")),
    )
    is_middle_rank = F.abs(2 * F.col("_rank") - F.col("_n_known") - 1) <= 1
    rank_aggregates = dict.fromkeys(
        ("median", "quantile"), lambda value, _: F.avg(F.when(is_middle_rank, value))
    )
    rank_aggregates["nunique"] = lambda value, _: F.count_if(
        value.isNotNull() & ~value.eqNullSafe(F.col("_lower"))
    )
    return ranked_df, AGGREGATION_METHODS | rank_aggregates
