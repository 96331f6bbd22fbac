"""Mergeable summaries (partial aggregates), so that open windows do not need to retain raw samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.readings import bare, time_order

SUMMARY_COLUMN = "summary"


def _summary_field(name: str) -> Column:
    return F.col(SUMMARY_COLUMN)[name]


def _variance() -> Column:
    return F.when(
        _summary_field("count") > 1,
        _summary_field("scatter") / (_summary_field("count") - 1),
    )


# Downsampling methods that can be computed from a summary. All other methods require the raw values.
SUMMARY_FINALIZERS = {
    "mean": lambda: F.try_divide(_summary_field("sum"), _summary_field("count")),
    "first": lambda: _summary_field("first")["value"],
    "last": lambda: _summary_field("last")["value"],
    "min": lambda: _summary_field("min"),
    "max": lambda: _summary_field("max"),
    "sum": lambda: _summary_field("sum"),
    "prod": lambda: F.when(_summary_field("zeros") > 0, 0.0).otherwise(
        _summary_field("product")
    ),
    "count": lambda: _summary_field("count"),
    "size": lambda: _summary_field("n"),
    "std": lambda: F.sqrt(_variance()),
    "var": _variance,
    "sem": lambda: F.sqrt(F.try_divide(_variance(), _summary_field("count"))),
    "any": lambda: _summary_field("count") > _summary_field("zeros"),
    "all": lambda: _summary_field("zeros") == 0,
}


def fold(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per group with its latest reading and a summary of all its rows in `SUMMARY_COLUMN`.

    An input row that already has a summary represents the samples it summarizes. Raw samples are partially
    aggregated in each task, but existing summaries are merged sequentially, so each group should have only a few.
    """
    has_summaries = SUMMARY_COLUMN in df.columns
    is_sample = F.col(SUMMARY_COLUMN).isNull() if has_summaries else F.lit(True)
    order_cols = time_order(df)
    value = F.when(is_sample, F.col("value"))
    non_null_sample = F.when(value.isNotNull(), F.struct(*order_cols, "value"))
    metadata = (
        F.col("metadata") if "metadata" in df.columns else F.lit(None).cast("string")
    )
    sample_aggs = {
        "n": F.count_if(is_sample),
        "count": F.count(value),
        "zeros": F.count_if(value == 0),
        "sum": F.zeroifnull(F.sum(value)),
        "product": F.coalesce(F.product(value), F.lit(1.0)),
        "scatter": F.zeroifnull(F.var_pop(value) * F.count(value)),
        "min": F.min(value),
        "max": F.max(value),
        "first": F.min(non_null_sample),
        "last": F.max(non_null_sample),
        "opening": F.min(
            F.when(is_sample, F.struct(*order_cols, metadata.alias("metadata")))
        ),
        "first_seq": F.min("seq"),
    }
    summary = F.struct(*(column.alias(name) for name, column in sample_aggs.items()))
    latest = F.max_by(
        F.struct(*(name for name in bare(df).columns if name not in key_cols)),
        F.struct(*order_cols),
    )
    partials = (
        F.array_prepend(F.collect_list(SUMMARY_COLUMN), summary)
        if has_summaries
        else F.array(summary)
    )
    grouped_df = df.groupBy(*key_cols).agg(
        latest.alias("latest"), partials.alias("parts")
    )
    partials = F.col("parts")
    merged = (
        F.aggregate(F.slice(partials, 2, F.size(partials)), partials[0], _merged)
        if has_summaries
        else partials[0]
    )
    return grouped_df.select(*key_cols, "latest.*", merged.alias(SUMMARY_COLUMN))


def measures_from_summary(method: Column, methods: Sequence[str]) -> dict[str, Column]:
    """Compute a window's downsampled output columns from its summary. `method` must evaluate to one of `methods`."""
    values = (
        F.when(method == name, SUMMARY_FINALIZERS[name]().cast("double"))
        for name in methods
    )
    passthrough_cols = {name: _summary_field(name) for name in ("n", "first_seq")}
    return passthrough_cols | {
        "value": F.coalesce(*values),
        "metadata": _summary_field("opening")["metadata"],
    }


def _merged(one: Column, other: Column) -> Column:
    """Merge two summaries.

    `scatter` is the sum of squared deviations from the mean, so it needs a correction term for the difference
    between the two means (the parallel variance algorithm).
    """
    mean_delta = F.try_divide(one["sum"], one["count"]) - F.try_divide(
        other["sum"], other["count"]
    )
    correction = (
        mean_delta
        * mean_delta
        * F.try_divide(one["count"], one["count"] + other["count"])
        * other["count"]
    )
    fields = {
        **{name: one[name] + other[name] for name in ("n", "count", "zeros", "sum")},
        "product": one["product"] * other["product"],
        "scatter": one["scatter"] + other["scatter"] + F.zeroifnull(correction),
        "min": F.least(one["min"], other["min"]),
        "max": F.greatest(one["max"], other["max"]),
        "first": F.least(one["first"], other["first"]),
        "last": F.greatest(one["last"], other["last"]),
        **{name: F.least(one[name], other[name]) for name in ("opening", "first_seq")},
    }
    return F.struct(*(column.alias(name) for name, column in fields.items()))
