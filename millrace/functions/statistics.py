"""Aggregate functions available to downsampling policies. Names and edge cases follow pandas."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def product(value: Column) -> Column:
    """Return the product: 1 if there are no values, and 0 if any value is 0, even if the others overflow."""
    return F.when(F.bool_or(value == 0), 0.0).otherwise(
        F.coalesce(F.product(value), F.lit(1.0))
    )


def sample_skew(value: Column) -> Column:
    """Return the bias-corrected skewness: null for fewer than three values, 0 if all values are equal."""
    n = F.count(value).cast("double")
    corrected = (
        _compute_rescaled_statistic(F.skewness, value) * F.sqrt(n * (n - 1)) / (n - 2)
    )
    return F.when(
        n >= 3, F.when(F.min(value) == F.max(value), 0.0).otherwise(corrected)
    )


def sample_kurtosis(value: Column) -> Column:
    """Return the bias-corrected excess kurtosis: null for fewer than four values, 0 if all values are equal."""
    n = F.count(value).cast("double")
    corrected = (
        ((n + 1) * _compute_rescaled_statistic(F.kurtosis, value) + 6)
        * (n - 1)
        / ((n - 2) * (n - 3))
    )
    return F.when(
        n >= 4, F.when(F.min(value) == F.max(value), 0.0).otherwise(corrected)
    )


def _compute_rescaled_statistic(
    statistic: Callable[[Column], Column], value: Column
) -> Column:
    """Compute a scale-invariant statistic after rescaling the values to a numerically safe range.

    Spark divides by a power of the variance, which overflows for very large values and fails for very small ones.
    """

    def compute_at_scale(factor: float) -> Column:
        # The offset absorbs differences that are too small at this scale and does not otherwise affect the result.
        return statistic(value * factor + 1e-30)

    max_abs = F.max(F.abs(value))
    return (
        F.when(max_abs > 1e40, compute_at_scale(2.0**-200))
        .when(max_abs < 1e-20, compute_at_scale(2.0**200))
        .otherwise(compute_at_scale(1.0))
    )


def first_known(value: Column, position: Column) -> Column:
    return F.min_by(value, F.when(value.isNotNull(), position))


def last_known(value: Column, position: Column) -> Column:
    return F.max_by(value, F.when(value.isNotNull(), position))


Aggregate = Callable[[Column, Column], Column]

# Each aggregate takes the value and the sample's position in the series. All except `size` ignore nulls.
AGGREGATION_METHODS: dict[str, Aggregate] = {
    "mean": lambda value, _: F.avg(value),
    "median": lambda value, _: F.median(value),
    "quantile": lambda value, _: F.median(value),
    "first": first_known,
    "last": last_known,
    "min": lambda value, _: F.min(value),
    "max": lambda value, _: F.max(value),
    "sum": lambda value, _: F.coalesce(F.sum(value), F.lit(0.0)),
    "prod": lambda value, _: product(value),
    "count": lambda value, _: F.count(value),
    "size": lambda value, _: F.count("*"),
    # Adding 0.0 normalizes -0.0 to 0.0.
    "nunique": lambda value, _: F.size(F.collect_set(value + 0.0)).cast("bigint"),
    "std": lambda value, _: F.stddev_samp(value),
    "var": lambda value, _: F.var_samp(value),
    "sem": lambda value, _: F.try_divide(F.stddev_samp(value), F.sqrt(F.count(value))),
    "skew": lambda value, _: sample_skew(value),
    "kurtosis": lambda value, _: sample_kurtosis(value),
    "any": lambda value, _: F.coalesce(F.bool_or(value != 0), F.lit(False)),
    "all": lambda value, _: F.coalesce(F.bool_and(value != 0), F.lit(True)),
}
