"""Right-closed binning. Spark's `width_bucket` is left-closed, so it would put an edge value in the next bin up."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_edges_below(value: Column, edges: Column) -> Column:
    """Count the edges strictly below `value`. Return null if `value` is null."""
    return F.when(value.isNotNull(), F.size(F.filter(edges, lambda edge: edge < value)))


def count_uniform_edges_below(
    value: Column, low: Column, high: Column, num_edges: Column
) -> Column:
    """Compute `count_edges_below` in constant time for `num_edges` evenly spaced edges from `low` to `high`."""
    step = (high - low) / (num_edges - 1)
    nearest_index = F.rint((F.least(F.greatest(value, low), high) - low) / step).cast(
        "int"
    )
    nearest_edge = F.when(nearest_index == num_edges - 1, high).otherwise(
        low + nearest_index * step
    )
    return nearest_index + (nearest_edge < value).cast("int")


def bin_index(value: Column, edges: Column, clamp: Column) -> Column:
    """Return the zero-based bin index. Out-of-range values get the nearest bin if `clamp` is true, otherwise null."""
    index = count_edges_below(value, edges) - 1
    last_bin = F.size(edges) - 2
    in_range = (value > F.get(edges, 0)) & (value <= F.get(edges, last_bin + 1))
    return (
        F.when(in_range, index)
        .when(clamp & (value <= F.get(edges, 0)), 0)
        .when(clamp & ~in_range, last_bin)
    )
