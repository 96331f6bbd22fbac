"""Numeric parsing for untrusted strings, and arithmetic helpers with no built-in Spark equivalent."""

import operator
import sys
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above every other number."""
    return F.when(F.abs(value) <= sys.float_info.max, value)


def to_number(text: Column) -> Column:
    """Parse a finite decimal string as a double, mapping `true` to 1, `false` to 0 and anything else to null."""
    return (
        F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))
        .when(text == "true", 1.0)
        .when(text == "false", 0.0)
    )


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer floor division that is exact over the full bigint range."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def sum_columns(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)
