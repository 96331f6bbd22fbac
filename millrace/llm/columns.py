"""Helpers for deriving columns from text and adding them to DataFrames with arbitrary schemas."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_OUTPUT_BATCH_ROWS = 512


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, matching `bytes.split`."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def apply_text_udf(
    func: Callable[[bytes], Any], result_type: str, text_col: str = "text"
) -> Column:
    """Apply `func` to the UTF-8 bytes of each text, treating null as empty.

    The bytes are passed to Python even if they are not valid UTF-8. Results are returned in small batches because
    they may be larger than the input.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _OUTPUT_BATCH_ROWS):
                texts = batch.slice(start, _OUTPUT_BATCH_ROWS).to_pylist()
                yield pa.array([func(data or b"") for data in texts], arrow_type)

    return F.arrow_udf(process_batches, spark_type)(F.col(text_col).cast("binary"))


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns. The `explode` stops filter pushdown from recomputing it."""
    temp_col = unique_column_name(df, "_record")
    struct_df = df.withColumn(temp_col, F.explode(F.array(struct_col)))
    return struct_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` or a nested lambda references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute prefix sums or maxima of an array of non-negative integers, in log2(n) passes instead of n copies."""

    def scan_step(totals: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            totals,
            lambda total, i: combine(
                total, F.coalesce(F.get(totals, i - stride), F.lit(0))
            ),
        )

    def scan(values: Column) -> Column:
        last_level = F.floor(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")
        nullable_values = values.cast("array<int>")
        return F.aggregate(F.sequence(F.lit(0), last_level), nullable_values, scan_step)

    return evaluate_once(numbers, scan)
