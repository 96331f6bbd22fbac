"""Sliced scans match standard window functions, and slicing distributes a skewed series evenly."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.operators import ordering
from millrace.operators.ordering import LONG_SERIES_SETTING, SLICE, Ordering, ScanFrame
from tests.support.compare import assert_rows_equal
from tests.support.landing import create_df

SCHEMA = "key string, place bigint, x bigint"


def all_scans():
    x = F.col("x")
    return {
        "number": ordering.row_count_scan(),
        "length": ordering.row_count_scan(ScanFrame.WHOLE),
        "sum_before": ordering.total(x, ScanFrame.BEFORE),
        "highest_before": ordering.max_scan(x, ScanFrame.BEFORE),
        "lowest": ordering.lowest(x, ScanFrame.WHOLE),
        "latest": ordering.latest(x),
        "previous": ordering.previous(x),
        "next_place": ordering.lead_scan(F.col("place")),
    }


def reference_scans(rows):
    for row in rows:
        series = [other for other in rows if other["key"] == row["key"]]
        non_null_rows = [other for other in series if other["x"] is not None]
        preceding_values = [
            other["x"] for other in non_null_rows if other["place"] < row["place"]
        ]
        previous = preceding_values[-1] if preceding_values else None
        yield row | {
            "number": sum(other["place"] <= row["place"] for other in series),
            "length": len(series),
            "sum_before": sum(preceding_values) if preceding_values else None,
            "highest_before": max(preceding_values, default=None),
            "lowest": min((other["x"] for other in non_null_rows), default=None),
            "latest": previous if row["x"] is None else row["x"],
            "previous": previous,
            "next_place": min(
                (other["place"] for other in series if other["place"] > row["place"]),
                default=None,
            ),
        }


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(st.sampled_from("aaab"), st.none() | st.integers(-9, 9)),
        min_size=30,
        max_size=80,
    )
)
def test_sliced_scans_match_reference_implementation(spark, configure, pairs):
    configure({LONG_SERIES_SETTING: "1"})
    rows = [
        {"key": key, "place": position, "x": x}
        for position, (key, x) in enumerate(pairs)
    ]
    df = create_df(spark, rows, SCHEMA)
    order = Ordering(df, ["key"], ["place"])
    assert order.is_sliced
    assert_rows_equal(order.scan(df, **all_scans()), reference_scans(rows))


def test_tied_rows_are_peers_and_stay_in_same_slice(spark, configure):
    configure({LONG_SERIES_SETTING: "1"})
    rows = [{"key": "a", "place": i // 3, "x": i} for i in range(60)]
    df = create_df(spark, rows, SCHEMA)
    result_df = Ordering(df, ["key"], ["place"], ties=True).scan(
        df, seen=ordering.max_scan(F.col("x"), ScanFrame.BEFORE)
    )
    assert_rows_equal(
        result_df,
        [
            row | {"seen": 3 * row["place"] - 1 if row["place"] else None}
            for row in rows
        ],
    )


@pytest.mark.parametrize("time", ["id", "0"], ids=["running clock", "stuck clock"])
def test_skewed_series_is_split_evenly_across_slices(spark, time):
    n_rows = 300_000
    df = spark.range(n_rows).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", f"{time} AS time", "id"
    )
    slice_sizes_df = (
        Ordering(df, ["key"], ["time", "id"]).sliced(df).groupBy("key", SLICE).count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < n_rows / 16


def test_filtering_on_slice_does_not_duplicate_lookup_expression(
    spark, configure, capsys
):
    configure({LONG_SERIES_SETTING: "1"})
    df = spark.range(200).selectExpr("id % 2 AS key", "id")
    sliced_df = Ordering(df, ["key"], ["id"]).sliced(df)

    def count_boundary_references(result_df):
        result_df.explain()
        return capsys.readouterr().out.count("_cuts#")

    assert (
        0
        < count_boundary_references(sliced_df.filter(F.col(SLICE) % 2 == 1))
        <= count_boundary_references(sliced_df)
    )


def test_evenly_distributed_series_are_not_sliced(spark):
    df = spark.range(300_000).selectExpr("id % 1000 AS key", "id")
    assert not Ordering(df, ["key"], ["id"]).is_sliced
