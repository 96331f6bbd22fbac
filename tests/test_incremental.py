"""Incremental loads match a full recompute, rewrite only affected data, and recover from crashes."""

import random
from datetime import timedelta

import pytest

from millrace.jobs import history, history_sql
from millrace.plans import incremental
from tests.brute_force import envelopes as brute_force
from tests.support.ahead import concurrently
from tests.support.compare import assert_rows_equal, counts, collect_rows
from tests.support.faults import SimulatedCrash, stop_before_commit
from tests.support.landing import (
    at,
    message,
    add_sequence_numbers,
    make_reading,
    sample,
    make_series,
)

DAY = 86_400


def read_last_load(table):
    return collect_rows(table.read_load(table.loads()[-1]))


@concurrently
def test_appending_to_landing_date_reloads_it_and_updates_only_affected_hours(
    spark, landing, workspace
):
    landing.deliver(
        "readings",
        add_sequence_numbers(
            [
                make_reading(0, 9),
                make_reading(1, 2),
                make_reading(7200, 3),
                make_reading(2, 4, landed_at=at(DAY)),
            ]
        ),
    )
    history.incremental_rollup(spark, landing.path, workspace.root)
    landing.deliver(
        "readings",
        add_sequence_numbers([make_reading(0, 1, landed_at=at(DAY + 1))], first=9),
    )
    assert_rows_equal(
        history.incremental_rollup(spark, landing.path, workspace.root),
        landing.sql(history_sql.HOURLY_ROLLUP),
    )
    (updated_row,) = read_last_load(incremental.hourly_rollup(workspace))
    assert (updated_row["window_start"], updated_row["v_max"]) == (
        at(0) - timedelta(seconds=2),
        4,
    )


@concurrently
def test_merge_is_crash_safe_and_idempotent(spark, landing, workspace):
    incoming = add_sequence_numbers(
        [
            message(
                {"data": {"s": [sample(1, 20), sample(2, None), sample(3, 40)]}},
                key="d",
            )
        ],
        "msg_id",
    )
    landing.deliver("readings", add_sequence_numbers(make_series([1, 2, 3])))
    landing.deliver("envelopes", incoming)
    with stop_before_commit(workspace, "point_history", after=1), pytest.raises(
        SimulatedCrash
    ):
        history.history_merge(spark, landing.path, workspace.root)
    assert counts(incremental.point_history(workspace).read(), "value") == {
        1: 1,
        2: 1,
        3: 1,
    }

    for _ in range(2):
        assert_rows_equal(
            history.history_merge(spark, landing.path, workspace.root),
            brute_force.history_merge(landing),
        )
        landing.deliver("envelopes", incoming)
