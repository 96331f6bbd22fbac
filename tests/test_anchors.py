"""Tests that loads avoid redundant work: anchors are merged, ranges are split once, and resources are freed per date."""

from millrace.plans import incremental, restating
from millrace.plans.revisions import Journal, Revision, compute_changes
from millrace.readings import READING_COLUMNS
from millrace.sinks import history
from millrace.sinks.tables import Load
from tests.support.compare import assert_rows_equal, counts
from tests.support.faults import unreadable
from tests.support.landing import (
    at,
    create_df,
    local,
    add_sequence_numbers,
    make_reading,
)

DAY = 86_400
FIRST = Load("writer", "1")
SECOND = Load("writer", "2")


def samples(workspace, rows):
    return create_df(workspace.spark, rows, "readings").select(*READING_COLUMNS)


def write_revision(workspace, table, rows, load=FIRST):
    revision = Revision.of_input(
        samples(workspace, rows), Journal(workspace, table), load
    )
    revision.save_anchors()
    return revision


def test_inserts_update_anchors_without_scanning_earlier_loads(workspace):
    first_batch = add_sequence_numbers(
        [
            make_reading(5, 1),
            make_reading(9, None),
            make_reading(DAY, None),
            make_reading(3, 1, device="idle"),
        ]
    )
    second_batch = add_sequence_numbers(
        [
            make_reading(2, None),
            make_reading(5, 1),
            make_reading(7, 3),
            make_reading(DAY + 1, 4),
            make_reading(3 * DAY, 5),
        ],
        first=9,
    )
    journal = write_revision(workspace, "by_loads", first_batch).journal
    with unreadable(list(local(journal.path).glob("load=*/**/*.parquet"))):
        revision = write_revision(workspace, "by_loads", second_batch, SECOND)
    assert_rows_equal(
        revision.anchors(),
        write_revision(workspace, "at_once", first_batch + second_batch).anchors(),
    )


def test_recomputes_anchors_for_days_with_deleted_readings(workspace):
    rows = add_sequence_numbers(
        [
            make_reading(1, 1),
            make_reading(DAY, 1),
            make_reading(5, None),
            make_reading(9, 2),
            make_reading(2 * DAY, 3),
        ]
    )
    inserted_rows = add_sequence_numbers(
        [make_reading(7, 4), make_reading(2 * DAY + 1, 5)], first=9
    )
    journal = write_revision(workspace, "by_loads", rows).journal
    journal.write(
        compute_changes(
            samples(workspace, inserted_rows), samples(workspace, rows[:2])
        ),
        SECOND,
    )
    revision = Revision(journal, SECOND, is_derived=True)
    revision.save_anchors()
    assert_rows_equal(
        revision.anchors().filter("n > 0"),
        write_revision(workspace, "at_once", rows[2:] + inserted_rows).anchors(),
    )
    assert counts(revision.anchors().filter("n = 0"), "first") == {None: 1}


def test_splits_ranges_once_when_reading_input_and_results(workspace, monkeypatch):
    rows = add_sequence_numbers(
        make_reading(day * DAY, 1, device="a") for day in range(4)
    )
    revision = write_revision(workspace, "input", rows[:3])
    results_journal = write_revision(workspace, "results", rows[2:]).journal
    range_rows = [{"device_id": "a", "start": at(1), "end": None}]
    ranges_df = create_df(
        workspace.spark, range_rows, "device_id string, start timestamp, end timestamp"
    )
    original_cut, cut_calls = history._cut, []
    monkeypatch.setattr(
        history, "_cut", lambda *args: cut_calls.append(args) or original_cut(*args)
    )
    input_df, results_df = restating._read_in_ranges(
        ranges_df, revision, results_journal
    )
    assert (counts(input_df, "seq"), counts(results_df, "seq")) == (
        counts(rows[1:3], "seq"),
        counts(rows[2:], "seq"),
    )
    assert len(cut_calls) == 1


def test_releases_resources_after_each_landing_date(landing, workspace, monkeypatch):
    landing.deliver(
        "readings",
        add_sequence_numbers(
            make_reading(0, 1, landed_at=at(day * DAY)) for day in range(3)
        ),
    )
    events = []
    monkeypatch.setattr(
        incremental, "release_unused", lambda spark: events.append("release")
    )
    incremental.load_by_landing_date(
        workspace, "writer", landing.path, lambda rows, out: events.append("load")
    )
    assert events == ["load", "release"] * 3
