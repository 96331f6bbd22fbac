"""Late samples, rejected messages and failed requests can be reprocessed, even if a repair crashes at any point."""

from contextlib import nullcontext

import pytest

from millrace import cli
from millrace.sinks import webhook
from tests.support.compare import assert_rows_equal, counts
from tests.support.faults import SimulatedCrash, stop_before_commit
from tests.support.landing import create_df, add_sequence_numbers, offset, received


def test_failed_deliveries_are_retried_only_until_successful(
    spark, workspace, monkeypatch
):
    class FailingSender:
        def __init__(self, failing_ids, error_message):
            self.refused = failing_ids
            self.why = error_message

        def connect(self):
            return nullcontext(self.post)

        def post(self, delivery_id, body):
            if delivery_id in self.refused:
                raise OSError(self.why)

    def make_deliveries(ids):
        return [
            {"delivery_id": delivery_id, "body": f'"{delivery_id}"'}
            for delivery_id in ids
        ]

    def post(writer, ids, sender):
        deliveries_df = create_df(
            spark, make_deliveries(ids), "delivery_id string, body string"
        )
        webhook.deliver_new(deliveries_df, sender, workspace.output(writer, [], ids))

    post("hook", "abc", FailingSender("bc", "down"))
    post("other", "ab", FailingSender("a", "down"))
    with stop_before_commit(workspace, webhook.RETRY_LOG_TABLE), pytest.raises(
        SimulatedCrash
    ):
        webhook.retry_failed(workspace, "hook", FailingSender("", ""))
    outcomes_df = webhook.retry_failed(workspace, "hook", FailingSender("c", "busy"))
    assert sorted(outcomes_df.collect()) == [
        ("b", 2, True, "OSError('down')"),
        ("c", 2, False, "OSError('busy')"),
    ]

    monkeypatch.setattr(cli, "build_session", lambda: spark)
    for writer, exit_code in (("unknown", 1), ("hook", 0), ("hook", 0)):
        assert (
            cli.main(
                ["retry", workspace.root, "--writer", writer, "--folder", "webhook"]
            )
            == exit_code
        )
    post("hook", "abcd", webhook.FolderSender(f"{workspace.root}/webhook"))
    assert_rows_equal(received(workspace), make_deliveries("cd"))
