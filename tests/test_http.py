"""The HTTP sender reuses its connections, bounds its calls and backs off. The receiver is made up for the test."""

import threading
import time
from types import SimpleNamespace

import pyarrow as pa
import pytest

from millrace.sinks import http, webhook

URL = "https://hook.invalid:8443/in?plant=7"


class FakeHttpsConnection:
    """Fake `HTTPSConnection`. `replies` maps each delivery ID to the statuses or exceptions that precede a 200."""

    def __init__(self):
        self.replies = {}
        self.calls = []
        self.opened = []
        self.pauses = []
        self.now = self.closed = 0
        self.while_answering = lambda: None

    def connect(self, address, timeout):
        pending_ids = []

        def request(method, target, body, headers):
            assert not pending_ids, "two calls on one connection"
            pending_ids.append(headers["Idempotency-Key"])
            self.calls.append((method, target, pending_ids[0], body.decode()))

        def getresponse():
            self.while_answering()
            reply = (self.replies.get(pending_ids.pop()) or [200]).pop(0)
            if isinstance(reply, Exception):
                raise reply
            return SimpleNamespace(
                status=reply,
                read=bytes,
                getheader=lambda _: "7" if reply == 429 else None,
            )

        self.opened.append(address)
        return SimpleNamespace(
            request=request, getresponse=getresponse, close=self.close
        )

    def close(self):
        self.closed += 1


@pytest.fixture
def receiver(monkeypatch):
    fake = FakeHttpsConnection()
    monkeypatch.setattr("http.client.HTTPSConnection", fake.connect)
    monkeypatch.setattr(
        http,
        "time",
        SimpleNamespace(sleep=fake.pauses.append, monotonic=lambda: fake.now),
    )
    return fake


def post(id_batches, **options):
    """Return a generator that lazily posts each batch and yields its errors."""
    sender = webhook.sender_from_config({"url": URL, **options})("unused")
    batches = (
        pa.record_batch({"delivery_id": [*ids], "body": ['"ü"'] * len(ids)})
        for ids in id_batches
    )
    return (
        batch["error"].to_pylist() for batch in webhook.post_batches(batches, sender)
    )


def test_connections_are_reused_and_peak_concurrency_equals_limit(receiver):
    barrier = threading.Barrier(4, timeout=30)
    active_requests = []
    active_counts = []

    def respond_slowly():
        active_requests.append(None)
        barrier.wait()
        active_counts.append(len(active_requests))
        time.sleep(0.001)
        active_requests.pop()

    receiver.while_answering, ids = respond_slowly, [f"id {i:03}" for i in range(200)]
    assert list(post([ids[:100], ids[100:]], in_flight=4)) == [[None] * 100] * 2
    assert sorted(receiver.calls) == [
        ("POST", "/in?plant=7", delivery_id, '"ü"') for delivery_id in ids
    ]
    assert (
        receiver.opened == ["hook.invalid:8443"] * 4
        and receiver.closed == max(active_counts) == 4
    )


def test_only_transient_failures_are_retried_with_exponential_backoff(receiver):
    receiver.replies = {
        "a": [503, ConnectionResetError()],
        "b": [400],
        "c": [429],
        "d": [500] * 3,
        "e": [301],
    }
    (errors,) = post(["abcdef"], in_flight=1)
    assert errors == [
        None,
        "Refused('HTTP 400')",
        None,
        "Refused('HTTP 500')",
        "Refused('HTTP 301')",
        None,
    ]
    assert "".join(call[2] for call in receiver.calls) == "aaabccdddef"
    first_delay, second_delay, retry_after, *other_delays = receiver.pauses
    assert (
        0.2 <= first_delay <= 0.3
        and 0.4 <= second_delay <= 0.6
        and retry_after == 7
        and len(other_delays) == 2
    )
    assert receiver.closed == 2


def test_circuit_breaker_opens_on_timeouts_and_recovers_after_cooldown(receiver):
    ids = [str(i) for i in range(1000)]
    receiver.replies = {delivery_id: [TimeoutError()] * 2 for delivery_id in ids}
    results = post([ids, ["after the rest"]], in_flight=1, attempts=2)
    assert all(next(results)) and len(receiver.calls) == 6
    receiver.now += 30
    assert list(results) == [[None]]
