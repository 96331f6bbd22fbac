"""High-throughput HTTP delivery over persistent connections."""

import http.client
import random
import time
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from urllib.parse import urlsplit, urlunsplit

# Retryable status codes. Any other error status would just recur on retry.
TRANSIENT_STATUSES = (408, 425, 429, 500, 502, 503, 504)


class HttpStatusError(OSError):
    """The receiver responded with a non-2xx status."""

    def __init__(self, status: int, retry_after: str | None):
        super().__init__(f"HTTP {status}")
        self.is_transient = status in TRANSIENT_STATUSES
        self.wait_seconds = (
            int(retry_after) if retry_after and retry_after.isdecimal() else 0
        )


@dataclass(frozen=True)
class HttpSender:
    """POSTs each body to `url`, with the delivery id in the `Idempotency-Key` header.

    A task keeps `in_flight` connections open, with one call on each at a time. A call that fails for a passing reason
    gets up to `attempts`. The pause between them starts at `pause_seconds` and doubles, with jitter, or is what the
    receiver asks for, but never exceeds `rest_seconds`.

    Once `give_up_after` deliveries in a row have failed in that way, the connection rests for `rest_seconds`. Its
    deliveries fail at once meanwhile, to be logged and retried, so a receiver that hangs does not cost a timeout each.
    """

    url: str
    headers: tuple[tuple[str, str], ...] = (("Content-Type", "application/json"),)
    timeout_seconds: float = 10.0
    in_flight: int = 8
    attempts: int = 3
    pause_seconds: float = 0.2
    give_up_after: int = 3
    rest_seconds: float = 30.0

    @contextmanager
    def connect(self) -> Iterator[Callable[[str, str], None]]:
        url_parts = urlsplit(self.url)
        connection_cls = (
            http.client.HTTPSConnection
            if url_parts.scheme == "https"
            else http.client.HTTPConnection
        )
        with closing(
            connection_cls(url_parts.netloc, timeout=self.timeout_seconds)
        ) as connection:
            yield _HttpConnection(
                self,
                connection,
                urlunsplit(("", "", url_parts.path or "/", url_parts.query, "")),
            ).post


class _HttpConnection:
    """A single connection that opens lazily and reconnects on the next request after a failure closes it."""

    def __init__(
        self, sender: HttpSender, connection: http.client.HTTPConnection, target: str
    ):
        self._sender = sender
        self._connection = connection
        self._target = target
        self._failures = 0
        self._rests_until = time.monotonic()

    def post(self, delivery_id: str, body: str) -> None:
        sender = self._sender
        if time.monotonic() < self._rests_until:
            raise ConnectionError("not tried, as the receiver keeps failing")
        for attempt in range(sender.attempts):
            try:
                return self._call(delivery_id, body)
            except HttpStatusError as status_error:
                if not status_error.is_transient:
                    raise
                last_error, retry_after = status_error, status_error.wait_seconds
            except (OSError, http.client.HTTPException) as connection_error:
                self._connection.close()
                last_error, retry_after = connection_error, 0
            if attempt + 1 < sender.attempts:
                backoff = sender.pause_seconds * 2**attempt * random.uniform(1, 1.5)
                time.sleep(min(max(backoff, retry_after), sender.rest_seconds))
        self._failures += 1
        if self._failures >= sender.give_up_after:
            self._rests_until = time.monotonic() + sender.rest_seconds
        raise last_error

    def _call(self, delivery_id: str, body: str) -> None:
        headers = dict(self._sender.headers) | {"Idempotency-Key": delivery_id}
        self._connection.request("POST", self._target, body.encode(), headers)
        response = self._connection.getresponse()
        # The response must be fully read before the connection can be reused.
        response.read()
        if response.status not in TRANSIENT_STATUSES:
            self._failures = 0
        if response.status // 100 != 2:
            raise HttpStatusError(response.status, response.getheader("Retry-After"))
