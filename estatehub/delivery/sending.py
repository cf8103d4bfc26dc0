"""Executor-side delivery code that sends each key's requests in order."""

from __future__ import annotations

import http.client
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Collection, Iterator, Mapping, Sequence
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BACKOFF_SECONDS = (2, 4, 8)
TIMEOUT = 408
TOO_MANY_REQUESTS = 429
SERVER_ERROR = 500
UNAVAILABLE = 503


class Request(NamedTuple):
    """An HTTP request, with its run number and the delivery and attempt counts of earlier runs.

    `responses` holds the destination's status codes as recorded in the queue.
    """

    subscription: str
    method: str
    path: str
    request: str
    responses: Sequence[int | None] | None
    in_run: int = 1
    earlier_deliveries: int = 0
    earlier_attempts: int = 0


class Result(NamedTuple):
    outcome: str
    attempts: int = 0
    last_status: int | None = None
    backoff_seconds: int = 0


RESULT_TYPES = (pa.string(), pa.int32(), pa.int32(), pa.int32())


class Sender(Protocol):
    """Interface for sending requests to a destination. Implementations must be picklable.

    `connections` is the maximum number of concurrent sending tasks, or None for no limit. Senders
    that are not `live` keep separate state, so their messages remain pending for a live sender.
    """

    connections: int | None
    live: bool

    def send(self, request: Request, attempt: int) -> int:
        """Send the request and return the HTTP status. `attempt` is zero-based."""

    def wait(self, seconds: int) -> None:
        """Pause before the next attempt."""


class RecordedSender:
    """Stub sender that replays recorded statuses (default 200) without network calls or delays."""

    connections = None
    live = False

    def send(self, request: Request, attempt: int) -> int:
        statuses = request.responses or ()
        status = statuses[attempt] if attempt < len(statuses) else None
        return 200 if status is None else status

    def wait(self, seconds: int) -> None:
        pass


class OutageSender(RecordedSender):
    """Stub sender that replays recorded statuses across runs, repeating the last one.

    `outages` maps run numbers to the subscriptions that get a 503 instead of their next status.
    """

    def __init__(self, outages: Mapping[int, Collection[str]]):
        self.outages = dict(outages)

    def send(self, request: Request, attempt: int) -> int:
        runs = range(request.in_run - request.earlier_deliveries, request.in_run + 1)
        *was_down, is_down = (
            request.subscription in self.outages.get(n, ()) for n in runs
        )
        if is_down:
            return UNAVAILABLE
        response_index = (
            request.earlier_attempts
            - sum(was_down) * (len(BACKOFF_SECONDS) + 1)
            + attempt
        )
        statuses = [
            status for status in request.responses or () if status is not None
        ] or [200]
        return statuses[min(response_index, len(statuses) - 1)]


class HttpSender:
    """Sends requests to each subscription's base URL. Connection errors are reported as 503.

    Use `connections` and `pause_seconds` (a delay before each call) to respect API rate limits.
    """

    live = True

    def __init__(
        self,
        base_urls: Mapping[str, str],
        headers: Mapping[str, str] | None = None,
        timeout_seconds: float = 30,
        connections: int = 16,
        pause_seconds: float = 0,
    ):
        self.base_urls = dict(base_urls)
        self.headers = {"Content-Type": "application/json", **(headers or {})}
        self.timeout_seconds = timeout_seconds
        self.connections = connections
        self.pause_seconds = pause_seconds

    def send(self, request: Request, attempt: int) -> int:
        url = f"{self.base_urls[request.subscription].rstrip('/')}/{request.path}"
        http_request = urllib.request.Request(
            url, request.request.encode(), self.headers, method=request.method
        )
        time.sleep(self.pause_seconds)
        try:
            with urllib.request.urlopen(
                http_request, timeout=self.timeout_seconds
            ) as response:
                return response.status
        except urllib.error.HTTPError as error:
            return error.code
        except (OSError, http.client.HTTPException):
            return UNAVAILABLE

    def wait(self, seconds: int) -> None:
        time.sleep(seconds)


def send_with_retries(sender: Sender, request: Request) -> Result:
    """Send a request, retrying transient failures on the `BACKOFF_SECONDS` schedule."""
    status = sender.send(request, 0)
    attempts = 1
    total_backoff = 0
    for delay in BACKOFF_SECONDS:
        if status < SERVER_ERROR and status not in (TIMEOUT, TOO_MANY_REQUESTS):
            break
        sender.wait(delay)
        status = sender.send(request, attempts)
        attempts = attempts + 1
        total_backoff = total_backoff + delay
    return Result(
        "sent" if 200 <= status < 300 else "failed", attempts, status, total_backoff
    )


def send_in_order(
    batches: Iterator[pa.RecordBatch], sender: Sender, carried: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Send a partition sorted by key and message id, appending the `Result` columns to each row.

    Batches are streamed; the only state kept is the last digest sent for the current key.
    """
    current_key = last_digest = None
    for batch in batches:
        results = []
        for row in batch.drop_columns("body").to_pylist():
            if current_key != (row["subscription"], row["message_key"]):
                current_key = (row["subscription"], row["message_key"])
                last_digest = row["stored_digest"]
            if row["overtaken"]:
                result = Result("superseded")
            elif row["suppress_unchanged"] and row["digest"] == last_digest:
                result = Result("unchanged")
            else:
                result = send_with_retries(
                    sender, Request(*map(row.get, Request._fields))
                )
                last_digest = row["digest"] if result.outcome == "sent" else last_digest
            results.append(result)
        if results:
            columns = map(pa.array, zip(*results, strict=True), RESULT_TYPES)
            names = [*carried, *Result._fields]
            yield pa.record_batch(
                [*batch.select(carried).columns, *columns], names=names
            )
