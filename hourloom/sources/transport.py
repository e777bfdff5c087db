"""Executor-side HTTP client for the time-tracking service. This module imports nothing else from the package."""

from __future__ import annotations

import json
import os
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass
from http.client import HTTPException
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark import cloudpickle

OK = 200
NOT_FOUND = 404
TOO_LARGE = 413
_RETRYABLE_STATUSES = (408, 429)
_BUFFER_CHARS = 4 * 2**20


class Response(NamedTuple):
    """An HTTP response; `status` is None if no response was received."""

    status: int | None
    body: str | None = None


class Transport(Protocol):
    """A picklable client that sends a GET for a path, including its query string, relative to the service root."""

    def get(self, path: str, max_bytes: int | None = None) -> Response:
        """Send one GET request. Failures are returned, not raised.

        `max_bytes` is only set if the caller can split the request. A body over the limit may then be
        reported as TOO_LARGE.
        """


@dataclass(frozen=True)
class HttpsTransport:
    """Transport that calls the live service over verified TLS.

    The access key is read on the executor from the environment variable `key_variable`, so it never appears
    in query plans, logs or output. It is not forwarded on redirects.
    """

    base_url: str
    key_variable: str = "HOURLOOM_ACCESS_KEY"
    user_agent: str = "hourloom"
    timeout_seconds: float = 60

    def __post_init__(self) -> None:
        if not self.base_url.startswith("https://"):
            raise ValueError("the access key is only sent over https")

    def get(self, path: str, max_bytes: int | None = None) -> Response:
        """Send one GET request and return the response."""
        request = urllib.request.Request(
            f"{self.base_url.rstrip('/')}/{path}",
            headers={"User-Agent": self.user_agent},
        )
        request.add_unredirected_header("Authorization", self._access_key())
        try:
            try:
                response = urllib.request.urlopen(request, timeout=self.timeout_seconds)
            except urllib.error.HTTPError as http_error:
                response, max_bytes = http_error, None
            with response:
                content = (
                    response.read()
                    if max_bytes is None
                    else response.read(max_bytes + 1)
                )
        except (OSError, HTTPException):
            return Response(None)
        if max_bytes is not None and len(content) > max_bytes:
            return Response(TOO_LARGE)
        return Response(response.status, content.decode("utf-8", errors="replace"))

    def _access_key(self) -> str:
        key = os.environ.get(self.key_variable, "").strip()
        # Validate here because the HTTP library would leak a malformed key in its error message.
        if not (key and key.isascii() and key.isprintable()):
            raise ValueError(
                f"{self.key_variable} must hold the access key, on every executor"
            )
        return key


@dataclass(frozen=True)
class Service:
    """A transport with concurrency, retry and batching settings.

    At most `connections` tasks run concurrently, each with about `requests_per_task` requests. A request is
    tried up to `attempts` times. A splittable request is resent as smaller ones if its response exceeds
    `split_bytes`. Tasks get more requests as long as they finish within about `task_seconds`, which bounds
    the work lost when a job is interrupted.
    """

    transport: Transport
    connections: int = 8
    # The backoff delays total just over a minute, which outlasts a per-minute rate limit.
    attempts: int = 7
    first_wait_seconds: float = 1.0
    requests_per_task: int = 1000
    split_bytes: int = 16 * 2**20
    task_seconds: float = 30

    def get(
        self, path: str, array_name: str | None = None, max_bytes: int | None = None
    ) -> tuple[Response, bool]:
        """Send a GET, retrying with exponential backoff; return the last response and whether it is final.

        A final response needs no retry. Status 200 is only final if the body is a JSON object, which must
        contain the array `array_name`, if given.
        """
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_wait_seconds * 2 ** (attempt - 1))
            response = self.transport.get(path, max_bytes)
            if _is_final(response, array_name):
                return response, True
        return response, False

    def answer_batches(
        self, batches: Iterator[pa.RecordBatch], array_name: str | None
    ) -> Iterator[pa.RecordBatch]:
        """Fetch each request in batches of `path` and `can_split`, appending `http_status`, `body` and `is_final`.

        Responses are flushed in chunks to bound memory use.
        """
        for batch in batches:
            buffer: list[tuple[int, int | None, str | None, bool]] = []
            buffered_chars = 0
            for index, (path, can_split) in enumerate(
                zip(batch["path"].to_pylist(), batch["can_split"].to_pylist())
            ):
                response, is_final = self.get(
                    path, array_name, self.split_bytes if can_split else None
                )
                buffer.append((index, *response, is_final))
                buffered_chars += len(response.body or "")
                if buffered_chars >= _BUFFER_CHARS:
                    yield _append_response_columns(batch, buffer)
                    buffer, buffered_chars = [], 0
            if buffer:
                yield _append_response_columns(batch, buffer)


def _append_response_columns(
    batch: pa.RecordBatch, responses: list[tuple[int, int | None, str | None, bool]]
) -> pa.RecordBatch:
    row_indices, statuses, bodies, final_flags = zip(*responses)
    return (
        batch.take(list(row_indices))
        .append_column("http_status", pa.array(statuses, pa.int32()))
        .append_column("body", pa.array(bodies, pa.string()))
        .append_column("is_final", pa.array(final_flags))
    )


def _is_final(response: Response, array_name: str | None) -> bool:
    if response.status != OK:
        return (
            response.status is not None
            and response.status < 500
            and response.status not in _RETRYABLE_STATUSES
        )
    try:
        # Python accepts NaN and Infinity by default, but they are not valid JSON; `int` rejects them.
        document = json.loads(response.body or "", parse_constant=int)
    except ValueError:
        return False
    return isinstance(document, dict) and (
        array_name is None or isinstance(document.get(array_name), list)
    )


# Pickle this module by value so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
