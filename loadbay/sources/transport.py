"""Executor-side API client code: sending requests, retries and cursor pagination."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Any, NamedTuple, Protocol
from urllib.parse import quote

Record = dict[str, Any]


class Response(NamedTuple):
    """An API response. `status` is None if the request timed out; `final` marks it as non-retryable."""

    status: int | None
    body: str | None
    final: bool = False
    retry_after_seconds: float = 0


Send = Callable[[Record], Response]


class Transport(Protocol):
    """Interface for sending requests to a service. Serialized to the executors and opened once per task."""

    def open(self) -> Send: ...


@dataclass(frozen=True)
class HttpTransport:
    """Sends a GET to each request's `url`, using one HTTP session per task. Pass credentials in `headers`."""

    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30

    def open(self) -> Send:
        import requests

        session = requests.Session()
        session.headers.update(self.headers)

        def send(request: Record) -> Response:
            response = session.get(request["url"], timeout=self.timeout_seconds)
            retry_after = response.headers.get("Retry-After", "")
            body = response.content.decode(errors="replace")
            return Response(
                response.status_code,
                body,
                retry_after_seconds=int(retry_after) if retry_after.isdigit() else 0,
            )

        return send


@dataclass(frozen=True)
class CursorPagination:
    """An API's cursor query parameter, with functions to extract the next cursor and detect the last page."""

    parameter: str
    next_cursor: Callable[[Record], str | None]
    is_last: Callable[[Record], bool]

    def url(self, endpoint: str, cursor: str | None) -> str:
        """Build the URL for a cursor token or link. Only same-endpoint links are followed, to avoid leaking credentials."""
        if cursor is None:
            return endpoint
        is_same_endpoint = cursor.startswith(endpoint.partition("?")[0] + "?")
        return (
            cursor
            if is_same_endpoint
            else add_query_parameter(endpoint, self.parameter, cursor)
        )

    def paging(self, response: Record) -> Record:
        """Parse the pagination fields `usable`, `next_cursor` and `is_last` from a response."""
        try:
            page = json.loads(response["body"]) if response["status"] == 200 else None
            return {
                "usable": True,
                "next_cursor": self.next_cursor(page),
                "is_last": bool(self.is_last(page)),
            }
        except (TypeError, KeyError, ValueError):
            return {"usable": False, "next_cursor": None, "is_last": False}


LIST_CURSORS = CursorPagination(
    "page[after]",
    lambda page: page["links"]["next"],
    lambda page: not page["meta"]["has_more"],
)
FEED_CURSORS = CursorPagination(
    "cursor", lambda page: page["cursor"], lambda page: page["end_of_stream"]
)


def add_query_parameter(url: str, name: str, value: object) -> str:
    return f"{url}{'&' if '?' in url else '?'}{name}={quote(str(value), safe='')}"


def ask(
    send: Send, max_attempts: int, backoff_seconds: float, request: Record
) -> Record:
    """Send a request, retrying with exponential backoff on timeouts, throttling and server errors."""
    for attempt in range(1, max_attempts + 1):
        try:
            status, body, final, retry_after_seconds = send(request)
        except OSError:
            status, body, final, retry_after_seconds = Response(None, None)
        is_transient = status is None or status == 429 or status >= 500
        if final or not is_transient or attempt == max_attempts:
            break
        time.sleep(max(retry_after_seconds, backoff_seconds * 2 ** (attempt - 1)))
    return {
        "attempts": attempt,
        "status": status,
        "body": body,
        "fetched_at": datetime.now(timezone.utc),
    }


def follow(
    style: CursorPagination,
    most_pages: int,
    get: Callable[[Record], Record],
    chain: Record,
) -> Iterator[Record]:
    """Yield up to `most_pages` pages of a chain, stopping at the last page, a failure or a repeated cursor."""
    cursor, seen = chain["start_cursor"], set()
    while cursor not in seen and len(seen) < most_pages:
        response = get({**chain, "url": style.url(chain["url"], cursor)})
        page = {
            **response,
            **style.paging(response),
            "page_no": chain["first_page_no"] + len(seen),
            "page_cursor": cursor,
        }
        page["is_last"] |= (
            page["next_cursor"] is not None
            and page["next_cursor"] == chain["stop_cursor"]
        )
        yield page
        if page["is_last"] or not page["usable"]:
            return
        seen.add(cursor)
        cursor = page["next_cursor"]
