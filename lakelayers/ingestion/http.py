"""Anonymous GET requests, with certificates checked."""

from __future__ import annotations

import json
import re
import string
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException, HTTPResponse
from typing import NamedTuple
from urllib import request
from urllib.error import HTTPError
from urllib.parse import quote, urljoin

_BOM = "\N{BYTE ORDER MARK}"
_CHUNK_BYTES = 1 << 16
_NEXT_LINK = re.compile(r'<([^>]*)>[^<]*;\s*rel="?next\b', re.IGNORECASE)


class Response(NamedTuple):
    """`status_code` is None if the connection broke, and `body` if it is incomplete or not text."""

    status_code: int | None
    elapsed_ms: int
    body: str | None = None
    next_url: str | None = None


@dataclass(frozen=True)
class Client:
    """Sends the requests of one task, one after the other."""

    send: Callable[[str, float], Response]
    timeout_seconds: float
    request_interval_seconds: float
    retry_pause_seconds: float

    def get(self, url: str) -> Response:
        response = self.send(url, self.timeout_seconds)
        time.sleep(self.request_interval_seconds)
        return response

    def pages(self, url: str, attempts: range) -> Iterator[dict]:
        """The last response to each page of a listing, until one fails, ends it or loops back."""
        place = {"listing_url": url, "records_before": 0}
        visited = set()
        while url is not None and url not in visited:
            visited.add(url)
            for attempt in attempts:
                time.sleep(self.retry_pause_seconds if attempt > attempts.start else 0)
                response = self.get(url)
                if (records := self._records_in(response)) is not None:
                    break
            page = {"url": url, "page_no": len(visited), "attempts": attempt}
            yield place | page | response._asdict()
            if records is None:
                return
            place["records_before"] += records
            url = response.next_url

    def _records_in(self, response: Response) -> int | None:
        """None unless it is a success, which a task must know to retry a page or to go on."""
        is_late = response.elapsed_ms > self.timeout_seconds * 1000
        if response.status_code not in range(200, 300) or is_late:
            return None
        try:
            # Parsing "NaN" and "Infinity" as integers rejects them, as strict JSON does.
            document = json.loads(response.body or "", parse_constant=int)
        except (ValueError, RecursionError):
            return None
        if isinstance(document, list):
            return len(document)
        return 1 if isinstance(document, dict) else None


def http_get(
    url: str, timeout_seconds: float, opener: request.OpenerDirector | None = None
) -> Response:
    """Request `url`, following redirects. Network faults become part of the response.

    The next page, if there is one, is taken from the `Link` header.
    """
    started = time.monotonic()
    status_code = body = next_url = None
    escaped = quote(url, safe=string.punctuation)
    try:
        with (opener or build_http_opener()).open(
            escaped, timeout=timeout_seconds
        ) as reply:
            status_code = reply.status
            if link := _NEXT_LINK.search(", ".join(reply.headers.get_all("Link", []))):
                next_url = urljoin(reply.url, link[1])
            body = _read_text(reply, deadline=started + timeout_seconds)
    except HTTPError as error:
        status_code = error.code
        error.close()
    except TimeoutError:
        pass
    except (OSError, HTTPException, ValueError):
        status_code = None
    return Response(
        status_code, int((time.monotonic() - started) * 1000) + 1, body, next_url
    )


def build_http_opener(*extra_handlers: request.BaseHandler) -> request.OpenerDirector:
    """An opener for HTTP and HTTPS only, so that no manifest can read an executor's files."""
    opener = request.OpenerDirector()
    for handler in (
        request.ProxyHandler(),
        request.UnknownHandler(),
        request.HTTPHandler(),
        request.HTTPSHandler(),
        request.HTTPDefaultErrorHandler(),
        request.HTTPRedirectHandler(),
        request.HTTPErrorProcessor(),
        *extra_handlers,
    ):
        opener.add_handler(handler)
    return opener


def _read_text(reply: HTTPResponse, deadline: float) -> str | None:
    content = bytearray()
    while chunk := reply.read1(_CHUNK_BYTES):
        content += chunk
        if time.monotonic() > deadline:
            return None
    try:
        return content.decode(reply.headers.get_content_charset("utf-8")).removeprefix(
            _BOM
        )
    except (UnicodeDecodeError, LookupError):
        return None
