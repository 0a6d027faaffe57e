"""Tests for single HTTP requests, using a fake handler that returns synthetic responses."""

import io
from http.client import HTTPResponse
from types import SimpleNamespace
from urllib.request import BaseHandler

import pytest

from lakelayers.ingestion.http import http_get, build_http_opener

URL = "https://api.example/v1/items"


class FakeNetwork(BaseHandler):
    """A urllib handler that returns the given raw responses in order, raising any exceptions."""

    handler_order = 0

    def __init__(self, *replies):
        self.replies = list(replies)
        self.requests = []

    def https_open(self, request):
        self.requests.append(request)
        raw = self.replies.pop(0)
        if isinstance(raw, Exception):
            raise raw
        response = HTTPResponse(SimpleNamespace(makefile=lambda _: io.BytesIO(raw)))
        response.begin()
        response.url = request.full_url
        return response

    def get(self, url=URL, timeout_seconds=10):
        return http_get(url, timeout_seconds, build_http_opener(self))


def make_http_response(status, body=b"", *headers):
    return "\r\n".join([f"HTTP/1.1 {status} Reason", *headers, "", ""]).encode() + body


def test_sends_unauthenticated_get_request():
    network = FakeNetwork(make_http_response(200, '\N{BYTE ORDER MARK}["é"]'.encode()))
    response = network.get()
    assert (response.status_code, response.body, response.next_url) == (
        200,
        '["é"]',
        None,
    )
    (request,) = network.requests
    assert request.get_method() == "GET" and not request.has_header("Authorization")


def test_next_page_link_resolves_against_redirect_target():
    link_header = 'Link: <?page=1>; rel="prev", <?page=3>; rel="next"'
    network = FakeNetwork(
        make_http_response(302, b"", "Location: /v2/items"),
        make_http_response(200, b"[]", link_header),
    )
    assert network.get().next_url == "https://api.example/v2/items?page=3"


def test_url_is_percent_encoded_without_double_encoding():
    network = FakeNetwork(make_http_response(200, b"[]"))
    network.get(f"{URL}?town=São Paulo&sign=%2B")
    assert network.requests[0].selector == "/v1/items?town=S%C3%A3o%20Paulo&sign=%2B"


@pytest.mark.parametrize(
    ("raw", "expected"),
    [
        (
            make_http_response(
                200, b'["\xe9"]', "Content-Type: text/json; charset=latin-1"
            ),
            (200, '["é"]'),
        ),
        (make_http_response(200, b'["\xe9"]'), (200, None)),
        (make_http_response(503, b"{}"), (503, None)),
        (b"not HTTP", (None, None)),
        (ConnectionResetError(), (None, None)),
        (TimeoutError(), (None, None)),
    ],
    ids=["charset", "not text", "error status", "garbage", "reset", "silence"],
)
def test_errors_are_reported_in_response_instead_of_raised(raw, expected):
    response = FakeNetwork(raw).get()
    assert (response.status_code, response.body) == expected


def test_timeout_includes_reading_response_body():
    response = FakeNetwork(make_http_response(200, b"[]")).get(timeout_seconds=0)
    assert (response.status_code, response.body) == (
        200,
        None,
    ) and response.elapsed_ms > 0


def test_rejects_local_file_urls(tmp_path):
    (tmp_path / "private.json").write_text("{}")
    response = http_get((tmp_path / "private.json").as_uri(), timeout_seconds=10)
    assert (response.status_code, response.body) == (None, None)
