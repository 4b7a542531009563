"""Tests for individual feed requests, using a synthetic URL, token and malformed bodies with no network calls."""

import gzip
import io
import json
import random
from datetime import date
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl

import pytest

from emberlake.sources import endpoint
from emberlake.sources.endpoint import (
    FeedError,
    HttpEndpoint,
    PageRequest,
    Response,
    RetryPolicy,
    split_json_array,
    fetch_page,
)
from tests.feeds import NO_WAIT

URL = "https://feed.example/incidents.json"
BODY = '["ñ"]'.encode()
FIRST_PAGE = PageRequest(None, 0, 3)


class ScriptedEndpoint:
    """Stub endpoint that returns the given responses or raises the given exceptions, in order."""

    def __init__(self, *responses):
        self.answers = list(responses)

    def __call__(self, _request):
        response = self.answers.pop(0)
        if isinstance(response, Exception):
            raise response
        return response


def test_daily_request_url_includes_date_filter():
    url = HttpEndpoint(f"{URL}?edition=2", order="id").url_of(
        PageRequest(date(2024, 1, 2), 6, 3)
    )
    assert dict(parse_qsl(urlsplit(url).query)) == {
        "edition": "2",
        "$offset": "6",
        "$limit": "3",
        "$where": "incident_date like '2024-01-02%'",
        "$order": "id",
    }


def test_history_request_url_has_no_filter():
    assert (
        HttpEndpoint(URL, parameter_prefix="").url_of(FIRST_PAGE)
        == f"{URL}?offset=0&limit=3"
    )


def test_sends_headers_hides_them_from_repr_and_decompresses_response(monkeypatch):
    def fake_urlopen(request, timeout):
        assert request.get_header("X-token") == "made-up"
        return addinfourl(
            io.BytesIO(gzip.compress(BODY)), {"Content-Encoding": "gzip"}, URL, 200
        )

    monkeypatch.setattr(endpoint, "urlopen", fake_urlopen)
    http_endpoint = HttpEndpoint(URL, headers={"X-Token": "made-up"})
    assert http_endpoint(FIRST_PAGE) == Response(200, BODY)
    assert "made-up" not in repr(http_endpoint)


def test_throttled_request_respects_retry_after(monkeypatch):
    def fake_urlopen(request, timeout):
        raise HTTPError(URL, 429, "slow down", {"Retry-After": "7"}, None)

    delays = []
    monkeypatch.setattr(endpoint, "urlopen", fake_urlopen)
    monkeypatch.setattr(endpoint, "sleep", delays.append)
    with pytest.raises(FeedError, match="status 429"):
        fetch_page(HttpEndpoint(URL), FIRST_PAGE, NO_WAIT)
    assert delays == [7, 7]


def test_backoff_is_exponential_and_capped():
    policy = RetryPolicy(first_wait_seconds=2, longest_wait_seconds=30)
    assert 8 <= policy.wait_seconds(3, asked_for=0) <= 16
    assert (
        policy.wait_seconds(9, asked_for=0)
        == policy.wait_seconds(0, asked_for=999)
        == 30
    )


@pytest.mark.parametrize(
    "trouble",
    [
        Response(503, b"[]"),
        Response(408, b""),
        Response(200, b'[{"id"'),
        Response(200, b"{}"),
        TimeoutError(),
    ],
)
def test_transient_failure_is_retried_and_never_treated_as_empty_page(trouble):
    assert fetch_page(
        ScriptedEndpoint(trouble, trouble, Response(200, b"[{}]")), FIRST_PAGE, NO_WAIT
    ) == [b"{}"]
    with pytest.raises(FeedError):
        fetch_page(ScriptedEndpoint(trouble, trouble, trouble), FIRST_PAGE, NO_WAIT)


def test_forbidden_response_is_not_retried():
    with pytest.raises(FeedError, match="status 403"):
        fetch_page(
            ScriptedEndpoint(Response(403, b"[]"), Response(200, b"[]")),
            FIRST_PAGE,
            NO_WAIT,
        )


def test_split_json_array_preserves_raw_element_text():
    elements = split_json_array(' [ {"a": 1.50, "b": "],🔥"} ,\n7 ]\n'.encode())
    assert [element.decode() for element in elements] == [
        '{"a": 1.50, "b": "],🔥"}',
        "7",
    ]
    assert split_json_array(b"[ ]") == []


def test_split_json_array_skips_decoding_for_typical_records(monkeypatch):
    records = [
        '{"id": "ñ\\"", "point": {"coordinates": [-1.50, 2e3]}}'.encode(),
        b"{ }",
        b'{"a":[true,null]}',
    ]
    monkeypatch.setattr(json, "JSONDecoder", pytest.fail)
    assert split_json_array(b"[%s]\n" % b"\n,".join(records)) == records


@pytest.mark.parametrize(
    "unusual",
    [b'{"a": "},{"}', b'{"a": [{},{}]}', b'{"a": [[[[]]]]}', b'"},{"', b"[{}]"],
)
def test_split_json_array_ignores_quoted_and_nested_delimiters(unusual):
    assert split_json_array(b"[{},%s,{}]" % unusual) == [b"{}", unusual, b"{}"]


def test_split_json_array_matches_stdlib_on_fuzzed_input():
    rng = random.Random(0)
    valid_json = r'[{"id": "a\"b\u00f1", "n": -1.5e3}, {}, {"point": {"coordinates": [10, null, true]}}]'
    for _ in range(1000):
        start = rng.randrange(len(valid_json) + 1)
        inserted = rng.choice([*'{}[]",:\\ 0.\n\f', "", "},{", "}]"])
        body = (
            valid_json[:start]
            + inserted
            + valid_json[start + rng.choice([0, 1, 1, 9, 99]) :]
        ).encode()
        try:
            expected = json.loads(body)
        except ValueError:
            expected = None
        if isinstance(expected, list):
            assert [
                json.loads(element) for element in split_json_array(body)
            ] == expected
        else:
            with pytest.raises(ValueError):
                split_json_array(body)


@pytest.mark.parametrize(
    "body", ["", "<html>", "[", "[{},]", "[{} {}]", "[{}] x", "[NaN]"]
)
def test_split_json_array_rejects_malformed_input(body):
    with pytest.raises(ValueError):
        split_json_array(body.encode())
