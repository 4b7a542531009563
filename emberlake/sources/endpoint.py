"""HTTP client for the paginated feed. All feed requests go through this module, which runs on the executors."""

import gzip
import json
import random
import re
import zlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from http.client import HTTPException
from time import sleep
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
import pyarrow.compute as pc

from emberlake.functions.json_text import SHALLOW_OBJECT_PATTERN
from emberlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

_ARRAY_START = re.compile(r"[ \t\r\n]*\[[ \t\r\n]*")
_COMMA = re.compile(r"[ \t\r\n]*,[ \t\r\n]*")
_ARRAY_END = re.compile(r"[ \t\r\n]*\][ \t\r\n]*\Z")
_FIRST_OBJECT = re.compile(rb"[ \t\r\n]*\[[ \t\r\n]*(?=\{)")
_OBJECT_END = re.compile(rb"\}[ \t\r\n]*(?:,[ \t\r\n]*(?=\{)|\][ \t\r\n]*\Z)")


class FeedError(RuntimeError):
    """Raised when a page cannot be fetched from the feed."""


class PageRequest(NamedTuple):
    """A request for up to ``limit`` records starting at ``offset``, filtered to ``day`` unless it is ``None``."""

    day: date | None
    offset: int
    limit: int


class Response(NamedTuple):
    status: int
    body: bytes
    retry_after: float = 0.0


Endpoint = Callable[[PageRequest], Response]


@dataclass(frozen=True)
class HttpEndpoint:
    """A JSON endpoint that takes offset, limit, filter and order as query parameters.

    Set ``order`` if the feed supports it: without it, pagination may duplicate or skip records.
    """

    url: str
    order: str | None = None
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    parameter_prefix: str = "$"
    timeout_seconds: float = 120.0

    def url_of(self, request: PageRequest) -> str:
        params = {
            "offset": request.offset,
            "limit": request.limit,
            "where": request.day and f"incident_date like '{request.day}%'",
            "order": self.order,
        }
        query_params = {
            self.parameter_prefix + name: value
            for name, value in params.items()
            if value is not None
        }
        return (
            self.url
            + ("&" if "?" in self.url else "?")
            + urlencode(query_params, safe="$", quote_via=quote)
        )

    def __call__(self, request: PageRequest) -> Response:
        headers = {
            "Accept": "application/json",
            "Accept-Encoding": "gzip",
            **self.headers,
        }
        try:
            with urlopen(
                Request(self.url_of(request), headers=headers),
                timeout=self.timeout_seconds,
            ) as response:
                content = response.read()
                if response.headers.get("Content-Encoding") == "gzip":
                    content = gzip.decompress(content)
                return Response(response.status, content)
        except HTTPError as error:
            retry_after = error.headers.get("Retry-After", "")
            return Response(
                error.code, b"", float(retry_after) if retry_after.isdecimal() else 0.0
            )


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings for page requests. Uses exponential backoff, with jitter to avoid synchronized retries."""

    attempts: int = 6
    first_wait_seconds: float = 2.0
    longest_wait_seconds: float = 120.0

    def wait_seconds(self, attempt: int, asked_for: float) -> float:
        backoff = self.first_wait_seconds * 2**attempt * random.uniform(0.5, 1.0)
        return min(max(backoff, asked_for), self.longest_wait_seconds)


def fetch_page(
    endpoint: Endpoint, request: PageRequest, retries: RetryPolicy
) -> list[bytes]:
    """Fetch a page and return the raw JSON of each element.

    Throttling, server errors, timeouts and truncated bodies are retried. Raises :class:`FeedError` once retries
    are exhausted: a failure must never be mistaken for the empty page that ends a scan.
    """
    last_error, asked_for = "no attempt was made", 0.0
    for attempt in range(retries.attempts):
        if attempt:
            sleep(retries.wait_seconds(attempt - 1, asked_for))
        try:
            status, body, asked_for = endpoint(request)
            if status == 200:
                return split_json_array(body)
        except (OSError, HTTPException, EOFError, zlib.error, ValueError) as error:
            last_error = f"{type(error).__name__}: {error}"
            continue
        last_error = f"status {status}"
        if status < 500 and status not in (408, 429):
            break
    raise FeedError(f"{request} failed: {last_error}")


def split_json_array(body: bytes) -> list[bytes]:
    """Split a UTF-8 JSON array into the raw JSON of its elements. Raise ``ValueError`` for any other input."""
    return _try_split_objects(body) or _split_with_decoder(body)


def _try_split_objects(body: bytes) -> list[bytes] | None:
    """Split at likely object boundaries using a regex. Return ``None`` unless every candidate is a valid object."""
    if not (start_match := _FIRST_OBJECT.match(body)):
        return None
    candidates, start = [], start_match.end()
    for end_match in _OBJECT_END.finditer(body):
        candidates.append(body[start : end_match.start() + 1])
        start = end_match.end()
    is_valid = pc.match_substring_regex(
        pa.array(candidates, pa.binary()), SHALLOW_OBJECT_PATTERN
    )
    return candidates if start == len(body) and pc.all(is_valid).as_py() else None


def _split_with_decoder(body: bytes) -> list[bytes]:
    def reject_constant(constant: str):
        raise ValueError(f"{constant} is not JSON")

    decoder = json.JSONDecoder(parse_constant=reject_constant)
    elements = []
    # JSON delimiters are ASCII, so Latin-1 (one character per byte) can locate them in a quarter of the memory.
    text = body.decode("latin-1")
    separator = _ARRAY_START.match(text)
    if separator and _ARRAY_END.match(text, separator.end()):
        return elements
    while separator:
        _, end = decoder.raw_decode(text, separator.end())
        elements.append(body[separator.end() : end])
        if _ARRAY_END.match(text, end):
            return elements
        separator = _COMMA.match(text, end)
    raise ValueError("the body is not a whole JSON array")
