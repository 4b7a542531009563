"""Fakes for the remote feed that serve responses from an in-memory list inside the calling task."""

import json
import uuid
from dataclasses import dataclass
from pathlib import Path

from pyspark import TaskContext

from emberlake.session import register_pickle_by_value
from emberlake.sources.endpoint import PageRequest, Response, RetryPolicy
from emberlake.sources.feed import PagedFeed

register_pickle_by_value(__name__)

NO_WAIT = RetryPolicy(attempts=3, first_wait_seconds=0)


@dataclass(frozen=True)
class ListEndpoint:
    """Serve pages of ``records``. Each ``*_at`` injects a fault at that offset; ``log`` gets one file per request."""

    records: tuple[dict, ...]
    short_at: int | None = None
    fails_at: int | None = None
    kills_task_at: int | None = None
    log: Path | None = None

    def __call__(self, request: PageRequest) -> Response:
        if self.log:
            (self.log / f"{request.offset}.{uuid.uuid4().hex}").touch()
        if request.offset == self.fails_at:
            return Response(503, b"[]")
        if (
            request.offset == self.kills_task_at
            and TaskContext.get().attemptNumber() == 0
        ):
            raise RuntimeError("the task is lost")
        prefix = str(request.day or "")
        matching = [
            record
            for record in self.records
            if (record["incident_date"] or "").startswith(prefix)
        ]
        page_size = 1 if request.offset == self.short_at else request.limit
        page = matching[request.offset : request.offset + page_size]
        return Response(200, json.dumps(page, ensure_ascii=False).encode())


def make_paged_feed(
    *records: dict, page_size: int = 3, parallelism: int = 2, **endpoint_options
) -> PagedFeed:
    return PagedFeed(
        ListEndpoint(records, **endpoint_options), page_size, parallelism, NO_WAIT
    )
