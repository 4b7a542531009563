"""Read the incident feed as a DataFrame of raw records."""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from math import ceil
from typing import Protocol

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, when

from emberlake.files import NO_CHECKSUM_FILES
from emberlake.functions.json_text import PLAIN_OBJECT_PATTERN
from emberlake.operators.records import filter_days, parse_records, with_day
from emberlake.schema import DAY, RAW_SCHEMA
from emberlake.scratch import Scratch
from emberlake.session import register_pickle_by_value
from emberlake.sources.endpoint import Endpoint, PageRequest, RetryPolicy, fetch_page
from emberlake.sources.parquet import empty_frame

log = logging.getLogger(__name__)
register_pickle_by_value(__name__)

PAGE_SIZE = 50_000
RECORDS_PER_TASK = 1_000_000
_RECORDS_PER_BATCH = 5_000
_WAVE_GROWTH = 4
_ELEMENT_SCHEMA = pa.schema(
    [("scan", pa.int32()), ("page", pa.int64()), ("element", pa.string())]
)
# Small row groups let multiple tasks parse the output of a single fetch task in parallel.
_STAGING_OPTIONS = {**NO_CHECKSUM_FILES, "parquet.block.size": 2 * 2**20}


class Feed(Protocol):
    def fetch(
        self, spark: SparkSession, staging: Scratch, days: Sequence[date] | None = None
    ) -> DataFrame:
        """Fetch the raw records for the given days, or the full history if ``days`` is None.

        The DataFrame returns the same rows on every evaluation for as long as ``staging`` exists.
        """


@dataclass(frozen=True)
class TableFeed:
    """A feed backed by an existing DataFrame, such as a bulk export."""

    records: DataFrame

    def fetch(
        self, spark: SparkSession, staging: Scratch, days: Sequence[date] | None = None
    ) -> DataFrame:
        if days is None:
            return self.records
        if not days:
            return self.records.limit(0)
        # The range filter on the raw string is redundant with the day filter, but enables predicate pushdown.
        in_date_range = col("incident_date").between(
            str(min(days)), f"{max(days)}\U0010ffff"
        )
        return filter_days(with_day(self.records.filter(in_date_range)), days).drop(DAY)


@dataclass(frozen=True)
class PagedFeed:
    """A feed with offset/limit pagination. A scan ends at its first empty page, not at a partial page.

    The feed reports no total count, so executors fetch pages in waves of increasing size until every scan reaches
    an empty page. Each wave is staged in shared storage, so losing an executor only requires refetching its pages,
    and existing data is not modified until the whole fetch succeeds. ``parallelism`` limits concurrent requests
    and defaults to the cluster's core count. Records are parsed afterwards, using all cores.
    """

    endpoint: Endpoint
    page_size: int = PAGE_SIZE
    parallelism: int | None = None
    retries: RetryPolicy = RetryPolicy()

    def __post_init__(self):
        if self.page_size < 1 or (
            self.parallelism is not None and self.parallelism < 1
        ):
            raise ValueError("page_size and parallelism must be positive")

    def fetch(
        self, spark: SparkSession, staging: Scratch, days: Sequence[date] | None = None
    ) -> DataFrame:
        scans = [None] if days is None else sorted(set(days))
        if not scans:
            return empty_frame(spark, RAW_SCHEMA)
        waves_dir = Scratch(spark, "waves", within=staging.uri)
        end_pages: dict[int, int] = {}
        pages, fetched_count = range(0), 0
        while active_scans := {
            scan: day for scan, day in enumerate(scans) if scan not in end_pages
        }:
            # Executors may have been added since the last wave.
            num_tasks = self.parallelism or spark.sparkContext.defaultParallelism
            max_wave_pages = num_tasks * max(1, RECORDS_PER_TASK // self.page_size)
            pages_per_scan = min(
                _WAVE_GROWTH * len(pages), max_wave_pages // len(active_scans)
            )
            pages = range(pages.stop, pages.stop + max(_WAVE_GROWTH, pages_per_scan))
            wave_df = self._wave(spark, active_scans, pages, num_tasks)
            wave_path = waves_dir / f"wave={pages.start}"
            wave_df.write.options(**_STAGING_OPTIONS).parquet(wave_path)
            reader = spark.read.schema(wave_df.schema)
            first_empty = F.min(when(col("is_end"), col("page")))
            progress = (
                reader.parquet(wave_path)
                .groupBy("scan")
                .agg(first_empty, count_if(~col("is_end")))
                .collect()
            )
            end_pages.update(
                (scan, page) for scan, page, _ in progress if page is not None
            )
            fetched_count += sum(record_count for _, _, record_count in progress)
            log.info(
                "fetched %d records; %d of %d scans have ended",
                fetched_count,
                len(end_pages),
                len(scans),
            )

        end_pages_sql = ", ".join(str(end_pages[scan]) for scan in range(len(scans)))
        json_df = reader.parquet(waves_dir.uri).filter(
            f"page < array({end_pages_sql})[scan] AND startswith(element, '{{')"
        )
        return parse_records(json_df, "element", is_plain=col("is_plain")).select(
            "record.*"
        )

    def _wave(
        self,
        spark: SparkSession,
        scans: dict[int, date | None],
        pages: range,
        num_tasks: int,
    ) -> DataFrame:
        """Return one row per JSON ``element`` in the given scans and pages, plus an ``is_end`` row per empty page fetched.

        Each scan's pages are assigned to tasks round-robin, which balances the load wherever in the wave the scan ends.
        """
        num_requests = len(scans) * len(pages)
        tasks_per_scan = ceil(num_tasks / len(scans))
        round_robin_pages = [
            page
            for task_index in range(tasks_per_scan)
            for page in pages[task_index::tasks_per_scan]
        ]
        get_page = partial(fetch_page, self.endpoint, retries=self.retries)
        request_pages = partial(
            _request_pages,
            get_page,
            self.page_size,
            list(scans.items()),
            round_robin_pages,
        )
        return (
            spark.range(num_requests, numPartitions=min(num_tasks, num_requests))
            .mapInArrow(
                request_pages, "scan int, page long, element string, is_plain boolean"
            )
            .withColumn("is_end", isnull("element"))
        )


def _request_pages(
    get_page: Callable[[PageRequest], list[bytes]],
    page_size: int,
    scans: list[tuple[int, date | None]],
    pages: Sequence[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Fetch the pages of a wave assigned to one task. Request IDs are ordered by scan, then by position in ``pages``."""
    finished_scans = set()
    request_ids = (
        request_id for batch in batches for request_id in batch["id"].to_pylist()
    )
    # Fetch in ascending order so that a scan's remaining requests can be safely skipped after an empty page.
    for scan_index, page in sorted(
        (i // len(pages), pages[i % len(pages)]) for i in request_ids
    ):
        scan, day = scans[scan_index]
        if scan in finished_scans:
            continue
        elements = get_page(PageRequest(day, page * page_size, page_size))
        if not elements:
            finished_scans.add(scan)
            elements = [None]
        page_table = pa.table(
            [[scan] * len(elements), [page] * len(elements), elements],
            schema=_ELEMENT_SCHEMA,
        )
        is_plain = pc.match_substring_regex(page_table["element"], PLAIN_OBJECT_PATTERN)
        yield from page_table.append_column("is_plain", is_plain).to_batches(
            _RECORDS_PER_BATCH
        )
        del elements, page_table
