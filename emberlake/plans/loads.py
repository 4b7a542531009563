"""Load a single day, the full history or a date range from the feed."""

import logging
from datetime import date
from itertools import batched

from emberlake.functions.times import days_in_range, parse_day
from emberlake.operators.records import filter_days, typed
from emberlake.scratch import Scratch
from emberlake.session import with_default_settings
from emberlake.sources.day_table import DayTable, Written
from emberlake.sources.feed import Feed

log = logging.getLogger(__name__)

# Compressed JSON is CPU-intensive per byte. The default split size would leave most cores waiting on stragglers.
_HISTORY_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}


def load(feed: Feed, table: DayTable, day: date | str | None = None) -> Written:
    """Load ``day`` if given, otherwise the full history."""
    return load_history(feed, table) if day is None else load_day(feed, table, day)


def load_day(feed: Feed, table: DayTable, day: date | str) -> Written:
    """Overwrite one day partition with the feed's records, clearing it if the feed has none."""
    day = parse_day(day)
    with Scratch(table.spark, "fetch") as staging:
        written = table.replace_day(typed(feed.fetch(table.spark, staging, [day])), day)
    log.info("load of %s: %s", day, written)
    return written


def load_history(feed: Feed, table: DayTable) -> Written:
    """Overwrite every day partition that the feed has records for. Other partitions are left unchanged."""
    with Scratch(table.spark, "fetch") as staging, with_default_settings(
        table.spark, _HISTORY_SETTINGS
    ):
        written = table.replace_days(typed(feed.fetch(table.spark, staging)))
    log.info("history load: %s", written)
    return written


def backfill(
    feed: Feed,
    table: DayTable,
    first: date | str,
    last: date | str,
    days_per_step: int = 31,
) -> Written:
    """Reload a date range in batches, with the same effect as calling :func:`load_day` for each day.

    After each batch, its days, including empty ones, are checkpointed in the table's journal. Rerunning
    an interrupted backfill skips those days; rerunning a completed one starts from the beginning.
    """
    days = days_in_range(first, last)
    checkpoint_path = f"backfills/{days[0]}_{days[-1]}.json"
    finished_days = {
        parse_day(day)
        for day in table.stager.journal.read_json(checkpoint_path).get("finished", [])
    }
    if finished_days.issuperset(days):
        finished_days = set()

    written = Written()
    for batch_days in batched(
        [day for day in days if day not in finished_days], days_per_step
    ):
        with Scratch(table.spark, "fetch") as staging:
            records = typed(feed.fetch(table.spark, staging, batch_days))
            written += table.replace_days(
                filter_days(records, batch_days), covering=batch_days
            )
        finished_days.update(batch_days)
        table.stager.journal.write_json(
            checkpoint_path, {"finished": sorted(finished_days)}
        )
        log.info("backfill: %d of %d days finished", len(finished_days), len(days))
    return written
