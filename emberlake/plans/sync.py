"""Sync the stored table with the feed, including historical corrections and deletions."""

import logging
from collections import Counter
from collections.abc import Collection

from pyspark.sql import DataFrame

from emberlake.operators.diff import compare_digests, compute_day_digests
from emberlake.operators.records import filter_days, typed
from emberlake.operators.stacking import append, union_pulls
from emberlake.plans.checks import require_same_days
from emberlake.schema import DAY
from emberlake.scratch import Scratch, materialize
from emberlake.sources.day_table import Day, DayTable
from emberlake.sources.endpoint import FeedError
from emberlake.sources.feed import Feed

log = logging.getLogger(__name__)


def sync(
    source: DataFrame, table: DayTable, leaving: Collection[Day] = ()
) -> DataFrame:
    """Update ``table`` to match the typed records in ``source``, and return the pre-sync diff for each day.

    Only days that differ are overwritten, then read back and verified. Days in ``leaving`` are skipped.
    """
    table.recover()
    digests = materialize(
        union_pulls(
            {
                "source": compute_day_digests(source),
                "stored": compute_day_digests(table.read()),
            }
        )
    )
    source_digests, stored_digests = (
        digests.filter(digests.pull_name == side) for side in ("source", "stored")
    )
    differences = compare_digests(source_digests, stored_digests)
    mismatches = (
        differences.filter("day_status <> 'same'").select(DAY, "day_status").collect()
    )
    stale_days = {day: status for day, status in mismatches if day not in leaving}
    if stale_days:
        table.replace_days(filter_days(source, stale_days), covering=stale_days)
        require_same_days(
            filter_days(source_digests, stale_days),
            compute_day_digests(table.read(stale_days)),
        )
    log.info("sync: %s", dict(Counter(stale_days.values())) or "nothing to do")
    return differences


def sync_live(feed: Feed, table: DayTable, max_fetches: int = 6) -> DataFrame:
    """Run :func:`sync` against a feed that may change while it is being read.

    If any days are still unstable after ``max_fetches``, sync the rest and raise ``FeedError`` listing those skipped.
    """
    if max_fetches < 2:
        raise ValueError("it takes two fetches to see that a day has settled")
    with Scratch(table.spark, "fetch") as staging:
        records, unstable_days = _fetch_until_stable(feed, table, staging, max_fetches)
        differences = sync(records, table, leaving=unstable_days)
    if unstable_days:
        days = ", ".join(sorted(map(str, unstable_days)))
        raise FeedError(
            f"these days were still changing after {max_fetches} fetches, and keep their rows: {days}"
        )
    return differences


def _fetch_until_stable(
    feed: Feed, table: DayTable, staging: Scratch, max_fetches: int
) -> tuple[DataFrame, set[Day]]:
    """Return typed records for days that match across two consecutive fetches, and the days that never matched.

    An insert or delete during a scan shifts every later offset, so pagination silently duplicates or skips
    records. After the first two scans only unstable days are refetched, unless the null day is among them:
    records without a day cannot be requested separately, so they require a full scan.
    """
    stable_dfs, unstable_days = [], None
    previous_digests = staging.keep(
        compute_day_digests(typed(feed.fetch(table.spark, staging)))
    )
    for _ in range(max_fetches - 1):
        days_to_fetch = (
            None
            if unstable_days is None or None in unstable_days
            else sorted(unstable_days)
        )
        records = typed(feed.fetch(table.spark, staging, days_to_fetch))
        records = staging.keep(
            records if unstable_days is None else filter_days(records, unstable_days)
        )
        digests = staging.keep(compute_day_digests(records))
        statuses = dict(
            compare_digests(digests, previous_digests)
            .select(DAY, "day_status")
            .collect()
        )
        unstable_days = {day for day, status in statuses.items() if status != "same"}
        stable_dfs.append(filter_days(records, statuses.keys() - unstable_days))
        if not unstable_days:
            break
        log.info("%d days changed between two fetches", len(unstable_days))
        previous_digests = filter_days(digests, unstable_days)
    return append(stable_dfs), unstable_days
