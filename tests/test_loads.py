"""Tests for loads, backfills and syncs from the feed."""

from dataclasses import dataclass, field

import pytest
from emberlake.plans.loads import backfill, load
from emberlake.plans.sync import sync, sync_live
from emberlake.schema import AREA_KEYS, DAY
from emberlake.sources.day_table import DayTable, Written
from emberlake.sources.endpoint import FeedError
from emberlake.sources.feed import TableFeed
from tests.building import (
    MON,
    THU,
    TUE,
    WED,
    Stop,
    list_data_files,
    ids_by_day,
    make_raw_df,
    record,
    make_typed_df,
)
from tests.feeds import make_paged_feed

STORED = [
    record("a", MON, battalion="B01"),
    record("b", MON),
    record("c", TUE),
    record("d", WED),
    record("e", None),
]
SOURCE = [
    record("b", MON),
    record("b", MON),
    record("d", WED),
    record("f", THU, ems_units="2.9"),
    record("g", None),
]


@dataclass
class ScriptedFeed:
    """Stub feed that serves one snapshot per fetch and records the requested days. A ``None`` entry raises ``Stop``."""

    states: list
    asked: list = field(default_factory=list)

    def fetch(self, spark, staging, days=None):
        self.asked.append(days and list(days))
        if (snapshot := self.states.pop(0)) is None:
            raise Stop
        return TableFeed(make_raw_df(spark, *snapshot)).fetch(spark, staging, days)


@pytest.fixture
def table(spark, tmp_path) -> DayTable:
    day_table = DayTable(spark, tmp_path, sub_keys=AREA_KEYS)
    day_table.replace_days(make_typed_df(spark, *STORED))
    return day_table


def test_daily_load_overwrites_one_day_and_is_idempotent(table):
    for _ in range(2):
        assert load(make_paged_feed(*SOURCE), table, "2024-01-01") == Written(
            2, frozenset({MON})
        )
        assert ids_by_day(table) == {MON: "bb", TUE: "c", WED: "d", None: "e"}


def test_daily_load_clears_partition_missing_from_feed(table):
    assert load(make_paged_feed(*SOURCE), table, TUE) == Written(
        emptied=frozenset({TUE})
    )
    assert ids_by_day(table) == {MON: "ab", WED: "d", None: "e"}


def test_history_load_overwrites_only_partitions_present_in_feed(table):
    assert load(make_paged_feed(*SOURCE), table) == Written(
        5, frozenset({MON, WED, THU, None})
    )
    assert ids_by_day(table) == {MON: "bb", TUE: "c", WED: "d", THU: "f", None: "g"}
    assert table.read([THU]).first().ems_units == 2


@pytest.mark.parametrize("day", [MON, None])
def test_failed_request_aborts_load_and_leaves_table_unchanged(table, day):
    files_before = list_data_files(table.folder.uri)
    with pytest.raises(Exception, match="status 503"):
        load(make_paged_feed(*SOURCE, page_size=1, fails_at=1), table, day)
    assert list_data_files(table.folder.uri) == files_before


@pytest.mark.parametrize("day", ["2024-02-30", "", "false"])
def test_malformed_day_raises_instead_of_loading_history(spark, tmp_path, day):
    with pytest.raises(ValueError):
        load(ScriptedFeed([]), DayTable(spark, tmp_path), day)


def test_backfill_resumes_after_interruption_and_restarts_after_completion(table):
    feed = ScriptedFeed([SOURCE, None, SOURCE, SOURCE])
    with pytest.raises(Stop):
        backfill(feed, table, MON, THU, days_per_step=2)
    backfill(feed, table, MON, THU, days_per_step=2)
    assert ids_by_day(table) == {MON: "bb", WED: "d", THU: "f", None: "e"}
    assert backfill(feed, table, MON, THU) == Written(
        4, frozenset({MON, WED, THU}), frozenset({TUE})
    )
    assert feed.asked == [[MON, TUE], [WED, THU], [WED, THU], [MON, TUE, WED, THU]]


def test_sync_writes_only_changed_partitions_and_rerun_is_noop(spark, table):
    source_df = make_typed_df(spark, *SOURCE)
    files_before = list_data_files(table.folder.uri)
    statuses = dict(sync(source_df, table).select(DAY, "day_status").collect())
    assert statuses == {
        MON: "changed",
        TUE: "removed",
        WED: "same",
        THU: "added",
        None: "changed",
    }
    assert ids_by_day(table) == {MON: "bb", WED: "d", THU: "f", None: "g"}
    files_after = list_data_files(table.folder.uri)
    assert [path.split("/")[0] for path in files_before & files_after] == [
        f"{DAY}={WED}"
    ]
    assert {row.day_status for row in sync(source_df, table).collect()} == {"same"}
    assert list_data_files(table.folder.uri) == files_after


def test_live_sync_refetches_days_that_changed_between_fetches(table):
    incomplete_snapshot = SOURCE[1:]
    feed = ScriptedFeed([SOURCE, incomplete_snapshot, SOURCE, SOURCE])
    sync_live(feed, table)
    assert feed.asked == [None, None, [MON], [MON]]
    assert ids_by_day(table) == {MON: "bb", WED: "d", THU: "f", None: "g"}


def test_live_sync_writes_stable_days_and_raises_for_unstable_days(table):
    with pytest.raises(FeedError, match=f"still changing .*: {MON}$"):
        sync_live(ScriptedFeed([SOURCE, SOURCE[1:]]), table, max_fetches=2)
    assert ids_by_day(table) == {MON: "ab", WED: "d", THU: "f", None: "g"}
