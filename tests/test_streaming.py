"""Test streaming queries with shuffled micro-batches and failures injected between a write and its checkpoint commit."""

import random
from collections.abc import Callable
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from emberlake.operators.records import flatten_records
from emberlake.plain_sql import load_query_sql
from emberlake.schema import DAY
from emberlake.sources.day_table import DayTable
from emberlake.sources.inputs import read_input, stream_files
from emberlake.streaming import alarms, records, snapshots
from emberlake.streaming.runner import StreamRun
from tests.awkward import generate_edge_case_tables
from tests.building import (
    MON,
    THU,
    TUE,
    WED,
    make_arrow_table,
    list_data_files,
    ids_by_day,
    line,
    record,
    make_snapshot,
    stop,
)
from tests.comparing import assert_matches_sql


class LandingZone:
    """A landing directory with a streaming query that is restarted for each new file."""

    def __init__(
        self, spark, base_dir: Path, name: str, start_stream: Callable, *stream_args
    ):
        self.spark = spark
        self.name = name
        self.follow = start_stream
        self.arguments = stream_args
        self.files = base_dir / "landing"
        self.run = StreamRun(str(base_dir / "checkpoint"))
        self.numbers = count()
        self.files.mkdir()

    def land(self, rows: list[dict]) -> None:
        pq.write_table(
            make_arrow_table(self.name, rows),
            self.files / f"{next(self.numbers)}.parquet",
        )
        self.restart()

    def restart(self) -> None:
        self.follow(
            stream_files(self.spark, str(self.files), self.name),
            *self.arguments,
            self.run,
        ).awaitTermination()

    def land_awkward_rows(self, failing_table: DayTable) -> None:
        """Ingest the edge-case rows in two batches. Fail the second after it writes to `failing_table`, then replay it."""
        first_batch, second_batch = shuffled_halves(self.name)
        self.land(first_batch)
        failing_table.after_write["stop"] = stop
        with pytest.raises(StreamingQueryException, match="Stop"):
            self.land(second_batch)
        failing_table.after_write.clear()
        self.restart()


def shuffled_halves(name: str) -> tuple[list[dict], list[dict]]:
    rows = generate_edge_case_tables()[name]
    random.Random(1).shuffle(rows)
    return rows[::2], rows[1::2]


def corrupt_partition(table: DayTable, day) -> None:
    """Corrupt a day partition's Parquet file so that any job reading it fails."""
    (path,) = Path(table.folder / table.folder_name(day)).glob("*.parquet")
    path.write_text("damaged")


def assert_matches(actual_df, query_name: str, data_dir: str) -> None:
    assert_matches_sql(
        actual_df, load_query_sql("emberlake.streaming", query_name), data_dir
    )


def test_snapshots_overwrite_day_partitions_unless_stale(spark, tmp_path):
    table = DayTable(spark, tmp_path / "table", snapshots.SNAPSHOT_TABLE_SCHEMA)
    landing = LandingZone(
        spark, tmp_path, "day_snapshots", snapshots.follow_snapshots, table
    )
    monday_snapshots = make_snapshot(MON, 2, record("a"), record("b")) + make_snapshot(
        MON, 1, record("c")
    )
    landing.land(monday_snapshots + make_snapshot(TUE, 1, record("d")))
    assert ids_by_day(table) == {MON: "ab", TUE: "d"}
    landing.land(make_snapshot(MON, 5, record("a")) + make_snapshot(TUE, 5))
    assert ids_by_day(table) == {MON: "a"}
    files_before = list_data_files(table.folder.uri)
    landing.land(
        make_snapshot(MON, 4, record("e")) + make_snapshot(TUE, 4, record("f"))
    )
    landing.restart()
    assert list_data_files(table.folder.uri) == files_before


def test_snapshots_split_across_batches_are_fully_loaded(spark, tmp_path, awkward_dir):
    table = DayTable(spark, tmp_path / "table", snapshots.SNAPSHOT_TABLE_SCHEMA)
    LandingZone(
        spark, tmp_path, "day_snapshots", snapshots.follow_snapshots, table
    ).land_awkward_rows(table)
    assert_matches(
        flatten_records(table.read(), DAY, "snapshot_seq"),
        "stream_snapshot_load",
        awkward_dir,
    )


def test_weekly_metrics_recover_from_failure_between_daily_and_weekly_writes(
    spark, tmp_path, awkward_dir
):
    daily, weekly = (
        DayTable(spark, tmp_path / name, snapshots.METRICS_SCHEMA)
        for name in ("daily", "weekly")
    )
    LandingZone(
        spark, tmp_path, "day_snapshots", snapshots.follow_weekly_figures, daily, weekly
    ).land_awkward_rows(daily)
    assert_matches(
        weekly.read().withColumnRenamed(DAY, "week_start"),
        "stream_dashboard_summary",
        awkward_dir,
    )


def test_hourly_counts_deduplicate_redelivered_records(spark, tmp_path, awkward_dir):
    table = DayTable(spark, tmp_path / "table", alarms.HOURLY_SCHEMA)
    LandingZone(
        spark, tmp_path, "landed_records", alarms.follow_hourly_counts, table
    ).land_awkward_rows(table)
    assert_matches(table.read().drop(DAY), "stream_hourly_counts", awkward_dir)


def test_hourly_counts_reject_new_checkpoint_for_existing_table(spark, tmp_path):
    table = DayTable(spark, tmp_path / "table", alarms.HOURLY_SCHEMA)
    landing = LandingZone(
        spark, tmp_path, "landed_records", alarms.follow_hourly_counts, table
    )
    landing.land([line(1, record("a", alarm_dttm="2024-01-01T10:00:00"))])
    landing.run = StreamRun(str(tmp_path / "new checkpoint"))
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        landing.restart()
    assert table.read().first().n_records == 1


def test_episodes_are_independent_of_batch_boundaries(spark, tmp_path, awkward_dir):
    table = DayTable(spark, tmp_path / "table", alarms.EPISODE_SCHEMA)
    LandingZone(
        spark, tmp_path, "landed_records", alarms.follow_episodes, table
    ).land_awkward_rows(table)
    assert_matches(table.read().drop(DAY), "stream_address_episodes", awkward_dir)


def test_late_arriving_call_merges_two_episodes_across_midnight(spark, tmp_path):
    table = DayTable(spark, tmp_path / "table", alarms.EPISODE_SCHEMA)
    landing = LandingZone(
        spark, tmp_path, "landed_records", alarms.follow_episodes, table
    )
    alarm_times = [
        datetime(2024, 1, 1, 23, 20),
        datetime(2024, 1, 2, 0, 20),
        datetime(2024, 1, 1, 23, 50),
    ]
    calls = [
        line(i, {"address": "1 Main St", "alarm_dttm": ts.isoformat()})
        for i, ts in enumerate(alarm_times)
    ]
    landing.land(calls[:2])
    assert table.read().count() == 2
    landing.land(calls[1:])
    assert table.read().collect() == [
        ("1 MAIN ST", alarm_times[0], alarm_times[1], 3, MON)
    ]


def test_call_batch_reads_only_partitions_with_overlapping_episodes(spark, tmp_path):
    def make_calls(address: str, *alarm_times: datetime) -> list[dict]:
        return [
            line(i, {"address": address, "alarm_dttm": ts.isoformat()})
            for i, ts in enumerate(alarm_times)
        ]

    table = DayTable(spark, tmp_path / "table", alarms.EPISODE_SCHEMA)
    landing = LandingZone(
        spark, tmp_path, "landed_records", alarms.follow_episodes, table
    )
    *earlier_times, last_time = [
        datetime(2024, 1, 1) + timedelta(minutes=30 * step) for step in range(160)
    ]
    landing.land(
        make_calls("A", *earlier_times) + make_calls("B", datetime(2024, 1, 2, 12))
    )
    corrupt_partition(table, TUE)
    landing.land(make_calls("A", last_time))
    assert table.read([MON, WED, THU]).collect() == [
        ("A", earlier_times[0], last_time, 160, MON)
    ]


def test_verdicts_are_written_exactly_once_across_restarts(
    spark, tmp_path, awkward_dir
):
    prior_df = read_input(spark, awkward_dir, "prior_incidents")
    output_path = str(tmp_path / "verdicts")
    landing = LandingZone(
        spark,
        tmp_path,
        "landed_records",
        records.follow_verdicts,
        prior_df,
        output_path,
    )
    for batch in shuffled_halves("landed_records"):
        landing.land(batch)
    landing.restart()
    assert_matches(
        spark.read.parquet(output_path), "stream_correction_check", awkward_dir
    )
