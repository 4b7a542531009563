"""Streaming ingestion of daily snapshots. Each day converges to the snapshot with the highest sequence number."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType

from emberlake.functions.times import period_start
from emberlake.operators.records import filter_days
from emberlake.operators.snapshots import (
    get_latest_snapshot_seqs,
    extract_snapshot_records,
)
from emberlake.schema import AREA_KEYS, DAY, STORED_SCHEMA, build_struct
from emberlake.scratch import Scratch
from emberlake.sources.day_table import DayTable
from emberlake.streaming.runner import BatchCommitTracker, StreamRun

METRICS = ("n_rows", "suppression_personnel", "civilian_injuries")
SNAPSHOT_TABLE_SCHEMA = build_struct(STORED_SCHEMA, snapshot_seq=LongType())
METRICS_SCHEMA = build_struct(
    incident_day=DateType(),
    **dict.fromkeys(AREA_KEYS, StringType()),
    **dict.fromkeys(METRICS, LongType())
)


def follow_snapshots(
    snapshots: DataFrame, table: DayTable, run: StreamRun
) -> StreamingQuery:
    """Overwrite each snapshot's day partition in ``table``, unless a newer snapshot has already been applied."""
    return run.for_each_batch(
        snapshots,
        lambda batch_df, batch_id: _apply_snapshot_batch(
            batch_df, batch_id, table, lambda df: df
        ),
    )


def follow_weekly_figures(
    snapshots: DataFrame, daily: DayTable, weekly: DayTable, run: StreamRun
) -> StreamingQuery:
    """Maintain ``METRICS`` per week, district and battalion in ``weekly``, partitioned by each week's Monday.

    A new snapshot must retract the metrics it supersedes, so daily aggregates are also stored in ``daily`` and
    the weeks affected by a batch are recomputed from them.
    """

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        days = _apply_snapshot_batch(
            batch_df,
            batch_id,
            daily,
            lambda df: _sum_metrics(df.withColumn("n_rows", lit(1))),
        )
        week_starts = {day - timedelta(days=day.weekday()) for day in days}
        daily_df = daily.read(
            week_start + timedelta(days=offset)
            for week_start in week_starts
            for offset in range(7)
        )
        weekly.replace_days(
            _sum_metrics(daily_df.withColumn(DAY, period_start(DAY, "week"))),
            covering=week_starts,
        )

    return run.for_each_batch(snapshots, update_metrics)


def _sum_metrics(df: DataFrame) -> DataFrame:
    return df.groupBy(DAY, *AREA_KEYS).agg(
        *(F.sum(name).alias(name) for name in METRICS)
    )


def _apply_snapshot_batch(
    batch_df: DataFrame,
    batch_id: int,
    table: DayTable,
    transform: Callable[[DataFrame], DataFrame],
) -> set[date]:
    """Apply a micro-batch of snapshots to ``table`` and return all days present in the batch.

    Commit metadata tracks each day's sequence number, even for empty days. A higher number overwrites the partition
    and a lower one is ignored. An equal number continues a snapshot split across batches, so its rows are appended.
    """
    tracker = BatchCommitTracker(table, batch_id)
    with Scratch(table.spark, "snapshots") as scratch:
        latest_seqs_df = scratch.keep(get_latest_snapshot_seqs(batch_df))
        batch_seqs = dict(latest_seqs_df.collect())
        stored_seqs = {
            date.fromisoformat(day): seq for day, seq in tracker.state.items()
        }
        append_days = {
            day for day, seq in batch_seqs.items() if stored_seqs.get(day) == seq
        }
        newer_seqs = {
            day: seq
            for day, seq in batch_seqs.items()
            if day not in stored_seqs or stored_seqs[day] < seq
        }
        if (append_days or newer_seqs) and not tracker.is_applied:
            records_df = filter_days(
                extract_snapshot_records(batch_df, latest_seqs_df),
                [*append_days, *newer_seqs],
            )
            commit_metadata = tracker.note(
                {str(day): seq for day, seq in (stored_seqs | newer_seqs).items()}
            )
            table.add_rows(
                transform(records_df), emptying=newer_seqs, note=commit_metadata
            )
    return set(batch_seqs)
