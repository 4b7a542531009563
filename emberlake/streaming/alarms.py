"""Streaming alarm aggregations over landed JSON Lines records.

Records can arrive months late or be redelivered, and each must be counted exactly once. These streams therefore use
no watermark, and keep one small key per distinct alarm in the state store. Each micro-batch is fully consumed before
checking whether it was already committed, because the state of a replayed batch would otherwise not be saved.
"""

import math
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, to_date, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, TimestampNTZType

from emberlake.functions.casts import blank_to_null
from emberlake.functions.text import normal_address
from emberlake.functions.times import (
    HOUR_SECONDS,
    floor_to,
    from_seconds,
    parse_epoch_seconds,
    to_seconds,
)
from emberlake.operators.hints import with_computed
from emberlake.operators.records import collect_distinct_days
from emberlake.schema import BATTALION, DAY, build_struct
from emberlake.scratch import Scratch
from emberlake.sources.day_table import DayTable
from emberlake.sources.landed import readable_records
from emberlake.streaming.runner import BatchCommitTracker, StreamRun

Span = tuple[int, int]

HOURLY_SCHEMA = build_struct(
    hour_start=TimestampNTZType(),
    battalion=StringType(),
    n_records=LongType(),
    incident_day=DateType(),
)
EPISODE_SCHEMA = build_struct(
    address=StringType(),
    first_alarm=TimestampNTZType(),
    last_alarm=TimestampNTZType(),
    n_calls=LongType(),
    incident_day=DateType(),
)


def follow_hourly_counts(
    lines: DataFrame, table: DayTable, run: StreamRun
) -> StreamingQuery:
    """Maintain record counts per clock hour and battalion, deduplicating on ID, alarm time and battalion."""
    records_df = readable_records(lines, ["id", "alarm_dttm", BATTALION])
    deduplicated_df = (
        with_computed(records_df, second=parse_epoch_seconds("alarm_dttm"))
        .filter("id <> '' AND second IS NOT NULL")
        .select("id", "second", blank_to_null(BATTALION).alias(BATTALION))
        .dropDuplicates()
    )

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        hour_start = from_seconds(floor_to(col("second"), HOUR_SECONDS)).alias(
            "hour_start"
        )
        counts_df = batch_df.groupBy(hour_start, BATTALION).agg(
            count("*").alias("n_records")
        )
        with Scratch(table.spark, "counts") as scratch:
            updates_df = scratch.keep(counts_df.withColumn(DAY, to_date("hour_start")))
            tracker = BatchCommitTracker(table, batch_id)
            if not tracker.is_applied:
                grouped = (
                    table.read(collect_distinct_days(updates_df))
                    .unionByName(updates_df)
                    .groupBy(DAY, "hour_start", BATTALION)
                )
                table.replace_days(
                    grouped.agg(F.sum("n_records").alias("n_records")),
                    note=tracker.note(),
                )

    return run.for_each_batch(deduplicated_df, upsert_counts)


def follow_episodes(
    lines: DataFrame, table: DayTable, run: StreamRun, gap_seconds: int = 1800
) -> StreamingQuery:
    """Sessionize calls by address into episodes in which consecutive calls are at most ``gap_seconds`` apart.

    Episodes are partitioned by start day and never finalized, so a late call can still extend an episode or merge
    it with the next. The table metadata tracks the time span of each day's episodes, so a batch reads only the
    partitions within the gap of its calls, and rewrites only those containing a changed episode.
    """
    records_df = readable_records(lines, ["address", "alarm_dttm"])
    calls_df = with_computed(
        records_df, address=normal_address(), second=parse_epoch_seconds("alarm_dttm")
    )
    deduplicated_df = calls_df.select("address", "second").dropna().dropDuplicates()

    def upsert_episodes(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(table.spark, "episodes") as scratch:
            updates_df = scratch.keep(_preaggregate_calls(batch_df, gap_seconds))
            tracker = BatchCommitTracker(table, batch_id)
            if tracker.is_applied:
                return
            spans = {
                day: tracker.state.get(str(day), (-math.inf, math.inf))
                for day in table.days()
            }
            candidate_days = _find_days_within_gap(
                gap_seconds, spans, _get_daily_spans(updates_df).values()
            )
            existing_df = (
                table.read(candidate_days)
                .join(updates_df, "address", "left_semi")
                .withColumn("is_new", lit(False))
            )
            intervals_df = _assign_episode_ids(
                existing_df.unionByName(updates_df.withColumn("is_new", lit(True))),
                gap_seconds,
            )
            is_affected = bool_or("is_new").over(
                Window.partitionBy("address", "episode")
            )
            affected_days = collect_distinct_days(
                intervals_df.withColumn("is_touched", is_affected).filter("is_touched")
            )
            episodes_df = scratch.keep(
                _merge_episodes(
                    table.read(affected_days).unionByName(updates_df), gap_seconds
                )
            )
            spans |= dict.fromkeys(affected_days) | _get_daily_spans(episodes_df)
            table.replace_days(
                episodes_df,
                affected_days,
                tracker.note({str(day): span for day, span in spans.items()}),
            )

    return run.for_each_batch(deduplicated_df, upsert_episodes)


def _get_daily_spans(episodes_df: DataFrame) -> dict[date, Span]:
    """Return the earliest and latest alarm times, in epoch seconds, for the episodes starting on each day."""
    spans_df = episodes_df.groupBy(DAY).agg(
        to_seconds(F.min("first_alarm")), to_seconds(F.max("last_alarm"))
    )
    return {day: (start, end) for day, start, end in spans_df.collect()}


def _find_days_within_gap(
    gap_seconds: int, stored_spans: dict[date, Span | None], new_spans: Collection[Span]
) -> list[date]:
    def is_within_gap(span: Span) -> bool:
        return any(
            span[0] - gap_seconds <= end and start <= span[1] + gap_seconds
            for start, end in new_spans
        )

    return [day for day, span in stored_spans.items() if span and is_within_gap(span)]


def _preaggregate_calls(calls_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate each address's calls into time buckets of ``gap_seconds`` before sorting.

    Calls in the same bucket always belong to one episode. This bounds the rows per day, even for heavily skewed addresses.
    """
    return (
        calls_df.groupBy("address", floor_to(col("second"), gap_seconds))
        .agg(
            from_seconds(F.min("second")).alias("first_alarm"),
            from_seconds(F.max("second")).alias("last_alarm"),
            count("*").alias("n_calls"),
        )
        .withColumn(DAY, to_date("first_alarm"))
        .select(EPISODE_SCHEMA.names)
    )


def _assign_episode_ids(intervals_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Add an ``episode`` ID shared by an address's intervals that overlap or are at most ``gap_seconds`` apart."""
    window = Window.partitionBy("address").orderBy("first_alarm")
    max_previous_end = F.max(to_seconds(col("last_alarm"))).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start_flag = when(
        to_seconds(col("first_alarm")) <= max_previous_end + gap_seconds, 0
    ).otherwise(1)
    return intervals_df.withColumn("starts", start_flag).withColumn(
        "episode", F.sum("starts").over(window)
    )


def _merge_episodes(intervals_df: DataFrame, gap_seconds: int) -> DataFrame:
    return (
        _assign_episode_ids(intervals_df, gap_seconds)
        .groupBy("address", "episode")
        .agg(
            F.min("first_alarm").alias("first_alarm"),
            F.max("last_alarm").alias("last_alarm"),
            F.sum("n_calls").alias("n_calls"),
            F.min(DAY).alias(DAY),
        )
    )
