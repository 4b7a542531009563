"""Rebuild the table from recorded responses without calling the feed again."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    shiftleft,
    struct,
    unix_date,
)
from pyspark.sql.types import LongType

from emberlake.functions.times import parse_exact_day
from emberlake.operators.diff import compute_day_digests
from emberlake.operators.records import collect_distinct_days, typed
from emberlake.schema import DAY, STORED_SCHEMA, build_struct
from emberlake.scratch import Scratch, materialize
from emberlake.sources.day_table import DayTable, Written
from emberlake.sources.recorded import (
    is_page_consumed,
    build_page_index,
    page_records,
    compute_run_progress,
)

REPLAYED_SCHEMA = build_struct(STORED_SCHEMA, run_id=LongType())


def replay_runs(runs: DataFrame, responses: DataFrame, table: DayTable) -> Written:
    """Apply the recorded runs to ``table`` as if they had executed in ``(started_at, run_id)`` order.

    A run with a ``day_arg`` overwrites that day, even if it has no records; one without overwrites each day it has
    records for. Runs with a malformed argument or a missing page are skipped. Since only the latest write to each
    day matters, all runs are resolved together, and only the pages of each day's latest run are fully parsed.
    """
    with Scratch(table.spark, "replay") as scratch:
        page_index = scratch.keep(build_page_index(responses))
        valid_runs = runs.withColumn("run_day", parse_exact_day("day_arg")).filter(
            "day_arg IS NULL OR run_day IS NOT NULL"
        )
        complete_runs = scratch.keep(
            compute_run_progress(valid_runs, page_index).filter("is_complete")
        )
        history_pages = page_index.join(
            complete_runs.filter("run_day IS NULL"), "run_id"
        ).filter(is_page_consumed())
        day_writes = (
            complete_runs.filter("run_day IS NOT NULL")
            .select(col("run_day").alias(DAY), "started_at", "run_id")
            .union(history_pages.select(explode("days"), "started_at", "run_id"))
        )
        last_writers = scratch.keep(
            day_writes.groupBy(DAY).agg(
                expr("max_by(run_id, struct(started_at, run_id)) AS run_id")
            )
        )

        records = _parse_consumed_pages(
            responses, complete_runs.join(last_writers, "run_id", "left_semi")
        )
        matches_last_writer = expr(
            f"record.run_id = writer.run_id AND record.{DAY} <=> writer.{DAY}"
        )
        dated_records = records.withColumn(DAY, coalesce("run_day", DAY)).alias(
            "record"
        )
        return table.replace_days(
            dated_records.join(
                last_writers.alias("writer"), matches_last_writer, "left_semi"
            ),
            collect_distinct_days(last_writers),
        )


def replay_fetches(responses: DataFrame, table: DayTable) -> DataFrame:
    """Store the confirmed fetches of a recorded sync that read each day several times from a changing feed.

    A fetch is complete if it has every page up to an empty one. It may still have missing or duplicate records, so
    it is confirmed only if its typed records match the day's previous complete fetch. The latest confirmed
    fetch overwrites its day, and days without one are left unchanged.

    Returns ``n_fetches``, ``n_complete`` and ``stored_fetch`` (the stored fetch's number, or null) for each day.
    """
    fetch_id = shiftleft(unix_date("feed_day").cast("long"), 32) + col("fetch_number")
    responses = responses.withColumns(
        {"run_id": fetch_id, "page_offset": col("page_number")}
    )
    fetches = responses.select(
        "run_id", "feed_day", "fetch_number", lit(1).alias("page_limit")
    ).distinct()
    responses = responses.drop("feed_day", "fetch_number")
    with Scratch(table.spark, "replay") as scratch:
        fetches = scratch.keep(
            compute_run_progress(fetches, build_page_index(responses))
        )
        complete_fetches = fetches.filter("is_complete")
        digests = complete_fetches.join(
            compute_day_digests(
                _parse_consumed_pages(responses, complete_fetches), by="run_id"
            ),
            "run_id",
            "left",
        )
        fingerprint = struct("n_rows", "digest")
        is_confirmed = (
            lag(fingerprint).over(
                Window.partitionBy("feed_day").orderBy("fetch_number")
            )
            == fingerprint
        )
        confirmed_fetches = digests.withColumn("is_confirmed", is_confirmed).filter(
            "is_confirmed"
        )
        latest_confirmed = scratch.keep(
            confirmed_fetches.groupBy("feed_day").agg(
                F.max("fetch_number").alias("fetch_number")
            )
        )

        records = _parse_consumed_pages(
            responses,
            complete_fetches.join(
                latest_confirmed, latest_confirmed.columns, "left_semi"
            ),
        )
        table.replace_days(
            records.withColumn(DAY, col("feed_day")),
            collect_distinct_days(latest_confirmed.toDF(DAY, "fetch_number")),
        )
        fetch_counts = fetches.groupBy("feed_day").agg(
            count("*"), count_if("is_complete")
        )
        fetch_stats = fetch_counts.join(latest_confirmed, "feed_day", "left")
        return materialize(
            fetch_stats.toDF(DAY, "n_fetches", "n_complete", "stored_fetch")
        )


def _parse_consumed_pages(responses: DataFrame, run_progress: DataFrame) -> DataFrame:
    """Return typed records from the pages that each run in ``run_progress`` consumed before stopping."""
    return typed(
        page_records(responses.join(run_progress, "run_id").filter(is_page_consumed()))
    )
