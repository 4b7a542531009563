"""Queries that run the batch jobs on a data folder's tables. Each writes to scratch tables and reads them back."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, lit, sequence

from emberlake.functions.times import parse_day_range
from emberlake.operators.records import flatten_records, count_rows_per_day
from emberlake.operators.stacking import append
from emberlake.plans import loads, replay, star, summaries, sync, warehouse
from emberlake.schema import DAY
from emberlake.scratch import Scratch, materialize
from emberlake.sources.day_table import DayTable
from emberlake.sources.feed import TableFeed
from emberlake.sources.inputs import read_input, read_typed
from emberlake.sources.scratch_tables import create_scratch_table, load_scratch_table


def loaded_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full history into an empty table, and return the reported counts alongside the stored row count."""
    table = create_scratch_table(spark)
    written = loads.load_history(
        TableFeed(read_input(spark, data_dir, "source_incidents")), table
    )
    return table.read().agg(
        lit(len(written.days)).alias("days_loaded"),
        lit(written.rows).cast("long").alias("rows_loaded"),
        count("*").alias("rows_stored"),
    )


def recorded_run_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded runs, and return each resulting record with the ID of the run that wrote it."""
    table = create_scratch_table(spark, replay.REPLAYED_SCHEMA)
    replay.replay_runs(
        read_input(spark, data_dir, "load_runs"),
        read_input(spark, data_dir, "feed_pages"),
        table,
    )
    return table.read().select(
        DAY, "run_id", "id", "incident_number", "suppression_personnel"
    )


def recorded_sync_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the days whose recorded sync fetches match, and return each day's fetch statistics and row count."""
    table = create_scratch_table(spark)
    fetch_stats = replay.replay_fetches(
        read_input(spark, data_dir, "sync_responses"), table
    )
    return fetch_stats.join(count_rows_per_day(table.read()), DAY, "left").fillna(
        {"n_rows": 0}
    )


def day_range_backfill(
    spark: SparkSession,
    data_dir: str,
    first: str = "2023-11-01",
    last: str = "2023-12-31",
) -> DataFrame:
    """Backfill a date range of the stored table from the feed, and return daily row counts before and after."""
    first, last = map(lit, bounds := parse_day_range(first, last))
    table = load_scratch_table(spark, data_dir, "prior_incidents")
    counts_before = materialize(count_rows_per_day(table.read()))
    loads.backfill(
        TableFeed(read_input(spark, data_dir, "source_incidents")), table, *bounds
    )

    records_after = table.read().select(
        DAY, lit(True).alias("is_stored"), "suppression_personnel"
    )
    date_spine = spark.range(1).select(explode(sequence(first, last)).alias(DAY))
    return (
        append([counts_before, records_after, date_spine], by_name=True)
        .groupBy(
            DAY, coalesce(col(DAY).between(first, last), lit(False)).alias("in_range")
        )
        .agg(
            coalesce(F.sum("n_rows"), lit(0)).alias("rows_before"),
            count("is_stored").alias("rows_after"),
            F.sum("suppression_personnel").alias("suppression_personnel"),
        )
    )


def mirror_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the stored table with the feed, and return each record with its day's pre-sync diff status."""
    table = load_scratch_table(spark, data_dir, "prior_incidents")
    differences = sync.sync(read_typed(spark, data_dir), table)
    statuses = materialize(
        differences.select(col(DAY).alias("compared_day"), "day_status")
    )
    return flatten_records(
        table.read().join(statuses, expr(f"{DAY} <=> compared_day"), "left"),
        DAY,
        "day_status",
    )


def summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary of the prior extract, then refresh the days that have snapshots."""
    summary_table = create_scratch_table(spark, summaries.SUMMARY_SCHEMA)
    summaries.write_summary(
        read_typed(spark, data_dir, "prior_incidents"), summary_table
    )
    summaries.refresh_summary(
        read_input(spark, data_dir, "day_snapshots"), summary_table
    )
    return summary_table.read()


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct incidents and addresses per week, month and year from stored daily sketches."""
    sketch_table = create_scratch_table(spark, summaries.SKETCH_SCHEMA)
    summaries.write_sketches(read_typed(spark, data_dir), sketch_table)
    return summaries.estimate_distinct_counts(sketch_table.read())


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the feed, and return each fact with its dimension attributes."""
    root = Scratch(spark, "star").uri
    star.build_star_schema(read_typed(spark, data_dir), root)
    attributes = [column for columns in star.DIMENSIONS.values() for column in columns]
    return star.read_star_schema(spark, root).select(
        "id", "suppression_personnel", *attributes
    )


def warehouse_sql_report(
    spark: SparkSession,
    data_dir: str,
    new_day: str = "2024-01-20",
    first: str = "2024-01-01",
    last: str = "2024-01-31",
) -> DataFrame:
    """Publish the stored table to the catalog, load one more day, and run a SQL report on the updated table."""
    table = load_scratch_table(spark, data_dir, "prior_incidents")
    table_name = f"incidents_{uuid.uuid4().hex}"
    warehouse.publish_table(table, table_name)
    loads.load_day(
        TableFeed(read_input(spark, data_dir, "source_incidents")), table, new_day
    )
    return warehouse.query_weekly_battalion_totals(spark, table_name, first, last)
