"""Run each streaming query to completion on the input tables and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from emberlake.operators.records import flatten_records
from emberlake.schema import DAY
from emberlake.scratch import Scratch
from emberlake.sources.inputs import read_input, stream_input
from emberlake.sources.scratch_tables import create_scratch_table
from emberlake.streaming import alarms, records, snapshots
from emberlake.streaming.runner import StreamRun


def _new_run(spark: SparkSession) -> StreamRun:
    return StreamRun(Scratch(spark, "stream").uri)


def stream_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite day partitions with incoming snapshots and return the resulting table."""
    table = create_scratch_table(spark, snapshots.SNAPSHOT_TABLE_SCHEMA)
    snapshots_df = stream_input(spark, data_dir, "day_snapshots")
    snapshots.follow_snapshots(snapshots_df, table, _new_run(spark)).awaitTermination()
    return flatten_records(table.read(), DAY, "snapshot_seq")


def stream_dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly district and battalion totals, updated incrementally as snapshots arrive."""
    daily_table, weekly_table = (
        create_scratch_table(spark, snapshots.METRICS_SCHEMA) for _ in range(2)
    )
    snapshots_df = stream_input(spark, data_dir, "day_snapshots")
    snapshots.follow_weekly_figures(
        snapshots_df, daily_table, weekly_table, _new_run(spark)
    ).awaitTermination()
    return weekly_table.read().withColumnRenamed(DAY, "week_start")


def stream_correction_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landed record as new, unchanged, corrected or moved relative to the prior extract."""
    lines = stream_input(spark, data_dir, "landed_records")
    prior_df = read_input(spark, data_dir, "prior_incidents")
    output_path = Scratch(spark, "verdicts").uri
    records.follow_verdicts(
        lines, prior_df, output_path, _new_run(spark)
    ).awaitTermination()
    return spark.read.schema(records.VERDICT_SCHEMA).parquet(output_path)


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alarms per hour and battalion, deduplicating redelivered records."""
    table = create_scratch_table(spark, alarms.HOURLY_SCHEMA)
    lines = stream_input(spark, data_dir, "landed_records")
    alarms.follow_hourly_counts(lines, table, _new_run(spark)).awaitTermination()
    return table.read().drop(DAY)


def stream_address_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize calls by address into episodes to identify rekindled fires and recurring alarms."""
    table = create_scratch_table(spark, alarms.EPISODE_SCHEMA)
    lines = stream_input(spark, data_dir, "landed_records")
    alarms.follow_episodes(lines, table, _new_run(spark)).awaitTermination()
    return table.read().drop(DAY)
