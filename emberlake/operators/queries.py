"""Queries that apply the operators to the input tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from emberlake.functions.times import period_start
from emberlake.operators import (
    dedup,
    diff,
    paging,
    records,
    sampling,
    snapshots,
    stacking,
)
from emberlake.schema import AREA_KEYS, DAY, TEXT_FIELDS
from emberlake.sources.inputs import read_input, read_typed


def typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed records as a load would store them, with integer fields cast and the incident day added."""
    return read_typed(spark, data_dir).select(
        DAY, *TEXT_FIELDS, *records.point_columns()
    )


def distinct_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct day in the feed with its row count."""
    return records.count_rows_per_day(
        records.with_day(read_input(spark, data_dir, "source_incidents"))
    )


def incident_list_page(
    spark: SparkSession, data_dir: str, offset: int = 500, limit: int = 50_000
) -> DataFrame:
    """Return one page of feed records using a deterministic ordering."""
    keys = ["incident_date", "id", "alarm_dttm", "address"]
    return paging.page(
        read_input(spark, data_dir, "source_incidents").select(keys),
        keys,
        offset,
        limit,
    )


def append_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the prior and current pulls of the feed into one flattened raw table."""
    prior, source = (
        read_input(spark, data_dir, name)
        for name in ("prior_incidents", "source_incidents")
    )
    pulls = stacking.union_pulls({"prior": prior, "source": source})
    return records.flatten_records(pulls, "pull_name")


def day_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the stored records still match the feed for each day."""
    return diff.diff_days(
        read_typed(spark, data_dir), read_typed(spark, data_dir, "prior_incidents")
    )


def record_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record inserts, updates and deletes since the prior pull."""
    prior, source = (
        read_input(spark, data_dir, name)
        for name in ("prior_incidents", "source_incidents")
    )
    return diff.diff_records(prior, source)


def record_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's version history across the snapshots of its day."""
    return snapshots.build_version_history(read_input(spark, data_dir, "day_snapshots"))


def table_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 1, 8)
) -> DataFrame:
    """Return a point-in-time view of the records available at ``as_of``."""
    return snapshots.records_as_of(
        read_input(spark, data_dir, "day_snapshots"), as_of
    ).select(
        "snapshot_day",
        "snapshot_seq",
        "id",
        "primary_situation",
        "close_dttm",
        "suppression_personnel",
    )


def incident_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed by id, keeping the most complete record."""
    return dedup.get_most_complete_per_id(
        read_input(spark, data_dir, "source_incidents"), ["id", *dedup.TIE_BREAKERS]
    )


def exposure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per incident with its exposure and casualty counts."""
    return dedup.aggregate_exposures(read_input(spark, data_dir, "source_incidents"))


def dashboard_sample(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Return a weighted sample, stratified by month, district and battalion, that is small enough for desktop tools."""
    df = records.with_partition_keys(
        read_input(spark, data_dir, "source_incidents")
    ).select(
        period_start(DAY, "month").alias("month_start"),
        *AREA_KEYS,
        "id",
        "alarm_dttm",
        "primary_situation",
    )
    return sampling.stratified_sample(df, ["month_start", *AREA_KEYS], size)
