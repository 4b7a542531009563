"""Operators for full snapshots of individual days.

A snapshot consists of the rows with the same ``snapshot_day`` and ``snapshot_seq``, each holding one raw
``record``. A higher sequence number means a later snapshot, regardless of arrival order. An empty snapshot is
represented by a row with a null record.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lag, lead, lit, max_by, when

from emberlake.functions.comparing import row_hash
from emberlake.operators.records import typed
from emberlake.schema import DAY, RAW_SCHEMA
from emberlake.scratch import materialize

SNAPSHOT_KEYS = ["snapshot_day", "snapshot_seq"]


def get_latest_snapshot_seqs(snapshots: DataFrame) -> DataFrame:
    """Return the highest ``snapshot_seq`` for each day."""
    return snapshots.groupBy("snapshot_day").agg(
        F.max("snapshot_seq").alias("snapshot_seq")
    )


def extract_snapshot_records(
    snapshots: DataFrame, selected_keys: DataFrame
) -> DataFrame:
    """Return the typed records of the selected snapshots, overriding each incident day with the snapshot day."""
    selected_rows = snapshots.filter("record IS NOT NULL").join(
        selected_keys, SNAPSHOT_KEYS, "left_semi"
    )
    return typed(selected_rows.select(*SNAPSHOT_KEYS, "record.*")).withColumn(
        DAY, col("snapshot_day")
    )


def records_as_of(snapshots: DataFrame, as_of: datetime) -> DataFrame:
    """Return the records from each day's latest snapshot that had landed by the timezone-naive ``as_of`` timestamp."""
    landed = snapshots.filter(
        col("landed_at") <= lit(as_of.isoformat()).cast("timestamp_ntz")
    )
    return extract_snapshot_records(
        landed, materialize(get_latest_snapshot_seqs(landed))
    )


def build_version_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of each id within a day.

    A version is a run of consecutive snapshots in which the id has the same set of records. It is valid from
    ``from_seq`` until ``to_seq`` (exclusive), and ``ended_by`` is ``changed`` or ``deleted``. Both ``to_seq`` and
    ``ended_by`` are null for a current version. Each id's rows are first aggregated to one digest per snapshot,
    so window partition size is bounded by the day's snapshot count.
    """
    next_seqs = materialize(
        snapshots.select(SNAPSHOT_KEYS)
        .distinct()
        .withColumn(
            "to_seq",
            lead("snapshot_seq").over(
                Window.partitionBy("snapshot_day").orderBy("snapshot_seq")
            ),
        )
    )
    states = (
        snapshots.select(*SNAPSHOT_KEYS, "record.*")
        .filter("id <> ''")
        .select(
            *SNAPSHOT_KEYS,
            "id",
            "primary_situation",
            row_hash(RAW_SCHEMA).alias("content")
        )
        .distinct()
        .groupBy(*SNAPSHOT_KEYS, "id")
        .agg(
            bit_xor("content").alias("state"),
            F.min("primary_situation").alias("situation"),
        )
    )
    id_window = Window.partitionBy("snapshot_day", "id").orderBy("snapshot_seq")
    in_previous_snapshot = lag("to_seq").over(id_window) == col("snapshot_seq")
    is_unchanged = in_previous_snapshot & (lag("state").over(id_window) == col("state"))
    in_next_snapshot = lead("snapshot_seq").over(id_window) == col("to_seq")
    return (
        states.join(next_seqs, SNAPSHOT_KEYS)
        .withColumns(
            {
                "starts": when(is_unchanged, 0).otherwise(1),
                "ended_by": when(in_next_snapshot, "changed").when(
                    col("to_seq").isNotNull(), "deleted"
                ),
            }
        )
        .withColumn("version_number", F.sum("starts").over(id_window).cast("int"))
        .groupBy("snapshot_day", "id", "version_number")
        .agg(
            F.min("snapshot_seq").alias("from_seq"),
            max_by("to_seq", "snapshot_seq").alias("to_seq"),
            max_by("ended_by", "snapshot_seq").alias("ended_by"),
            F.min("situation").alias("primary_situation"),
        )
    )
