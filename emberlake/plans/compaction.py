"""Compact a store of many small files into one partition per day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, input_file_name, struct

from emberlake.operators.diff import compute_day_digests
from emberlake.plans.checks import require_same_days
from emberlake.schema import DAY
from emberlake.sources.day_folders import PATH_KEYS, DayFolders
from emberlake.sources.day_table import DayTable, Written


def compact(source: DayFolders, target: DayTable) -> Written:
    """Copy ``source`` from its nested partition layout into ``target``, and verify that the copied rows match.

    The source is not modified.
    """
    records = source.read()
    written = target.replace_days(records)
    require_same_days(
        compute_day_digests(records), compute_day_digests(target.read(written.days))
    )
    return written


def build_layout_report(table: DayTable) -> DataFrame:
    """Return each day's row count, folder count under the nested layout, control total and current file count."""
    return (
        table.read()
        .withColumn("file", input_file_name())
        .groupBy(DAY, struct(*PATH_KEYS).alias("old_folder"), "file")
        .agg(
            count("*").alias("n_rows"),
            F.sum("suppression_personnel").alias("personnel"),
        )
        .groupBy(DAY)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count_distinct("old_folder").alias("n_old_folders"),
            F.sum("personnel").alias("suppression_personnel"),
            count_distinct("file").alias("n_files"),
        )
    )
