"""Queries that apply the source readers and the day-partitioned table to the input tables."""

from pyspark.sql import DataFrame, SparkSession

from emberlake.functions.times import parse_day
from emberlake.operators.records import cast_integers, flatten_records
from emberlake.schema import DAY
from emberlake.sources.inputs import read_input
from emberlake.sources.recorded import page_records
from emberlake.sources.scratch_tables import load_scratch_table


def day_slice(spark: SparkSession, data_dir: str, day: str = "2023-12-31") -> DataFrame:
    """Load the feed into a day-partitioned table and read the partition for ``day``."""
    return flatten_records(
        load_scratch_table(spark, data_dir, "source_incidents").read([parse_day(day)]),
        DAY,
    )


def recorded_page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed records from the recorded responses, deduplicating retried pages."""
    records_df = cast_integers(page_records(read_input(spark, data_dir, "feed_pages")))
    return flatten_records(
        records_df, "run_id", "page_offset", "element_index", numeric_point=True
    )
