"""Temporary day-partitioned tables for running jobs without modifying production tables."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from emberlake.schema import STORED_SCHEMA
from emberlake.scratch import Scratch
from emberlake.sources.day_table import DayTable
from emberlake.sources.inputs import read_typed


def create_scratch_table(
    spark: SparkSession,
    schema: StructType = STORED_SCHEMA,
    sub_keys: Sequence[str] = (),
) -> DayTable:
    """Create an empty day-partitioned table that exists for the lifetime of the application."""
    return DayTable(spark, Scratch(spark, "table") / "rows", schema, sub_keys)


def load_scratch_table(
    spark: SparkSession, data_dir: str, table_name: str, sub_keys: Sequence[str] = ()
) -> DayTable:
    """Load a feed extract from ``data_dir`` as typed records into a new table from :func:`create_scratch_table`."""
    table = create_scratch_table(spark, sub_keys=sub_keys)
    table.replace_days(read_typed(spark, data_dir, table_name))
    return table
