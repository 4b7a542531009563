"""Schemas and readers for the input tables, each stored as a ``<name>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from emberlake.operators.records import typed
from emberlake.schema import RAW_SCHEMA, build_struct

SCHEMAS = {
    # The current feed extract, and the prior extract that the stored table was last loaded from.
    "source_incidents": RAW_SCHEMA,
    "prior_incidents": RAW_SCHEMA,
    # Recorded runs of the load job, and every response they received.
    "load_runs": build_struct(
        run_id=LongType(),
        day_arg=StringType(),
        page_limit=IntegerType(),
        started_at=TimestampNTZType(),
    ),
    "feed_pages": build_struct(
        response_id=LongType(),
        run_id=LongType(),
        page_offset=LongType(),
        http_status=IntegerType(),
        fetched_at=TimestampNTZType(),
        body=StringType(),
    ),
    # All responses from a recorded sync that fetched each day several times.
    "sync_responses": build_struct(
        response_id=LongType(),
        feed_day=DateType(),
        fetch_number=IntegerType(),
        page_number=LongType(),
        http_status=IntegerType(),
        body=StringType(),
    ),
    # Full snapshots of individual days, one row per record.
    "day_snapshots": build_struct(
        snapshot_day=DateType(),
        snapshot_seq=LongType(),
        landed_at=TimestampNTZType(),
        record=RAW_SCHEMA,
    ),
    # Lines of landed JSON Lines files with new and corrected records.
    "landed_records": build_struct(
        line_id=LongType(),
        file_name=StringType(),
        landed_at=TimestampNTZType(),
        payload=StringType(),
    ),
    # A listing of the object store.
    "lake_objects": build_struct(
        object_name=StringType(), size_bytes=LongType(), modified_at=TimestampNTZType()
    ),
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_typed(
    spark: SparkSession, data_dir: str, table_name: str = "source_incidents"
) -> DataFrame:
    """Read a feed extract as typed records. Column pruning skips the casts for fields that a query does not use."""
    return typed(read_input(spark, data_dir, table_name))


def stream_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a file stream."""
    # The file stream source only accepts a single file if its path is a glob pattern.
    return stream_files(spark, f"{data_dir}/{table_name}.{{parquet}}", table_name)


def stream_files(
    spark: SparkSession,
    path: str,
    table_name: str,
    file_format: str = "parquet",
    batch_bytes: int = 64 * 2**30,
) -> DataFrame:
    """Stream files landing under ``path`` with the schema of ``table_name``, in micro-batches of about ``batch_bytes``.

    ``file_format`` may be ``parquet`` or ``json``. A JSON line that cannot be parsed with the schema fails the stream.
    """
    return spark.readStream.load(
        path,
        file_format,
        SCHEMAS[table_name],
        maxBytesPerTrigger=batch_bytes,
        mode="FAILFAST",
    )
