"""Read and write directories of Parquet files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from emberlake.files import NO_CHECKSUM_FILES
from emberlake.session import WIDE_ROW_SETTINGS, full_width, with_default_settings

# Partitioned writes have per-file overhead, so even small ones should be spread over all cores.
_WRITE_SETTINGS = {
    **WIDE_ROW_SETTINGS,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}
_ADVISORY_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_LEAST_TASK_BYTES = 8 * 2**20
_MOST_TASK_BYTES = 512 * 2**20
# Approximate ratio of shuffle size to Parquet size for the same records.
_SHUFFLE_GROWTH = 4


def read_merged(spark: SparkSession, *roots: str) -> DataFrame:
    """Recursively read all Parquet files under ``roots``, merging schemas by name and filling missing columns with null."""
    return read_folders(spark, roots, mergeSchema=True, recursiveFileLookup=True)


def read_folders(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | None = None,
    **options
) -> DataFrame:
    """Read the ``.parquet`` files in ``paths``, using one listing task per core instead of one per directory."""
    with with_default_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                full_width(spark)
            )
        },
    ):
        return spark.read.format("parquet").load(
            list(paths), schema=schema, pathGlobFilter="*.parquet", **options
        )


def write_partitioned(df: DataFrame, target: str, partition_keys: Sequence[str]) -> int:
    """Write ``df`` to a new directory partitioned by ``partition_keys``, and return the row count.

    Rebalancing writes one file per small partition and splits skewed partitions across tasks according to their size.
    Rows are counted in the write stage, after the shuffle, so task retries cannot double-count them.
    """
    observation = Observation()
    with with_default_settings(
        df.sparkSession,
        {**_WRITE_SETTINGS, _ADVISORY_SIZE_KEY: str(_target_bytes_per_task(df))},
    ):
        observed_df = df.hint("rebalance", *partition_keys).observe(
            observation, count("*").alias("rows")
        )
        observed_df.write.options(**NO_CHECKSUM_FILES).partitionBy(
            *partition_keys
        ).parquet(target)
    return observation.get["rows"]


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1, numPartitions=1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def estimate_bytes_per_core(df: DataFrame) -> int:
    """Return the optimizer's size estimate (the total file size, for a plain scan) divided by the core count."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes // df.sparkSession.sparkContext.defaultParallelism


def _target_bytes_per_task(df: DataFrame) -> int:
    """Return the shuffle bytes per write task, targeting files of about 128 MB unless that would leave cores idle."""
    return min(
        max(estimate_bytes_per_core(df) * _SHUFFLE_GROWTH, _LEAST_TASK_BYTES),
        _MOST_TASK_BYTES,
    )
