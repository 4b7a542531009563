"""Audits of a store partitioned by date, district and battalion, using only its object listing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, expr, lit, substr

from emberlake.functions.text import decode_partition_value, extract_path_segment
from emberlake.functions.times import day_of
from emberlake.operators.records import count_rows_per_day
from emberlake.schema import DAY
from emberlake.sources.day_folders import PATH_KEYS

SMALL_FILE_BYTES = 2**20


def inventory(objects_df: DataFrame, prefix: str = "incidents/") -> DataFrame:
    """Return each partition's data file counts (total, small and temporary), size and last modification time.

    Files are pre-aggregated by encoded date, district and battalion, so each directory name is decoded once.
    """
    object_name = col("object_name")
    path = concat(lit("/"), "object_name")
    metrics = {
        "n_files": count("*"),
        "total_bytes": F.sum("size_bytes"),
        "n_small": count_if(col("size_bytes") < SMALL_FILE_BYTES),
        "n_temporary": count_if(path.contains("/_temporary/")),
    }
    return (
        objects_df.filter(
            object_name.startswith(prefix) & object_name.endswith(".parquet")
        )
        .groupBy(*(extract_path_segment(path, key).alias(key) for key in PATH_KEYS))
        .agg(
            *(metric.alias(name) for name, metric in metrics.items()),
            F.max("modified_at").alias("modified_at"),
        )
        .groupBy(*(decode_partition_value(col(key)).alias(key) for key in PATH_KEYS))
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            F.max("modified_at").alias("last_modified"),
        )
    )


def find_days_to_reload(
    objects_df: DataFrame, source_df: DataFrame, prefix: str = "incidents/"
) -> DataFrame:
    """Return days where the store is inconsistent with the typed source records, with the first matching ``reason``.

    A day is ``missing`` without objects, ``unfinished`` without a success marker, ``empty`` with source rows
    but no data files, and ``withdrawn`` with data files but no source rows.
    """
    stored_days_df = (
        objects_df.filter(col("object_name").startswith(prefix))
        .select(substr("object_name", lit(len(prefix) + 1)).alias("path"))
        .filter("substring(path, 11, 1) = '/'")
        .groupBy(day_of("path").alias(DAY))
        .agg(
            expr("bool_or(substring(path, 12) = '_SUCCESS') AS has_marker"),
            count_if(col("path").endswith(".parquet")).alias("n_files"),
        )
    )
    return (
        stored_days_df.join(count_rows_per_day(source_df), DAY, "full")
        .fillna(0)
        .selectExpr(
            DAY,
            """CASE WHEN has_marker IS NULL THEN 'missing'
                    WHEN NOT has_marker THEN 'unfinished'
                    WHEN n_rows > 0 AND n_files = 0 THEN 'empty'
                    WHEN n_rows = 0 AND n_files > 0 THEN 'withdrawn' END AS reason""",
            "n_rows AS source_rows",
            "n_files",
        )
        .filter(f"{DAY} IS NOT NULL AND reason IS NOT NULL")
    )
