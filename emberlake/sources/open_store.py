"""Read a Parquet store with an unknown or inconsistent partition layout."""

from collections.abc import Iterable
from urllib.parse import unquote, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, when

from emberlake.files import Folder
from emberlake.functions.binding import let
from emberlake.functions.casts import quoted
from emberlake.functions.text import (
    decode_partition_value,
    extract_path_segment,
    percent_decode,
    unescape_path_name,
)
from emberlake.sources.parquet import read_merged


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """Read all ``.parquet`` files under ``root``, including every data column and ``key=value`` partition column.

    Schemas are merged by name and missing columns are null. Partition values are strings and override data columns of
    the same name; other directories add no columns. As in Spark, paths under a name starting with ``_`` or ``.`` are
    skipped as uncommitted output. The store is listed once. If it has no data files, the result has no rows or columns.
    """
    root_dir = Folder(spark, root)
    try:
        df = read_merged(spark, root_dir.as_pattern())
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.range(0).select()
    dir_names = {
        name for path in get_input_files(df, root_dir) for name in path.split("/")[:-1]
    }
    partition_keys = {
        name.partition("=")[0] for name in dir_names if name.find("=") > 0
    }
    return with_partition_columns(df, root_dir, sorted(partition_keys))


def get_input_files(df: DataFrame, root: Folder) -> list[str]:
    """Return the data file paths of ``df`` relative to ``root``, reusing Spark's listing instead of querying storage."""
    # Join the paths into one string in the JVM to avoid a Py4J call per file.
    uris = getattr(root.spark._jvm, "org.apache.hadoop.util.StringUtils").join(
        "\n", df._jdf.inputFiles()
    )
    depth = root.depth()
    paths = (urlsplit(uri).path for uri in uris.split("\n") if uri.endswith(".parquet"))
    return [unquote(path.split("/", depth + 1)[-1]) for path in paths]


def with_partition_columns(
    df: DataFrame, root: Folder, partition_keys: Iterable[str]
) -> DataFrame:
    """Derive each partition column from the deepest matching directory under ``root``, falling back to any data column.

    A filter on a key that is not a data column in any file depends only on the path, so Spark can prune files.
    """
    relative_path = regexp_replace(
        "_metadata.file_path", f"^[^/]*(//[^/]*)?(/[^/]+){{{root.depth()}}}", ""
    )
    # The file path is a URI, so escaped characters in directory names are double-encoded.
    path = let(relative_path, percent_decode)

    def get_partition_value(key: str, fallback: Column) -> Column:
        segment = let(path, lambda decoded: extract_path_segment(decoded, key))
        return let(
            segment,
            lambda raw: when(raw.isNull(), fallback.cast("string")).otherwise(
                decode_partition_value(raw)
            ),
        )

    for key in partition_keys:
        col_name = unescape_path_name(key)
        is_data_column = col_name.lower() in map(str.lower, df.columns)
        df = df.withColumn(
            col_name,
            get_partition_value(
                key, col(quoted(col_name)) if is_data_column else lit(None)
            ),
        )
    return df
