"""Fixed-size stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, least, lit, row_number, struct, xxhash64

from emberlake.functions.comparing import row_hash


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    size: int,
    row_id: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample ``size`` rows from each stratum without replacement, or all rows if the stratum is smaller.

    Adds ``draw_number``, ``stratum_rows`` and ``sample_weight``. Each row is hashed on its content and ``row_id``,
    which distinguishes duplicates, and the rows with the lowest hashes are selected. ``row_id`` defaults to the
    Parquet file name and row index, so the sample is reproducible regardless of how files are split. Each task
    shuffles only its top ``size`` rows and a partial count per stratum.
    """
    if row_id is None:
        row_id = struct("_metadata.file_name", "_metadata.row_index")
    stratum_window = Window.partitionBy("_stratum").orderBy("_ticket")
    # Wrap the keys in a struct to make the join null-safe.
    stratum_key = struct(*strata)
    sampled = (
        df.withColumns(
            {
                "_stratum": stratum_key,
                "_ticket": xxhash64(row_hash(df.schema, seed), row_id),
            }
        )
        .withColumn("draw_number", row_number().over(stratum_window))
        .filter(col("draw_number") <= size)
    )
    stratum_counts = df.groupBy(stratum_key.alias("_stratum")).agg(
        count("*").alias("stratum_rows")
    )
    return sampled.join(stratum_counts, "_stratum").select(
        *strata,
        "draw_number",
        "stratum_rows",
        (col("stratum_rows") / least("stratum_rows", lit(size))).alias("sample_weight"),
        *(name for name in df.columns if name not in strata),
    )
