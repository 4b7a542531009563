"""Global row numbering and offset/limit pagination."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from emberlake.functions.comparing import row_hash
from emberlake.scratch import materialize
from emberlake.session import get_shuffle_partitions

POSITION_COLUMN = "row_position"


def number_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a zero-based ``row_position``, ordered by ``keys`` ascending with nulls last.

    Each range partition is sorted and numbered independently, then offset by the row count of preceding partitions.
    Ties are broken by a hash of the non-key columns. The input partition id is part of the range key, so even
    identical rows are spread across partitions.
    """
    non_key_fields = [field for field in df.schema if field.name not in keys]
    order = [*(asc_nulls_last(key) for key in keys), "tie"]
    keyed_df = df.withColumns(
        {"tie": row_hash(non_key_fields), "origin": spark_partition_id()}
    )
    sorted_df = (
        keyed_df.repartitionByRange(*order, "origin")
        .sortWithinPartitions(*order)
        .drop("tie", "origin")
    )
    return number_rows_by_partition(sorted_df)


def number_rows_by_partition(df: DataFrame) -> DataFrame:
    """Add a zero-based ``row_position`` in partition order, collecting only one summary row per partition."""
    indexed = materialize(
        df.withColumns(
            {"piece": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    stats = sorted(
        indexed.groupBy("piece")
        .agg(count("*").alias("size"), F.min("serial").alias("first"))
        .collect()
    )
    starts = accumulate((row.size for row in stats), initial=0)
    offsets = {row.piece: start - row.first for row, start in zip(stats, starts)}
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return indexed.select(
        expr(f"serial + array({offsets_sql})[piece]").alias(POSITION_COLUMN),
        *df.columns,
    )


def number_rows_by_chunk(
    df: DataFrame, chunk_id: Column, group_keys: Sequence[str]
) -> DataFrame:
    """Add ``row_position`` to rows in ordered chunks. Each chunk must be read in full and in order by a single task.

    Positions start at 0 for each combination of ``group_keys``. The per-group window processes only chunk row counts.
    """
    indexed = materialize(
        df.withColumns({"piece": chunk_id, "serial": monotonically_increasing_id()})
    )
    keys = [*group_keys, "piece"]
    stats = indexed.groupBy(keys).agg(
        count("*").alias("size"), F.min("serial").alias("first_serial")
    )
    start = F.sum("size").over(Window.partitionBy(*group_keys).orderBy("piece")) - col(
        "size"
    )
    offsets = materialize(
        stats.select(*keys, (start - col("first_serial")).alias("shift"))
    )
    return indexed.join(offsets, keys).select(
        (col("serial") + col("shift")).alias(POSITION_COLUMN), *df.columns
    )


def page(df: DataFrame, keys: Sequence[str], offset: int, limit: int) -> DataFrame:
    """Return rows ``offset`` to ``offset + limit - 1`` in :func:`number_rows` order, including their positions.

    The first key is split into one range per shuffle partition. Row counts identify the ranges that overlap the
    page, so only rows in those ranges are sorted.
    """
    if offset < 0 or limit < 0:
        raise ValueError("offset and limit must not be negative")
    first_key, end = col(keys[0]), offset + limit
    ranges = sorted(
        df.groupBy(first_key.alias("lead"))
        .agg(count("*").alias("size"))
        .repartitionByRange(get_shuffle_partitions(df.sparkSession), "lead")
        .select(
            "*", isnull("lead").alias("is_null"), spark_partition_id().alias("piece")
        )
        .groupBy("is_null", "piece")
        .agg(
            F.sum("size").alias("size"),
            F.min("lead").alias("low"),
            F.max("lead").alias("high"),
        )
        .collect()
    )
    starts = accumulate((row.size for row in ranges), initial=0)
    overlapping = {
        start: row
        for start, row in zip(starts, ranges)
        if offset - row.size < start < end
    }
    non_null_ranges = [row for row in overlapping.values() if not row.is_null]
    in_range = (
        first_key.between(non_null_ranges[0].low, non_null_ranges[-1].high)
        if non_null_ranges
        else lit(False)
    )
    numbered = number_rows(
        df.filter(
            in_range | (first_key.isNull() & (len(overlapping) > len(non_null_ranges)))
        ),
        keys,
    )
    numbered = numbered.withColumn(
        POSITION_COLUMN, col(POSITION_COLUMN) + min(overlapping, default=0)
    )
    return numbered.filter(col(POSITION_COLUMN).between(offset, end - 1))
