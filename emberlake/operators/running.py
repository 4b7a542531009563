"""Distributed prefix sums over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from emberlake.scratch import Scratch


def with_prefix_sums(
    df: DataFrame,
    scratch: Scratch,
    order: Sequence[str],
    group_keys: Sequence[str] = (),
    **values: Column,
) -> DataFrame:
    """Add an exclusive prefix sum for each of ``values``, grouped by ``group_keys`` and sorted by ``order``.

    A plain window would sort an entire group in one task. Instead, range partitioning splits a skewed group into
    evenly sized chunks. Each chunk is summed independently, and the per-group window processes only chunk totals.
    The result is valid only for the lifetime of ``scratch``.
    """
    chunks = scratch.keep(
        df.repartitionByRange(*group_keys, *order).withColumn(
            "piece", spark_partition_id()
        )
    )
    chunks = chunks.withColumn("piece", struct(*group_keys, "piece"))

    def prefix_sum(value: Column, window: WindowSpec) -> Column:
        return coalesce(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        )

    chunk_window = Window.partitionBy(
        *(f"piece.{name}" for name in group_keys)
    ).orderBy("piece.piece")
    totals = chunks.groupBy("piece").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = struct(
        *(prefix_sum(col(name), chunk_window).alias(name) for name in values)
    )
    row_window = Window.partitionBy("piece").orderBy(*order)
    return (
        chunks.join(totals.select("piece", offsets.alias("carried")), "piece")
        .withColumns(
            {
                name: col("carried")[name] + prefix_sum(value, row_window)
                for name, value in values.items()
            }
        )
        .drop("piece", "carried")
    )
