"""Scatter-gather search over a sharded index: run every query against every shard, then merge the top hits."""

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from emberlake.llm.arrays import ArrayRow, concat_ranges, run_bounds
from emberlake.scratch import Scratch
from emberlake.session import full_width


def search_shards(
    index_parts: DataFrame,
    part_type: type[ArrayRow],
    n_shards: int,
    queries: DataFrame,
    n_buckets: int,
    search: Callable[[Any, pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
    merge: Callable[[DataFrame], DataFrame],
    load: Callable[[list], Any] = list,
) -> DataFrame:
    """Search every ``shard`` of ``index_parts`` and return the merged hits.

    ``load`` builds a shard from its parts, ``search`` runs a query batch against it, and ``merge`` combines the hits.

    Queries are hash-partitioned into buckets (the ``lane`` column). Each task loads one shard and streams one bucket
    through it, so task memory and runtime do not grow with the index size or query count, and losing an executor only
    recomputes its own (shard, bucket) pairs. Buckets run in waves just large enough to use all cores. After each wave,
    its hits are merged and written and its shuffle files are released, so the disk holds only one wave's replicated
    shards and buckets, regardless of the query count.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_parts, shard = [], None
        for batch in batches:
            part_batch, query_batch = (
                pa.RecordBatch.from_struct_array(batch[name].drop_null())
                for name in ("part", "query")
            )
            buffered_parts += part_type.read(part_batch)
            if buffered_parts and query_batch.num_rows:
                buffered_parts, shard = [], load(buffered_parts)
            if shard and query_batch.num_rows:
                yield from search(shard, query_batch)

    def explode_range(values: range) -> Column:
        return explode(sequence(lit(values[0]), lit(values[-1])))

    def search_buckets(buckets: range) -> DataFrame:
        shard_queries = bucketed.filter(
            col("lane").between(buckets[0], buckets[-1])
        ).withColumn("shard", explode_range(range(n_shards)))
        partition_id = col("shard") * len(buckets) + col("lane") - buckets[0]
        return (
            index_parts.select(
                "shard",
                struct(*part_type.FIELDS).alias("part"),
                explode_range(buckets).alias("lane"),
            )
            .unionByName(shard_queries, allowMissingColumns=True)
            .repartitionById(n_shards * len(buckets), partition_id.cast("int"))
            .sortWithinPartitions(isnull("part"))
            .mapInArrow(search_partition, schema)
        )

    spark = queries.sparkSession
    bucket = pmod(xxhash64(*queries.columns), lit(n_buckets))
    bucketed = queries.select(struct("*").alias("query"), bucket.alias("lane"))
    scratch = Scratch(spark, "hits")
    buckets_per_wave = -(-full_width(spark) // n_shards)
    for start in range(0, n_buckets, buckets_per_wave):
        hits = scratch.keep(
            merge(search_buckets(range(n_buckets)[start : start + buckets_per_wave]))
        )
    return spark.read.schema(hits.schema).parquet(scratch.uri, recursiveFileLookup=True)


def count_shards(index_parts: DataFrame) -> int:
    """Return the number of shards in a stored index. An empty index counts as one shard."""
    return (index_parts.agg(F.max("shard")).first()[0] or 0) + 1


def top_k_hits(
    queries: np.ndarray, costs: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and 0-based ranks of each query's ``k`` lowest-cost hits within a task.

    Ties are broken by the smaller id.
    """
    order = np.lexsort((ids, costs, queries))
    ranks = concat_ranges(0, np.diff(run_bounds(queries[order])))
    return order[ranks < k], ranks[ranks < k]


def merged(hits: DataFrame, k: int, order: list[Column | str]) -> DataFrame:
    """Return the top ``k`` hits per ``query_id`` according to ``order``, with a 1-based ``rank`` column."""
    rank = (
        row_number().over(Window.partitionBy("query_id").orderBy(*order)).alias("rank")
    )
    return hits.select("query_id", rank, *hits.columns[1:]).filter(col("rank") <= k)
