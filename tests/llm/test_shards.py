from itertools import count, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from emberlake.llm.arrays import ArrayRow
from emberlake.llm.shards import search_shards


@pytest.mark.parametrize("cores, n_waves", [(1, 4), (9, 2), (100, 1)])
@pytest.mark.usefixtures("as_if_large")
def test_queries_run_once_per_shard_and_are_distributed_across_tasks(
    spark, monkeypatch, cores, n_waves
):
    class StubShard(ArrayRow):
        FIELDS = {"number": np.int64}

    def search_shard(parts, query_batch):
        yield pa.record_batch(
            {
                "shard": np.repeat(parts[0].number, query_batch.num_rows),
                "id": query_batch["id"],
            }
        )

    def with_task_id(hits_df):
        return hits_df.withColumn(
            "task", 100 * next(wave_counter) + spark_partition_id()
        )

    monkeypatch.setattr("emberlake.llm.shards.full_width", lambda _: cores)
    wave_counter = count()
    shards_df = spark.createDataFrame(
        pa.Table.from_batches([StubShard(number=[n]).as_row(shard=n) for n in range(3)])
    )
    hits = search_shards(
        shards_df,
        StubShard,
        3,
        spark.range(200),
        4,
        search_shard,
        "shard long, id long",
        with_task_id,
    ).collect()
    assert sorted((shard, query_id) for shard, query_id, _ in hits) == list(
        product(range(3), range(200))
    )
    assert (
        np.bincount([row.task for row in hits]).max() < 75
        and next(wave_counter) == n_waves
    )
