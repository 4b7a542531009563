"""Helpers for starting streaming queries and applying each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from emberlake.session import (
    STATE_SETTINGS,
    WIDE_ROW_SETTINGS,
    full_width,
    with_default_settings,
)
from emberlake.sources.day_table import DayTable


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval (e.g. ``"5 minutes"``) for a streaming query.

    If ``every`` is unset, the query processes all available input and then stops, which suits scheduled jobs.
    """

    checkpoint: str
    every: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        configure_sink: Callable[[DataStreamWriter], DataStreamWriter],
    ) -> StreamingQuery:
        """Start a query for ``stream_df``, using ``configure_sink`` to set the writer's output."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream_df.writeStream.option(
            "checkpointLocation", self.checkpoint
        ).trigger(**trigger)
        # The state store's partition count is fixed on the first run, so size it for the cluster.
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(full_width(stream_df.sparkSession))
        }
        with with_default_settings(
            stream_df.sparkSession,
            {**STATE_SETTINGS, **WIDE_ROW_SETTINGS, **shuffle_settings},
        ):
            return configure_sink(writer).start()

    def for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query for ``stream_df`` that calls ``process_batch`` with each micro-batch and its id."""
        return self.start(stream_df, lambda writer: writer.foreachBatch(process_batch))


class BatchCommitTracker:
    """Track the last micro-batch committed to a table, so that batch writes are idempotent.

    Spark replays a batch if the query stopped before checkpointing its completion. Pass :meth:`note` to the batch's
    write so that a replay can check ``is_applied``. ``state`` holds the state saved with the last commit.

    A table is tied to one checkpoint. A query with a different checkpoint would double-count rows and is rejected.
    """

    def __init__(self, table: DayTable, batch_id: int):
        self._stream = table.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self._batch_id = batch_id
        last_commit = table.recover().get(
            "stream", {"id": self._stream, "batch_id": -1, "state": {}}
        )
        if last_commit["id"] != self._stream:
            raise ValueError(
                f"{table.folder.uri} was filled from another checkpoint; use that one or a new table"
            )
        self.is_applied = last_commit["batch_id"] >= batch_id
        self.state = last_commit["state"]

    def note(self, state: dict | None = None) -> dict:
        """Return the commit metadata for this batch's write, including the ``state`` for the next batch."""
        return {
            "stream": {
                "id": self._stream,
                "batch_id": self._batch_id,
                "state": state or {},
            }
        }
