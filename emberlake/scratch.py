"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are written there as Parquet, so they survive executor loss. This module is the only
one that deletes anything, and it deletes only directories that it created and named itself.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from emberlake.files import NO_CHECKSUM_FILES, Folder
from emberlake.session import WIDE_ROW_SETTINGS, is_local, with_default_settings

_MATERIALIZE_SETTINGS = {
    **WIDE_ROW_SETTINGS,
    # Shuffle files are not needed once a result is written. Spark would otherwise keep them until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python is buffered several times, outside Spark-managed memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="emberlake-"))
    return sc.getCheckpointDir()


class Scratch(Folder):
    """A new, uniquely named directory, deleted when its ``with`` block or the application exits.

    If ``within`` is given, the directory persists after the application exits unless it is discarded.
    """

    def __init__(self, spark: SparkSession, label: str, within: str | None = None):
        super().__init__(
            spark, f"{within or get_checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
        )
        if within is None:
            self.create()
            self._fs.deleteOnExit(self._path(self.uri))

    def discard(self) -> None:
        self._fs.delete(self._path(self.uri), True)
        self._fs.cancelDeleteOnExit(self._path(self.uri))

    def keep(self, rows: DataFrame, **options: str) -> DataFrame:
        """Materialize ``rows`` in this directory with the given writer options, and read the result back.

        Besides truncating the lineage, this gives Spark accurate size statistics. A later join broadcasts the
        result only if it is under ``spark.sql.autoBroadcastJoinThreshold``. Otherwise each side gets its own
        shuffle, which lets adaptive query execution split skewed partitions.
        """
        output_path = self / uuid.uuid4().hex
        with with_default_settings(rows.sparkSession, _MATERIALIZE_SETTINGS):
            rows.write.options(**NO_CHECKSUM_FILES, **options).parquet(output_path)
        return self.spark.read.schema(rows.schema).parquet(output_path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with :meth:`Scratch.keep` for the session's lifetime, so lazy results can depend on them."""
    return Scratch(rows.sparkSession, "rows").keep(rows)
