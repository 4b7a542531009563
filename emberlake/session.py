"""SparkSession helpers and recommended settings for the jobs."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# On wide rows, whole-stage codegen emits one large method, which the JVM takes seconds to compile and
# recompiles whenever a rare branch is first taken. This limit makes Spark use small methods instead.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "3000"}

# The streams accept arbitrarily late records, so their state is unbounded and must be stored off-heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Above 2,000 partitions Spark would otherwise report average block sizes, which hides data skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for the jobs. ``master`` defaults to the one given to ``spark-submit``."""
    builder = SparkSession.builder.appName("emberlake")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**_STARTUP_SETTINGS, **WIDE_ROW_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def full_width(spark: SparkSession) -> int:
    """Return a task count that uses every core: at least 200 on a cluster, where executors may still be starting."""
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(cores, 200)


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like :func:`overriding`, but apply only the settings that are not already set on the session."""
    return overriding(
        spark,
        {
            key: value
            for key, value in settings.items()
            if spark.conf.get(key, None) is None
        },
    )


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
