import os
from pathlib import Path

import pytest

from emberlake.session import overriding


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    """The directory containing the tokenizer vocabulary files."""
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def as_if_large(spark):
    """Simulate a large input by disabling auto-broadcast joins and partition coalescing and shrinking Arrow batches."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.shuffle.partitions": "4",
    }
    with overriding(spark, settings):
        yield
