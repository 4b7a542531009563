"""Save and load a fitted model's arrays. All I/O goes through Spark, so any storage that Spark can access works."""

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def write_arrays(spark: SparkSession, folder: str, **arrays: np.ndarray) -> None:
    """Write named arrays to a new folder as a single Parquet row. Fails if the folder already exists."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    spark.createDataFrame(pa.table({"arrays": [buffer.getvalue()]})).write.parquet(
        folder
    )


def read_arrays(spark: SparkSession, folder: str) -> dict[str, np.ndarray]:
    """Read arrays written by :func:`write_arrays`. Pickle is disabled, so an untrusted model cannot execute code."""
    return dict(
        np.load(
            io.BytesIO(spark.read.parquet(folder).first().arrays), allow_pickle=False
        )
    )
