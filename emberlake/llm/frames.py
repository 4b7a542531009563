"""DataFrame transformations shared by several operators. None of them runs Python on the executors."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64


def select_texts(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_columns``, so other input columns cannot collide with later ones."""
    aliased = [column.alias(name) for name, column in extra_columns.items()]
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
        *aliased
    )


def select_texts_with_id(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Apply :func:`select_texts` and drop rows with a null ``doc_id``."""
    return select_texts(docs, **extra_columns).filter(col("doc_id").isNotNull())


def text_hash() -> Column:
    """Hash ``text`` to distinguish rows with the same ``doc_id`` when joining results back to the input."""
    return xxhash64(col("text").cast("string"))


def nest_rows(rows: DataFrame, **keys: Column) -> DataFrame:
    """Select ``keys`` and nest all input columns in a ``row`` struct to avoid collisions with intermediate columns."""
    return rows.select(
        *(column.alias(name) for name, column in keys.items()),
        F.struct("*").alias("row")
    )


def unnest_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by :func:`nest_rows` and add ``results``, replacing columns with the same name."""
    row = reduce(
        lambda struct, result: struct.withField(*result), results.items(), col("row")
    )
    return rows.select(row.alias("row")).select("row.*")


def deduplicate_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Deterministically deduplicate the output of :func:`nest_rows` by ``keys``."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(xxhash64(col("row").cast("string")))
    )
    return rows.withColumn("place", row_number).filter("place = 1").drop("place")
