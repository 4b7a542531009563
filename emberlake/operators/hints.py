"""Optimizer barriers that prevent poorly scaling query plans without changing results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, struct


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring that each is evaluated only once per row.

    Predicate pushdown through a projection inlines the referenced expressions into the filter, which repeats
    any parsing they do. Spark does not push filters on a generator's output below the generator.
    """
    passthrough = [name for name in rows.columns if name not in columns]
    return rows.select(
        *passthrough,
        inline(array(struct(*(c.alias(name) for name, c in columns.items()))))
    )


def allow_skew_split(joined: DataFrame, key: str) -> DataFrame:
    """Allow skew join optimization for a join on ``key`` that is followed by an aggregation on the same key.

    Spark would otherwise reuse the join's partitioning for the aggregation, which prevents splitting skewed
    partitions. Passing the join key through a generator hides its lineage. The aggregation then gets its own shuffle,
    containing only partial aggregates, and adaptive query execution can split the join's partitions.
    """
    return joined.withColumn(key, explode(array(key)))
