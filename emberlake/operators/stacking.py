"""Union DataFrames, preserving duplicate rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def append(dfs: Iterable[DataFrame], by_name: bool = False) -> DataFrame:
    """Union DataFrames by column position, or by name with missing columns filled with null."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there is nothing to append")
    if by_name:
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )
    return reduce(DataFrame.union, dfs)


def union_pulls(pulls: Mapping[str, DataFrame]) -> DataFrame:
    """Union multiple pulls of the feed, tagging each row with its ``pull_name``."""
    return append(
        pull.select(lit(name).alias("pull_name"), "*") for name, pull in pulls.items()
    )
