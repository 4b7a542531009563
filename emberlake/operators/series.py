"""Gap-filled daily time series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from emberlake.schema import DAY
from emberlake.scratch import materialize


def daily_counts(records: DataFrame, key: str) -> DataFrame:
    """Compute ``n_rows`` per ``key`` and day, excluding null days. The counts are materialized for reuse."""
    return materialize(
        records.groupBy(key, DAY).agg(count("*").alias("n_rows"))
    ).filter(col(DAY).isNotNull())


def fill_calendar(
    counts: DataFrame, key: str, start: Column, end: Column, step: str = "1 DAY"
) -> DataFrame:
    """Zero-fill :func:`daily_counts` so that each key has a row at every ``step`` from ``start`` to ``end``."""
    date_spine = (
        counts.select(key)
        .distinct()
        .select(key, start.alias("first_day"), end.alias("last_day"))
        .filter("first_day <= last_day")
        .selectExpr(
            key,
            f"explode(sequence(first_day, last_day, INTERVAL {step})) AS {DAY}",
            "0 AS n_rows",
        )
    )
    counts_in_range = counts.filter(col(DAY).between(start, end))
    return (
        counts_in_range.unionByName(date_spine)
        .groupBy(key, DAY)
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def first_day(counts: DataFrame) -> Column:
    """Return the earliest day in ``counts`` as a scalar subquery."""
    return counts.agg(F.min(DAY)).scalar()


def last_day(counts: DataFrame) -> Column:
    """Return the latest day in ``counts`` as a scalar subquery."""
    return counts.agg(F.max(DAY)).scalar()
