"""Reports on repeat calls and frequent addresses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lag, when

from emberlake.functions.text import normal_address
from emberlake.functions.times import (
    WEEK_SECONDS,
    floor_to,
    from_seconds,
    parse_epoch_seconds,
)
from emberlake.operators.hints import with_computed


def compute_repeat_calls(records: DataFrame) -> DataFrame:
    """For each call, return the time since its address's previous call and the call count in the prior seven days.

    A call is a distinct address and alarm time. Calls can be heavily skewed towards one address, so the window
    is also partitioned by calendar week. Each call emits a +1 event and a -1 expiry seven days later. A week's
    opening count equals its number of expiries, and a running sum gives the count at each call. Only the first
    and last call of each week share a per-address window partition, to compute gaps across week boundaries.
    """
    calls = (
        with_computed(
            records, address=normal_address(), second=parse_epoch_seconds("alarm_dttm")
        )
        .filter("address IS NOT NULL AND second IS NOT NULL")
        .groupBy("address", "second")
        .agg(count("*").alias("n_rows"))
    )
    week_window = Window.partitionBy("address", "week").orderBy(
        "second", desc("change")
    )
    running_window = week_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = week_window.rowsBetween(Window.unboundedPreceding, -1)
    full_week_window = week_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    call_second = when(col("change") > 0, col("second"))
    windowed_calls = (
        calls.selectExpr(
            "address",
            "n_rows",
            f"stack(2, second, 1, second + {WEEK_SECONDS}, -1) AS (second, change)",
        )
        .withColumn("week", floor_to(col("second"), WEEK_SECONDS))
        .withColumns(
            {
                "recent": count_if(col("change") < 0).over(full_week_window)
                + F.sum("change").over(running_window)
                - 1,
                "previous": F.max(call_second).over(preceding_window),
                "is_last": col("second") == F.max(call_second).over(full_week_window),
            }
        )
        .filter("change > 0")
    )
    interior_call_week = when(
        col("previous").isNotNull() & ~col("is_last"), col("week")
    )
    previous_across_weeks = lag("second").over(
        Window.partitionBy("address", interior_call_week).orderBy("second")
    )
    return windowed_calls.select(
        "address",
        from_seconds(col("second")).alias("alarm_at"),
        "n_rows",
        (col("second") - coalesce("previous", previous_across_weeks)).alias(
            "seconds_since_previous"
        ),
        col("recent").alias("calls_prior_7_days"),
    )


def find_frequent_addresses(
    records: DataFrame, share_denominator: int = 200
) -> DataFrame:
    """Return the addresses that account for at least ``1 / share_denominator`` of all rows with an address.

    Counts are partially aggregated within each task, and one shuffle serves both the total and the filter.
    That is cheap enough for ``approx_rows`` to be exact.
    """
    counts = (
        with_computed(records, address=normal_address())
        .filter("address IS NOT NULL")
        .groupBy("address")
        .agg(count("*").alias("approx_rows"))
    )
    counts_with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("approx_rows")).scalar()
    )
    return counts_with_total.filter(
        col("approx_rows") * share_denominator >= col("total_rows")
    )
