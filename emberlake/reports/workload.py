"""Battalion workload reports. A record is open from its alarm time (inclusive) to its close time (exclusive)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from emberlake.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    WEEK_SECONDS,
    floor_to,
    from_seconds,
    parse_epoch_seconds,
)
from emberlake.operators.hints import with_computed
from emberlake.schema import BATTALION


def _get_open_intervals(records: DataFrame) -> DataFrame:
    intervals = with_computed(
        records,
        opened=parse_epoch_seconds("alarm_dttm"),
        closed=parse_epoch_seconds("close_dttm"),
    )
    return intervals.filter("closed > opened")


def compute_peak_load(records: DataFrame) -> DataFrame:
    """Return records opened, peak concurrency at any alarm time, and the time of that peak, per battalion and day.

    The load is a running sum of +1 at each alarm and -1 at each close. It is computed within each day, over at
    most 86,400 rows, and the load carried over from earlier days is added to the day's peak afterwards.
    """
    deltas = (
        _get_open_intervals(records)
        .selectExpr(BATTALION, "stack(2, opened, 1, closed, -1) AS (second, change)")
        .groupBy(BATTALION, "second")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("started"),
        )
        .withColumn("midnight", floor_to(col("second"), DAY_SECONDS))
    )
    peak_sort_key = struct("load", (-col("second")).alias("negated_second"))
    daily_df = (
        deltas.withColumn(
            "load",
            F.sum("change").over(
                Window.partitionBy(BATTALION, "midnight").orderBy("second")
            ),
        )
        .groupBy(BATTALION, "midnight")
        .agg(
            F.sum("change").alias("change"),
            F.sum("started").alias("n_started"),
            F.max(when(col("started") > 0, peak_sort_key)).alias("peak"),
        )
    )
    carryover_load = F.sum("change").over(
        Window.partitionBy(BATTALION).orderBy("midnight")
    ) - col("change")
    return daily_df.select(
        BATTALION,
        from_seconds(col("midnight")).cast("date").alias("alarm_date"),
        "n_started",
        (carryover_load + col("peak.load")).alias("peak_open"),
        from_seconds(-col("peak.negated_second")).alias("peak_at"),
    ).filter("n_started > 0")


def compute_committed_personnel(
    records: DataFrame, max_duration_seconds: int = WEEK_SECONDS
) -> DataFrame:
    """Count open records and sum their crews' person-seconds per battalion and clock hour.

    Records open longer than ``max_duration_seconds`` are treated as late administrative closures and excluded.
    """
    crew_size_sql = " + ".join(
        f"greatest({crew_type}_personnel, 0L)"
        for crew_type in ("suppression", "ems", "other")
    )
    hours = sequence(
        floor_to(col("opened"), HOUR_SECONDS), col("closed") - 1, lit(HOUR_SECONDS)
    )
    overlap_seconds = least("closed", col("hour") + HOUR_SECONDS) - greatest(
        "opened", "hour"
    )
    return (
        _get_open_intervals(records)
        .filter(col("closed") - col("opened") <= max_duration_seconds)
        .withColumn("crew", expr(crew_size_sql))
        .withColumn("hour", explode(hours))
        .groupBy(BATTALION, "hour")
        .agg(
            count("*").alias("n_open"),
            F.sum(col("crew") * overlap_seconds).alias("person_seconds"),
        )
        .select(
            BATTALION,
            from_seconds(col("hour")).alias("hour_start"),
            "n_open",
            "person_seconds",
        )
    )
