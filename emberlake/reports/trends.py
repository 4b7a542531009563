"""Demand trends. Records are pre-aggregated, so window sizes depend on the date range rather than the row count."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    desc,
    expr,
    lag,
    lit,
    rank,
    sqrt,
    unix_date,
    year,
)

from emberlake.functions.times import period_start, time_of
from emberlake.operators.hints import with_computed
from emberlake.operators.series import daily_counts, fill_calendar, first_day, last_day
from emberlake.operators.totals import totals
from emberlake.schema import BATTALION, DAY, DISTRICT
from emberlake.scratch import materialize


def compute_hour_of_week_profile(records: DataFrame) -> DataFrame:
    """Return each district's alarms for all 168 hours of the week, as counts and as shares of its total."""
    hourly_counts = (
        with_computed(records, alarm=time_of("alarm_dttm"))
        .filter("alarm IS NOT NULL")
        .groupBy(DISTRICT, expr("weekday(alarm) * 24 + hour(alarm) AS slot"))
        .count()
    )
    return (
        hourly_counts.groupBy(DISTRICT)
        .agg(
            expr("map_from_entries(collect_list((slot, count))) AS by_slot"),
            F.sum("count").alias("total"),
        )
        .withColumn("slot", expr("explode(sequence(0, 167))"))
        .selectExpr(
            DISTRICT,
            "int(slot DIV 24) + 1 AS iso_weekday",
            "slot % 24 AS hour_of_day",
            "coalesce(by_slot[slot], 0) AS n_rows",
            "coalesce(by_slot[slot], 0) / total AS district_share",
        )
    )


def daily_trend(records: DataFrame) -> DataFrame:
    """Return gap-filled daily row counts per district, with a seven-day moving average and a year-to-date total."""
    counts = daily_counts(records, DISTRICT)
    rolling_window = Window.partitionBy(DISTRICT).orderBy(DAY).rowsBetween(-6, 0)
    ytd_window = Window.partitionBy(DISTRICT, year(DAY)).orderBy(DAY)
    return (
        fill_calendar(counts, DISTRICT, first_day(counts), last_day(counts))
        .withColumn("mean_7_days", avg("n_rows").over(rolling_window))
        .withColumn("year_to_date", F.sum("n_rows").over(ytd_window))
    )


def compute_monthly_change(records: DataFrame) -> DataFrame:
    """Count distinct incidents per battalion and month, with the month-over-month change and monthly rank."""
    monthly_df = records.withColumn(DAY, period_start(DAY, "month"))
    counts = materialize(
        totals(monthly_df, [BATTALION, DAY]).select(
            BATTALION, DAY, col("n_incidents").alias("n_rows")
        )
    )
    counts = counts.filter(col(DAY).isNotNull())
    previous_count = lag("n_incidents").over(
        Window.partitionBy(BATTALION).orderBy("month_start")
    )
    return (
        fill_calendar(
            counts, BATTALION, first_day(counts), last_day(counts), step="1 MONTH"
        )
        .toDF(BATTALION, "month_start", "n_incidents")
        .withColumn("previous_incidents", previous_count)
        .withColumn(
            "change_ratio",
            expr("try_divide(n_incidents - previous_incidents, previous_incidents)"),
        )
        .withColumn(
            "month_rank",
            rank().over(Window.partitionBy("month_start").orderBy(desc("n_incidents"))),
        )
    )


def detect_surges(
    records: DataFrame, baseline_days: int = 28, z_threshold: int = 3, min_rows: int = 3
) -> DataFrame:
    """Find days when a district's row count is more than ``z_threshold`` standard deviations above its trailing mean.

    Days without rows count as 0, and a day is evaluated only if the table covers its full baseline period.
    The comparison uses integer arithmetic, so floating-point error cannot flag a count exactly on the threshold.
    """
    counts = daily_counts(records, DISTRICT)
    baseline = (
        Window.partitionBy(DISTRICT)
        .orderBy(unix_date(DAY))
        .rangeBetween(-baseline_days, -1)
    )
    count = col("n_rows").cast("decimal(18,0)")
    total, sum_sq = (
        coalesce(F.sum(term).over(baseline), lit(0)) for term in (count, count * count)
    )
    # For an n-day baseline, the excess over the mean is scaled by n and the variance by n squared.
    scaled_df = counts.withColumns(
        {
            "total": total,
            "excess": count * baseline_days - total,
            "variance": sum_sq * baseline_days - total * total,
        }
    )
    return (
        scaled_df.filter(datediff(DAY, first_day(counts)) >= baseline_days)
        .filter((col("n_rows") >= min_rows) & (col("excess") > 0))
        .filter(col("excess") * col("excess") > col("variance") * z_threshold**2)
        .select(
            DISTRICT,
            DAY,
            "n_rows",
            (col("total").cast("double") / baseline_days).alias("baseline_mean"),
            (sqrt("variance") / baseline_days).alias("baseline_stddev"),
        )
    )
