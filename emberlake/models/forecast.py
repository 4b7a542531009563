"""Daily demand forecasting per battalion."""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    datediff,
    floor,
    least,
    lit,
    max_by,
    percentile,
    try_divide,
    weekday,
    when,
)

from emberlake.operators.series import daily_counts, fill_calendar, first_day
from emberlake.schema import BATTALION, DAY


def forecast_demand(
    records: DataFrame, cutoff: date, horizon_days: int = 28, half_life_days: int = 42
) -> DataFrame:
    """Forecast daily record counts starting at ``cutoff``, alongside the actuals and a seasonal naive baseline.

    The baseline is the count on the last matching weekday before ``cutoff``. The forecast is the battalion's share of
    historical records times the citywide median for the weekday. Both factors weight days by exponential decay with a
    half-life of ``half_life_days``. All battalions share the same weekly seasonality, so pooling it reduces noise, and
    the median is robust to outliers such as a storm or a day whose records were withdrawn.
    """
    counts = daily_counts(records, BATTALION)
    is_training = col(DAY) < cutoff
    with_history = counts.withColumn(
        "is_known", bool_or(is_training).over(Window.partitionBy(BATTALION))
    ).filter("is_known")
    start_date = least(first_day(counts), lit(cutoff - timedelta(weeks=1)))
    series = fill_calendar(
        with_history.drop("is_known"),
        BATTALION,
        start_date,
        lit(cutoff + timedelta(days=horizon_days - 1)),
    )
    # Integer weights keep sums deterministic regardless of aggregation order.
    weight = floor(1e6 * F.pow(0.5, datediff(lit(cutoff), DAY) / half_life_days)) + 1
    series = series.withColumns(
        {"weekday": weekday(DAY), "weight": when(is_training, weight)}
    )
    weighted_rows = F.sum(col("n_rows") * col("weight"))

    by_day = series.filter(is_training & (col(DAY) >= first_day(counts))).groupBy(
        DAY, "weekday", "weight"
    )
    by_weekday = by_day.agg(F.sum("n_rows").alias("n_rows")).groupBy("weekday")
    seasonality = by_weekday.agg(
        percentile("n_rows", 0.5, col("weight")).alias("median"),
        weighted_rows.alias("rows"),
    )
    seasonality = seasonality.select(
        "weekday",
        try_divide("median", F.sum("rows").over(Window.partitionBy())).alias("per_row"),
    )

    recent_rows = weighted_rows.over(Window.partitionBy(BATTALION))
    baseline = max_by("n_rows", when(is_training, col(DAY))).over(
        Window.partitionBy(BATTALION, "weekday")
    )
    expected = col("recent_rows") * col("per_row")
    # Below a Poisson rate of ln 2, the median daily count is zero.
    forecast = when(expected >= math.log(2), expected).otherwise(0.0)
    return (
        series.withColumns({"recent_rows": recent_rows, "naive_rows": baseline})
        .filter(~is_training)
        .join(seasonality, "weekday", "left")
        .select(
            BATTALION,
            DAY,
            col("n_rows").alias("actual_rows"),
            "naive_rows",
            forecast.alias("forecast_rows"),
        )
    )
