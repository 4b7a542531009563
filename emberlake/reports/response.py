"""Response time reports, measured from alarm to first arrival."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, percentile_approx

from emberlake.functions.times import period_start, response_seconds
from emberlake.operators.hints import with_computed
from emberlake.schema import BATTALION, DAY, DISTRICT


def get_valid_response_times(records: DataFrame) -> DataFrame:
    """Add the response time as ``seconds`` and drop records where it is null or negative."""
    return with_computed(records, seconds=response_seconds()).filter("seconds >= 0")


def compute_exact_percentiles(records: DataFrame) -> DataFrame:
    """Compute the mean, median, 90th percentile and maximum response time per month and battalion.

    Response times are whole seconds, so a group's histogram stays small regardless of its row count, and exact
    percentiles can be derived from the cumulative counts.
    """
    keys = ["month_start", BATTALION]
    window = Window.partitionBy(keys)
    return (
        get_valid_response_times(records)
        .groupBy(period_start(DAY, "month").alias("month_start"), BATTALION, "seconds")
        .count()
        .withColumns(
            {
                "reached": F.sum("count").over(window.orderBy("seconds")),
                "total": F.sum("count").over(window),
            }
        )
        .groupBy(keys)
        .agg(
            F.sum("count").alias("n_rows"),
            expr("sum(double(seconds) * count) / sum(count) AS mean_seconds"),
            *(
                expr(
                    f"min(seconds) FILTER (WHERE reached * 100 >= total * {p}) AS p{p}_seconds"
                )
                for p in (50, 90)
            ),
            F.max("seconds").alias("max_seconds"),
        )
    )


def compute_approx_quantiles(records: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate each district's p50, p90 and p99 from one mergeable sketch, with rank error ``1 / accuracy``."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx("seconds", [p / 100 for p in percentiles], accuracy)
    return (
        get_valid_response_times(records)
        .groupBy(DISTRICT)
        .agg(
            count("*").alias("n_rows"),
            *(quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)),
        )
    )
