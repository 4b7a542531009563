"""Audits of landed JSON lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    inline,
    lit,
    row_number,
    split,
    struct,
    to_date,
)

from emberlake.functions.json_text import (
    json_value_type,
    parse_marked_members,
    unmark_key,
)
from emberlake.functions.times import day_of
from emberlake.operators.hints import with_computed
from emberlake.schema import RECORD_FIELDS
from emberlake.sources.landed import readable_records


def detect_schema_drift(lines_df: DataFrame) -> DataFrame:
    """Return occurrence counts by JSON type and first/last seen times for each declared or observed field."""
    observed_df = (
        with_computed(lines_df, members=parse_marked_members(col("payload")))
        .select("landed_at", inline("members"))
        .groupBy("key", json_value_type("value").alias("kind"))
        .agg(
            count("*").alias("n"),
            F.min("landed_at").alias("first_seen"),
            F.max("landed_at").alias("last_seen"),
        )
        .withColumns({"key": unmark_key("key"), "is_declared": lit(False)})
    )
    field_names = explode(split(lit(",".join(RECORD_FIELDS)), ","))
    declared_df = lines_df.sparkSession.range(1, numPartitions=1).select(
        field_names.alias("key"), lit(True).alias("is_declared")
    )
    return (
        observed_df.unionByName(declared_df, allowMissingColumns=True)
        .groupBy(col("key").alias("field_name"))
        .agg(
            bool_or("is_declared").alias("is_declared"),
            expr("coalesce(sum(n), 0) AS n_present"),
            *(
                expr(f"sum(if(kind = '{kind}', n, 0)) AS n_{kind}")
                for kind in ("string", "number", "null", "other")
            ),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def profile_arrival_lags(lines_df: DataFrame) -> DataFrame:
    """Count lines by lag in days from incident to landing, separating each ID's first arrival from later ones.

    ``covered_share`` is the fraction of lines that a reload with that lookback period would capture. Both
    unpartitioned windows contain one row per distinct lag, so their size is bounded by the date range.
    """
    id_lag_counts_df = (
        readable_records(lines_df, ["id", "incident_date"])
        .withColumn("lag_days", datediff(to_date("landed_at"), day_of()))
        .filter("id <> '' AND lag_days IS NOT NULL")
        .groupBy("id", "lag_days")
        .agg(
            count("*").alias("n_lines"),
            F.min(struct("landed_at", "line_id")).alias("earliest"),
        )
    )
    cumulative_share = F.sum("n_lines").over(Window.orderBy("lag_days")) / F.sum(
        "n_lines"
    ).over(Window.partitionBy())
    return (
        id_lag_counts_df.withColumn(
            "is_first",
            row_number().over(Window.partitionBy("id").orderBy("earliest")) == 1,
        )
        .groupBy("lag_days")
        .agg(count_if("is_first").alias("n_first"), F.sum("n_lines").alias("n_lines"))
        .select(
            "lag_days",
            "n_first",
            expr("n_lines - n_first AS n_later"),
            cumulative_share.alias("covered_share"),
        )
    )
