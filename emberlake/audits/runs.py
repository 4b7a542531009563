"""Audits of recorded load runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from emberlake.operators.hints import allow_skew_split
from emberlake.scratch import materialize
from emberlake.sources.recorded import (
    is_page_consumed,
    build_page_index,
    page_records,
    compute_run_progress,
)


def check_run_completeness(runs_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Return response, failure, page and record counts per run, with the resume offset for incomplete runs."""
    page_index_df = materialize(build_page_index(responses_df).drop("days"))
    progress_df = materialize(compute_run_progress(runs_df, page_index_df))
    consumed_page_size = when(is_page_consumed(), col("n_elements"))
    counts_df = (
        allow_skew_split(page_index_df.join(progress_df, "run_id"), "run_id")
        .groupBy("run_id")
        .agg(
            F.sum("n_responses").alias("n_responses"),
            F.sum("n_failed").alias("n_failed"),
            count(consumed_page_size).alias("n_pages"),
            F.sum(consumed_page_size).alias("n_records"),
        )
    )
    return (
        progress_df.join(counts_df, "run_id", "left")
        .fillna(0)
        .withColumn("resume_offset", when(~col("is_complete"), col("stop_offset")))
        .select(
            "run_id",
            "n_responses",
            "n_failed",
            "n_pages",
            "n_records",
            "is_complete",
            "resume_offset",
        )
    )


def find_page_overlaps(responses_df: DataFrame) -> DataFrame:
    """Find IDs returned at multiple offsets in a run, a sign that unordered pagination also skipped records."""
    return (
        page_records(responses_df, ["id"])
        .filter("id <> ''")
        .groupBy("run_id", "id")
        .agg(
            count_distinct("page_offset").alias("n_pages"),
            count("*").alias("n_copies"),
            F.min("page_offset").alias("first_offset"),
            F.max("page_offset").alias("last_offset"),
        )
        .filter("n_pages > 1")
    )
