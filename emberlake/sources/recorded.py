"""Process recorded responses from the paginated feed, including retries and failures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnull,
    max_by,
    posexplode,
    transform,
    when,
)
from pyspark.sql.types import StructType

from emberlake.functions.json_text import parse_json_array
from emberlake.functions.times import day_of
from emberlake.operators.hints import with_computed
from emberlake.schema import RAW_SCHEMA, RECORD_FIELDS
from emberlake.scratch import materialize

PAGE_KEYS = ["run_id", "page_offset"]


def build_page_index(responses_df: DataFrame) -> DataFrame:
    """Return one summary row per run and requested offset.

    A response is valid if it has status 200 and its body is a valid JSON array. ``response_id``, ``n_elements`` and
    ``days`` (the distinct incident days) describe the latest valid response, and are null if there is none.
    Response bodies are never shuffled.
    """
    parsed_df = with_computed(
        responses_df,
        elements=when(
            col("http_status") == 200, _parse_body_records(["incident_date"])
        ),
    )
    days = array_distinct(
        transform(
            array_compact("elements"), lambda record: day_of(record.incident_date)
        )
    )
    summary_df = parsed_df.select(
        *PAGE_KEYS,
        "response_id",
        array_size("elements").alias("size"),
        days.alias("days")
    )
    valid_response_id = when(col("size").isNotNull(), col("response_id"))
    return summary_df.groupBy(PAGE_KEYS).agg(
        F.max(valid_response_id).alias("response_id"),
        max_by("size", valid_response_id).alias("n_elements"),
        max_by("days", valid_response_id).alias("days"),
        count("*").alias("n_responses"),
        count_if(isnull("size")).alias("n_failed"),
    )


def page_records(
    responses_df: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Explode each page into one row per JSON object: the response metadata, ``element_index`` and raw ``fields``.

    Most pages have one response and need no deduplication, as an invalid body simply yields no records. Only pages with
    multiple responses are indexed, and the few superseded responses are excluded from a scan that parses each body once.
    """
    ok_df = responses_df.filter("http_status = 200")
    duplicate_keys_df = materialize(
        ok_df.groupBy(PAGE_KEYS).count().filter("count > 1")
    )
    latest_df = build_page_index(
        ok_df.join(duplicate_keys_df, PAGE_KEYS, "left_semi")
    ).withColumnRenamed("response_id", "winner")
    superseded_df = materialize(
        ok_df.join(latest_df, PAGE_KEYS)
        .filter("response_id < winner")
        .select("response_id")
    )
    metadata_cols = responses_df.drop("body").columns
    return (
        ok_df.join(superseded_df, "response_id", "left_anti")
        .select(
            *metadata_cols,
            posexplode(_parse_body_records(fields)).alias("element_index", "record")
        )
        .filter("record IS NOT NULL")
        .select(*metadata_cols, "element_index", "record.*")
    )


def compute_run_progress(runs_df: DataFrame, page_index_df: DataFrame) -> DataFrame:
    """Compute how far each run paginated through the offsets 0, ``page_limit``, ``2 * page_limit``, and so on.

    ``stop_offset`` is the first offset whose page is empty (``is_complete`` is true) or missing (false).
    To avoid sorting each run, the candidates are offset 0 and the offset following each non-empty page,
    and ``stop_offset`` is the lowest candidate with no records.
    """
    limits_df = runs_df.select("run_id", "page_limit")
    offsets_df = (
        page_index_df.join(limits_df, "run_id")
        .filter(
            "page_offset >= 0 AND page_limit > 0 AND try_mod(page_offset, page_limit) = 0"
        )
        .selectExpr(
            "run_id",
            """stack(2, page_offset, n_elements, false,
                        try_add(page_offset, page_limit), NULL, n_elements > 0) AS (offset, n_elements, is_next)""",
        )
        .union(limits_df.selectExpr("run_id", "0L", "NULL", "true"))
        .groupBy("run_id", "offset")
        .agg(
            F.max("n_elements").alias("n_elements"), bool_or("is_next").alias("is_next")
        )
    )
    stop_offsets_df = (
        offsets_df.filter("is_next AND coalesce(n_elements, 0) = 0")
        .groupBy("run_id")
        .agg(
            F.min("offset").alias("stop_offset"),
            expr("min_by(n_elements IS NOT NULL, offset) AS is_complete"),
        )
    )
    return runs_df.join(stop_offsets_df, "run_id")


def is_page_consumed() -> Column:
    """Return whether the run consumed a page before stopping. Requires a join with :func:`compute_run_progress`."""
    return expr(
        "page_offset >= 0 AND page_offset < stop_offset AND try_mod(page_offset, page_limit) = 0"
    )


def _parse_body_records(fields: Sequence[str]) -> Column:
    return parse_json_array(
        col("body"), StructType([RAW_SCHEMA[name] for name in fields])
    )
