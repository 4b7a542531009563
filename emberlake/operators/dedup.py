"""Deduplicate the feed to one row per record or incident.

Rows are selected with aggregations rather than window functions, so map-side partial aggregation reduces a hot
key to one row per task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from emberlake.functions.casts import sum_columns
from emberlake.functions.comparing import FINGERPRINT_COLUMNS, fingerprint, nulls_last
from emberlake.operators.records import typed
from emberlake.schema import AREA_KEYS, DAY, RAW_SCHEMA, RECORD_FIELDS, TEXT_FIELDS

TIE_BREAKERS = (
    "incident_date",
    "primary_situation",
    "close_dttm",
    "suppression_personnel",
)


def get_most_complete_per_id(
    raw: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Return ``fields``, ``n_filled`` and ``n_copies`` for each id's row with the most non-empty text fields.

    Ties are broken by ``TIE_BREAKERS`` and then the remaining fields, all ascending, so the result does not depend
    on input order. Rows without an id are never deduplicated.
    """
    # Summing one non-empty check per field would generate a method too large for the JVM to compile.
    first_chars = ", ".join(f"substring({name}, 1, 1)" for name in TEXT_FIELDS)
    scored = raw.withColumn("n_filled", expr(f"length(concat_ws('', {first_chars}))"))
    other_fields = [name for name in fields if name not in ("id", *TIE_BREAKERS)]
    sort_key = struct(
        (-col("n_filled")).alias("emptiness"),
        *nulls_last(*TIE_BREAKERS),
        *other_fields,
        "n_filled",
    )
    # To avoid a second scan, group identical rows without an id per partition, then explode them back out.
    missing_id_key = when(
        expr("coalesce(id, '') = ''"), struct(spark_partition_id(), sort_key)
    )
    return (
        scored.withColumn("apart", missing_id_key)
        .groupBy("id", "apart")
        .agg(F.min(sort_key).alias("kept"), count("*").alias("size"))
        .withColumn(
            "n_copies",
            expr("explode(if(id <> '', array(size), array_repeat(1L, int(size))))"),
        )
        .select("id", "kept.*", "n_copies")
        .select(*fields, "n_filled", "n_copies")
    )


def get_latest_per_id(lines: DataFrame) -> DataFrame:
    """Return the latest row per id by ``(landed_at, line_id, file_name)``, summing ``n_lines`` if present."""
    count_exprs = (
        [F.sum("n_lines").alias("n_lines")] if "n_lines" in lines.columns else []
    )
    payload = struct(*(name for name in lines.columns if name not in ("id", "n_lines")))
    return (
        lines.groupBy("id")
        .agg(
            max_by(payload, struct("landed_at", "line_id", "file_name")).alias(
                "newest"
            ),
            *count_exprs,
        )
        .select("*", "newest.*")
        .select(lines.columns)
    )


def aggregate_exposures(raw: DataFrame) -> DataFrame:
    """Aggregate exposures (the properties affected by an incident) to one row per incident number.

    Exact duplicates count once. The day, district and battalion all come from the lowest-numbered exposure.
    """
    distinct_rows = (
        typed(raw.select("*", *fingerprint(RAW_SCHEMA)))
        .select(
            "incident_number",
            "exposure_number",
            sum_columns("fire_fatalities", "civilian_fatalities").alias("fatalities"),
            sum_columns("fire_injuries", "civilian_injuries").alias("injuries"),
            DAY,
            *AREA_KEYS,
            *FINGERPRINT_COLUMNS,
        )
        .filter("incident_number IS NOT NULL")
        .distinct()
    )
    incidents = distinct_rows.groupBy("incident_number").agg(
        count("*").alias("n_records"),
        count_distinct("exposure_number").alias("n_exposures"),
        F.sum("fatalities").alias("fatalities"),
        F.sum("injuries").alias("injuries"),
        F.min(struct(*nulls_last("exposure_number", DAY, *AREA_KEYS))).alias("lead"),
    )
    return incidents.select("*", *(f"lead.{name}" for name in (DAY, *AREA_KEYS))).drop(
        "lead"
    )
