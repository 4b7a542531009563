"""Field-level audits of raw records. Each audit unpivots the fields and scans the table once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    get,
    isnotnull,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from emberlake.functions.text import extract_code, extract_label
from emberlake.operators.hints import with_computed
from emberlake.operators.records import cast_integers
from emberlake.schema import INTEGER_FIELDS, TEXT_FIELDS

CODED_FIELDS = (
    "primary_situation",
    "action_taken_primary",
    "property_use",
    "ignition_cause",
    "heat_source",
)


def audit_integer_casts(raw_df: DataFrame) -> DataFrame:
    """Count each integer field's missing values and the values that the cast nulls, preserves or alters."""
    cast_stats_df = (
        cast_integers(
            _unpivot_fields(raw_df, INTEGER_FIELDS).withColumn("value", col("text")),
            ["value"],
        )
        .groupBy("field")
        .agg(
            _count_where("text IS NULL").alias("n_missing"),
            _count_where("text IS NOT NULL AND value IS NULL").alias("n_lost"),
            _count_where("text = string(value)").alias("n_clean"),
            _count_where("text <> string(value)").alias("n_altered"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("value").alias("sum_value"),
        )
    )
    return _with_field_name(cast_stats_df, INTEGER_FIELDS)


def profile_text_fields(
    raw_df: DataFrame, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Return each text field's null, empty-string and exact distinct counts, maximum length and mode."""
    return (
        _count_text_values(raw_df, fields)
        .groupBy("field_name")
        .agg(
            _count_where("text IS NULL").alias("n_null"),
            _count_where("text = ''").alias("n_empty"),
            count("text").alias("n_distinct"),
            F.max(length("text")).alias("max_length"),
            _most_frequent("text").alias("top_value"),
            expr("max(if(text IS NULL, 0, n)) AS top_count"),
        )
    )


def build_code_label_lookup(
    raw_df: DataFrame, fields: Sequence[str] = CODED_FIELDS
) -> DataFrame:
    """Return the row count, distinct label count and most frequent label for each field and code."""
    return (
        with_computed(
            _count_text_values(raw_df, fields),
            code=extract_code("text"),
            label=extract_label("text"),
        )
        .filter("code IS NOT NULL")
        .groupBy("field_name", "code", "label")
        .agg(F.sum("n").alias("n"))
        .groupBy("field_name", "code")
        .agg(
            F.sum("n").alias("n_rows"),
            count("label").alias("n_labels"),
            _most_frequent("label").alias("label"),
        )
    )


def _unpivot_fields(raw_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Unpivot to ``field`` index, ``text`` and ``n`` = 1, adding an ``n`` = 0 row per field so every field appears."""
    unpivoted_df = raw_df.select(
        posexplode(array(*fields)).alias("field", "text"), lit(1).alias("n")
    )
    return unpivoted_df.union(
        raw_df.sparkSession.range(len(fields), numPartitions=1).selectExpr(
            "int(id)", "NULL", "0"
        )
    )


def _with_field_name(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    return df.select(get(lit(list(fields)), "field").alias("field_name"), "*").drop(
        "field"
    )


def _count_text_values(raw_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    return _with_field_name(
        _unpivot_fields(raw_df, fields)
        .groupBy("field", "text")
        .agg(F.sum("n").alias("n")),
        fields,
    )


def _count_where(condition: str) -> Column:
    return expr(f"sum(if({condition}, n, 0))")


def _most_frequent(column_name: str) -> Column:
    """Return the non-null value with the highest ``n``, breaking ties by the smallest value."""
    return F.min(when(isnotnull(column_name), struct(-col("n"), column_name)))[
        column_name
    ]
