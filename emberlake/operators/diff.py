"""Detect changes between two versions of the records, by day or by record id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    expr,
    getbit,
    lit,
    posexplode,
    split,
    to_json,
    when,
)

from emberlake.functions.comparing import row_hash
from emberlake.operators.hints import allow_skew_split
from emberlake.schema import DAY, RAW_SCHEMA, RECORD_FIELDS, TEXT_FIELDS
from emberlake.scratch import materialize


def compute_day_digests(
    records: DataFrame, fields: Sequence[str] = RECORD_FIELDS, by: str = DAY
) -> DataFrame:
    """Compute ``n_rows`` and an order-independent, duplicate-sensitive ``digest`` per day or other ``by`` column.

    The digest is a sum of row hashes, so each task shuffles one partial aggregate per day instead of the records.
    The collision probability is 1 in 2**64, regardless of a day's row count.
    """
    hashes = row_hash(records.schema[name] for name in fields).cast("decimal(20,0)")
    return records.groupBy(by).agg(
        count("*").alias("n_rows"), F.sum(hashes).alias("digest")
    )


def compare_digests(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Label each day in two :func:`compute_day_digests` results as ``added``, ``removed``, ``changed`` or ``same``."""
    joined = source.alias("source").join(
        stored.alias("stored"), expr(f"source.{DAY} <=> stored.{DAY}"), "full"
    )
    return joined.selectExpr(
        f"coalesce(source.{DAY}, stored.{DAY}) AS {DAY}",
        "coalesce(source.n_rows, 0) AS source_rows",
        "coalesce(stored.n_rows, 0) AS stored_rows",
        """CASE WHEN stored.n_rows IS NULL THEN 'added'
                WHEN source.n_rows IS NULL THEN 'removed'
                WHEN source.n_rows = stored.n_rows AND source.digest = stored.digest THEN 'same'
                ELSE 'changed' END AS day_status""",
    )


def diff_days(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Report whether two typed tables contain the same rows for each day, including the null day."""
    return compare_digests(compute_day_digests(source), compute_day_digests(stored))


def diff_records(prior: DataFrame, source: DataFrame) -> DataFrame:
    """Return the ids whose distinct raw rows differ between two pulls, classified as inserts, updates or deletes.

    Rows are compared by hash. Only the rows of updated ids are read again, to compute ``changed_fields``.
    Rows without an id cannot be matched and are excluded.
    """
    combined = (
        prior.select(lit(False).alias("is_source"), *RECORD_FIELDS)
        .union(source.select(lit(True), *RECORD_FIELDS))
        .filter(col("id") != "")
    )
    changes = materialize(
        combined.groupBy("id", row_hash(RAW_SCHEMA).alias("content"))
        .agg(
            count_if(~col("is_source")).alias("in_prior"),
            count_if("is_source").alias("in_source"),
        )
        .groupBy("id")
        .agg(
            F.sum("in_prior").alias("prior_rows"),
            F.sum("in_source").alias("source_rows"),
            expr("bool_or(in_prior = 0 OR in_source = 0) AS differs"),
        )
        .filter("differs")
        .selectExpr(
            "id",
            "CASE WHEN prior_rows = 0 THEN 'insert' WHEN source_rows = 0 THEN 'delete' ELSE 'update' END change_type",
            "prior_rows",
            "source_rows",
        )
    )
    is_update = col("change_type") == "update"
    field_changes = _changed_fields(
        allow_skew_split(
            combined.join(changes.filter(is_update), "id", "left_semi"), "id"
        )
    )
    return changes.join(field_changes, "id", "left").withColumn(
        "changed_fields", when(is_update, coalesce("changed_fields", lit("")))
    )


def _changed_fields(combined: DataFrame) -> DataFrame:
    """For each id, list the fields with a value that appears in only one pull, in schema order."""
    values = posexplode(array(*TEXT_FIELDS, to_json("point"))).alias("field", "value")
    field_names = split(lit(",".join(RECORD_FIELDS)), ",")
    changed_names = F.filter(
        field_names, lambda _, index: getbit("field_bits", index) == 1
    )
    return (
        combined.select("id", "is_source", values)
        .groupBy("id", "field", "value")
        .agg((F.min("is_source") == F.max("is_source")).alias("one_sided"))
        .filter("one_sided")
        .groupBy("id")
        .agg(expr("bit_or(shiftleft(1L, field)) AS field_bits"))
        .select("id", array_join(changed_names, ",").alias("changed_fields"))
    )
