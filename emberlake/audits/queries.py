"""Named audit queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from emberlake.audits import fields, landed, runs, store, validation
from emberlake.scratch import Scratch
from emberlake.sources.inputs import read_input, read_typed


def record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records with invalid keys, dates, timestamps or locations for review, and read them back."""
    review_path = Scratch(spark, "review") / "flagged"
    validation.write_flagged(
        read_input(spark, data_dir, "source_incidents"), review_path
    )
    return spark.read.parquet(review_path)


def run_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which recorded runs fetched all pages, with the resume offset for each incomplete run."""
    return runs.check_run_completeness(
        read_input(spark, data_dir, "load_runs"),
        read_input(spark, data_dir, "feed_pages"),
    )


def page_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that appear on multiple pages within a run."""
    return runs.find_page_overlaps(read_input(spark, data_dir, "feed_pages"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed's observed keys and value types with the declared schema."""
    return landed.detect_schema_drift(read_input(spark, data_dir, "landed_records"))


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag in days between an incident and the arrival of its records and corrections."""
    return landed.profile_arrival_lags(read_input(spark, data_dir, "landed_records"))


def integer_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that the integer cast preserves, alters or nulls in each field."""
    return fields.audit_integer_casts(read_input(spark, data_dir, "source_incidents"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text field's missing and distinct counts, maximum length and most frequent value."""
    return fields.profile_text_fields(read_input(spark, data_dir, "source_incidents"))


def code_label_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table with one label per code for the main coded fields."""
    return fields.build_code_label_lookup(
        read_input(spark, data_dir, "source_incidents")
    )


def partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files and bytes per store partition to identify small files."""
    return store.inventory(read_input(spark, data_dir, "lake_objects"))


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the day partitions that need a backfill, with the reason for each."""
    return store.find_days_to_reload(
        read_input(spark, data_dir, "lake_objects"), read_typed(spark, data_dir)
    )
