"""Ingest a city's emergency-call feed into a day-partitioned Parquet table and report on it with Spark."""

__version__ = "0.1.0"
