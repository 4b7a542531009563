"""Queries that run the models on a data directory. Predictive models train on records before ``CUTOFF``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from emberlake.models import calls, districts, forecast, sites, zones
from emberlake.sources.inputs import read_typed

CUTOFF = date(2024, 1, 1)


def station_median_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the standby site that minimizes the mean distance to each station area's calls."""
    return sites.find_median_sites(read_typed(spark, data_dir))


def demand_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster call locations into twelve compact demand zones."""
    return zones.fit_zones(read_typed(spark, data_dir))


def response_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual response time for each record on or after ``CUTOFF``."""
    return calls.score_response_times(read_typed(spark, data_dir), CUTOFF).rows


def false_alarm_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the false alarm probability at dispatch for each record on or after ``CUTOFF``."""
    return calls.score_false_alarms(read_typed(spark, data_dir), CUTOFF).rows


def daily_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a four-week forecast of daily record counts per battalion, alongside the actuals."""
    return forecast.forecast_demand(read_typed(spark, data_dir), CUTOFF)


def district_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the district from coordinates for records that have none or are dated on or after ``CUTOFF``."""
    return districts.impute_districts(read_typed(spark, data_dir), CUTOFF)
