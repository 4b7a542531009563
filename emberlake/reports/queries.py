"""Report queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from emberlake.reports import (
    addresses,
    dimensions,
    links,
    maps,
    response,
    situations,
    trends,
    workload,
)
from emberlake.sources.inputs import read_typed
from emberlake.sources.scratch_tables import load_scratch_table


def incident_report(
    spark: SparkSession,
    data_dir: str,
    start_date: str = "2023-11-01",
    end_date: str = "2023-12-31",
) -> DataFrame:
    """Load the feed into daily partitions, then aggregate a date range by month, district and battalion."""
    return dimensions.build_monthly_report(
        load_scratch_table(spark, data_dir, "source_incidents"), start_date, end_date
    )


def incidents_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incidents, crews and casualties by day, week, month, quarter and year."""
    return dimensions.aggregate_by_period(read_typed(spark, data_dir))


def incidents_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incidents, crews and casualties by neighbourhood district and by supervisor district."""
    return dimensions.aggregate_by_district(read_typed(spark, data_dir))


def incidents_by_battalion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incidents, crews and casualties by battalion."""
    return dimensions.summarize(read_typed(spark, data_dir), by=["battalion"])


def incident_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals for every combination of month, district and battalion."""
    return dimensions.summarize(read_typed(spark, data_dir), with_totals="cube")


def incident_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals by week, district and battalion, including the grand total."""
    return dimensions.summarize(
        read_typed(spark, data_dir), grain="week", with_totals="rollup"
    )


def dashboard_visuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chart data for an overview dashboard of the stored snapshot."""
    return dimensions.build_dashboard_charts(
        read_typed(spark, data_dir, "prior_incidents")
    )


def district_battalion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a district-by-battalion pivot table for each quarter."""
    return dimensions.pivot_by_battalion(read_typed(spark, data_dir))


def report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the monthly totals changed by late-arriving, corrected and deleted records."""
    return dimensions.find_restated_totals(
        read_typed(spark, data_dir, "prior_incidents"), read_typed(spark, data_dir)
    )


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's alarm distribution by weekday and hour."""
    return trends.compute_hour_of_week_profile(read_typed(spark, data_dir))


def district_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily time series per district, with a moving average and a year-to-date total."""
    return trends.daily_trend(read_typed(spark, data_dir))


def battalion_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each battalion's month-over-month change in incidents and its monthly rank."""
    return trends.compute_monthly_change(read_typed(spark, data_dir))


def surge_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a district's record count was far above its trailing four-week baseline."""
    return trends.detect_surges(read_typed(spark, data_dir))


def response_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and 90th percentile response time per month and battalion."""
    return response.compute_exact_percentiles(read_typed(spark, data_dir))


def approx_response_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate response time quantiles per district."""
    return response.compute_approx_quantiles(read_typed(spark, data_dir))


def battalion_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrently open records per battalion and day."""
    return workload.compute_peak_load(read_typed(spark, data_dir))


def hourly_committed_personnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute committed personnel time per battalion and hour."""
    return workload.compute_committed_personnel(read_typed(spark, data_dir))


def repeat_calls_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each call, compute the recency and frequency of earlier calls to the same address."""
    return addresses.compute_repeat_calls(read_typed(spark, data_dir))


def frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that account for at least half a percent of all records."""
    return addresses.find_frequent_addresses(read_typed(spark, data_dir))


def top_situations_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three most common call types per month and district."""
    return situations.find_top_situations(read_typed(spark, data_dir))


def fire_cause_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate casualties and damaged floors by district and ignition cause."""
    return situations.aggregate_losses_by_cause(read_typed(spark, data_dir))


def protection_system_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often fires harm civilians with and without detectors and extinguishing systems."""
    return situations.aggregate_protection_outcomes(read_typed(spark, data_dir))


def fire_factor_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent combinations of fire origin, cause, heat source and first item ignited."""
    return situations.find_frequent_factor_itemsets(read_typed(spark, data_dir))


def incident_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per month and grid cell for a density map."""
    return maps.build_density_grid(read_typed(spark, data_dir))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster high-density grid cells into regions that can cross district boundaries."""
    return maps.find_hotspots(read_typed(spark, data_dir))


def linked_record_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incidents that share dispatch calls, so each event can be counted once."""
    return links.find_linked_groups(read_typed(spark, data_dir))
