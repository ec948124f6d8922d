"""Operational reports, computed from a directory of input tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pricetrail.plans.operations import accounting, freshness, runs
from pricetrail.sources.inputs import read_input

# Ages are measured against an explicit timestamp so reports are reproducible. This default suits the sample tables;
# the CLI passes the current time unless overridden.
DEFAULT_NOW = datetime(2025, 4, 25, 6, tzinfo=UTC)


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recent runs, excluding internal log columns."""
    return runs.recent(read_input(spark, data_dir, "extract_runs"))


def run_health(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the last success time, success rate, median duration and staleness flag."""
    return runs.compute_health_metrics(read_input(spark, data_dir, "extract_runs"), now)


def runs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs per local date and status."""
    return runs.count_daily_runs(read_input(spark, data_dir, "extract_runs"))


def run_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run log with local times and display labels."""
    return runs.format_run_log(read_input(spark, data_dir, "extract_runs"))


def http_error_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of requests, retries, rate limits and errors."""
    return runs.aggregate_http_counters(read_input(spark, data_dir, "extract_runs"))


def request_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored requests per run, endpoint and status."""
    return accounting.compute_request_stats(
        read_input(spark, data_dir, "api_responses")
    )


def fetch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's listings and products with and without sellers, from its stored responses."""
    return accounting.summarize_runs(read_input(spark, data_dir, "api_responses"))


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs whose logged counts do not match the stored responses."""
    run_log = read_input(spark, data_dir, "extract_runs")
    return accounting.reconcile(run_log, read_input(spark, data_dir, "api_responses"))


def source_freshness(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the freshness of raw responses per endpoint."""
    return freshness.compute_source_freshness(
        read_input(spark, data_dir, "api_responses"), now
    )


def stale_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracked products with stale or missing price data."""
    tracked = read_input(spark, data_dir, "tracked_products")
    return freshness.find_stale_products(
        read_input(spark, data_dir, "api_responses"), tracked
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product-date pairs with late-arriving data that the incremental update may have missed."""
    return freshness.find_late_arrivals(read_input(spark, data_dir, "api_responses"))
