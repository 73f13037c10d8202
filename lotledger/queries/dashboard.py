"""Queries for the dashboard and its SQL console."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.analytics import reports
from lotledger.plans import console, dashboard
from lotledger.plans.warehouse import probe_history, register_views
from lotledger.session import scratch_folder
from lotledger.sources.inputs import input_path, read_history


def latest_capture_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of the latest capture."""
    return reports.get_latest_capture_time(read_history(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all listings in the latest capture, ordered by price descending."""
    return reports.latest_snapshot(read_history(spark, data_dir))


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price of each listing in the latest capture."""
    return reports.get_latest_prices(read_history(spark, data_dir))


def top_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 highest-priced listings in the latest capture."""
    return reports.top_latest_prices(read_history(spark, data_dir))


def final_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest recorded offer for each plate."""
    return reports.get_final_prices(read_history(spark, data_dir))


def top_final_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 120 plates by highest recorded offer."""
    return reports.top_final_prices(read_history(spark, data_dir))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row, distinct plate and listing type counts, with the mean and max offer."""
    return reports.daily_summary(read_history(spark, data_dir))


def daily_max_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum offer per day."""
    return reports.daily_max_offer(read_history(spark, data_dir))


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall row, distinct plate and capture time counts, and the latest capture time."""
    return reports.headline_metrics(read_history(spark, data_dir))


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four dashboard datasets from one version of the history and list their entries."""
    history = probe_history(spark, input_path(data_dir, "listing_history"))
    panels = dashboard.refresh_dashboard(history, scratch_folder(spark, "dashboard"))
    return dashboard.panel_entries(panels)


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest capture to its day's mean offer and each plate's history using SQL."""
    return adhoc_sql(spark, data_dir, console.LATEST_WITH_HISTORY_QUERY)


def adhoc_sql(
    spark: SparkSession, data_dir: str, question: str = console.DEFAULT_QUERY
) -> DataFrame:
    """Run an ad hoc SQL query on the history and its views; raise ``SqlError`` if invalid."""
    register_views(read_history(spark, data_dir))
    return console.plan_sql(spark, question)


def describe_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each registered view's columns with their data types, row counts and null counts."""
    return console.describe_views(spark, register_views(read_history(spark, data_dir)))
