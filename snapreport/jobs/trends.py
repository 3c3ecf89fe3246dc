"""Trend and breakdown jobs over the tables stored in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapreport.plans import report, trends
from snapreport.sources.files import read_detail, read_master


def weekly_tier_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and live connections per week and stored tier."""
    return trends.weekly_tier_totals(read_detail(spark, tables_dir))


def week_over_week_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest week's total against the week before, per report key."""
    return trends.week_over_week_change(read_detail(spark, tables_dir), read_master(spark, tables_dir))


def apps_dropped_latest_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Application ids live the week before the newest and not live in the newest."""
    return trends.apps_dropped_latest_week(read_detail(spark, tables_dir))


def top_apps_latest_week(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` report rows with the most live connections."""
    detail, master = read_detail(spark, tables_dir), read_master(spark, tables_dir)
    return trends.top_apps(report.live_connections(detail, master), k)


def tier_share_latest_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report tier's live connections and share in the newest week."""
    return trends.tier_share_latest_week(read_detail(spark, tables_dir))


def live_by_tier_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest-week live connections per report key and stored tier, long form."""
    return trends.live_by_tier_long(read_detail(spark, tables_dir), read_master(spark, tables_dir))


def distinct_realms_per_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct live companies per application id in the newest week."""
    return trends.distinct_realms_per_app(read_detail(spark, tables_dir))


def approx_distinct_realms_per_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct live companies per application id in the newest week."""
    return trends.approx_distinct_realms_per_app(read_detail(spark, tables_dir))


def approx_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the report's totals."""
    detail, master = read_detail(spark, tables_dir), read_master(spark, tables_dir)
    return trends.approx_total_quantiles(report.live_connections(detail, master))


def report_all_tiers_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest-week report with a column per stored tier value."""
    return trends.report_all_tiers_wide(read_detail(spark, tables_dir), read_master(spark, tables_dir))
