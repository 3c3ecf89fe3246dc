"""Jobs on companies, application families and restated reports over the tables stored in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapreport.plans import companies, names, report, restated, retention, tokens
from snapreport.session import fresh_dir
from snapreport.sources.files import read_detail, read_master, read_runs


def connection_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of weeks in which a company stayed connected to an application."""
    return companies.connection_spells(read_detail(spark, tables_dir))


def company_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the companies that joined an application in one week are live in later weeks."""
    return companies.company_retention(read_detail(spark, tables_dir))


def tier_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies whose subscription tier changed in the newest week."""
    return companies.tier_changes(read_detail(spark, tables_dir))


def application_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-registered application ids merged into one application each."""
    return companies.application_families(read_detail(spark, tables_dir), read_master(spark, tables_dir))


def report_by_token_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest week's report with one row per application whatever the case and blanks of its tokens."""
    return report.live_connections_by_folded_token(read_detail(spark, tables_dir), read_master(spark, tables_dir))


def restated_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scheduled run's report as it read at its time, beside today's totals."""
    return restated.restated_exports(
        read_runs(spark, tables_dir), read_detail(spark, tables_dir), read_master(spark, tables_dir)
    )


def weekly_history_token_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live connections of every week under the one token each application had in force then."""
    return tokens.weekly_history_token_in_force(read_detail(spark, tables_dir), read_master(spark, tables_dir))


def similar_application_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of application ids with nearly the same name."""
    return names.similar_application_names(read_detail(spark, tables_dir))


def connection_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely a connection outlasts a given number of weeks."""
    return retention.connection_survival(read_detail(spark, tables_dir))


def distinct_companies_by_period(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Distinct live companies per quarter and year, from weekly summaries stored in ``folder``."""
    folder = folder or fresh_dir(spark, "company-sketches")
    retention.store_company_sketches(read_detail(spark, tables_dir), folder)
    return retention.companies_by_period(spark, folder)
