"""Report jobs over the tables stored in one folder.

Each job reads ``app_conn_detail`` / ``app_master`` from ``tables_dir`` with their
declared schemas and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapreport.functions.text import to_text
from snapreport.functions.tiers import tier_measures
from snapreport.operators.aggregate import tier_sums_through_join
from snapreport.operators.join import join_dimension, master_tokens
from snapreport.operators.ordering import name_order, total_as_text_order, with_position
from snapreport.operators.snapshot import (
    filter_conjunction,
    filter_in_list,
    filter_latest_snapshot,
    latest_week,
    report_rows,
)
from snapreport.plans import report
from snapreport.schema import EXPORT_FIELD_NAMES, EXPORT_HEADERS, REPORT_KEYS, REPORT_TIERS
from snapreport.sources.files import bind_columns, read_detail, read_master


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_detail(spark, tables_dir), read_master(spark, tables_dir)


def report_live_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly report: newest week, three tiers, per name, short id and token."""
    return report.live_connections(*_tables(spark, tables_dir))


def report_without_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest-week report per name and short id, unmatched applications kept."""
    return report.without_token(read_detail(spark, tables_dir))


def report_as_of_week(spark: SparkSession, tables_dir: str, week=None) -> DataFrame:
    """The report for ``week``; by default the week before the newest one."""
    detail, master = _tables(spark, tables_dir)
    return report.live_connections(detail, master, report.previous_week(detail) if week is None else week)


def weekly_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report for every stored week, keyed by week too."""
    return report.weekly_history(*_tables(spark, tables_dir))


def weekly_history_without_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week, name and short id, every stored week, without the master table."""
    return report.weekly_history_without_token(read_detail(spark, tables_dir))


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail table with its declared schema, every stored row as stored."""
    return read_detail(spark, tables_dir)


def bind_report_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six report input columns picked by name, the rest dropped."""
    return bind_columns(spark.read.parquet(f"{tables_dir.rstrip('/')}/app_conn_detail.parquet"))


def agg_global_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest week-ending date over the whole detail table."""
    return read_detail(spark, tables_dir).agg(F.max("weekenddate").alias("latest_week"))


def filter_latest_snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every detail row of the newest week."""
    return filter_latest_snapshot(read_detail(spark, tables_dir))


def filter_report_tier_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every detail row, any week, of the three report tiers."""
    return filter_in_list(read_detail(spark, tables_dir), "sub_type", REPORT_TIERS)


def filter_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail rows of the newest week and a report tier."""
    detail = read_detail(spark, tables_dir)
    return filter_conjunction(
        detail,
        F.col("weekenddate") == latest_week(detail),
        F.col("sub_type").isin(list(REPORT_TIERS)),
    )


def join_detail_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every detail row with the token of every master row of its application id."""
    detail, master = _tables(spark, tables_dir)
    return join_dimension(detail, master_tokens(master))


def tier_flag_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per detail row, the flag counted in each report tier column."""
    detail = read_detail(spark, tables_dir)
    return detail.select("sub_type", "current_flag", *tier_measures(REPORT_TIERS))


def project_report_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The row-level projection of the newest week's pairs, before grouping."""
    return report.paired_rows(*_tables(spark, tables_dir))


def agg_grouped_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name, short id and token: the summed live flag of the newest week."""
    detail, master = _tables(spark, tables_dir)
    return tier_sums_through_join(report_rows(detail), master, REPORT_KEYS).select(*REPORT_KEYS, "total")


def agg_conditional_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name, short id and token: the newest week's live flags per report tier."""
    detail, master = _tables(spark, tables_dir)
    return tier_sums_through_join(report_rows(detail), master, REPORT_KEYS).drop("total")


def agg_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of rows the weekly export writes."""
    return report_live_connections(spark, tables_dir).agg(F.count(F.lit(1)).alias("report_rows"))


def sort_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report by name, short id and token, with 1-based positions."""
    return with_position(report_live_connections(spark, tables_dir), name_order())


def sort_total_as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report in file order (total as text, then the keys), with 1-based positions."""
    return with_position(report_live_connections(spark, tables_dir), total_as_text_order())


def scalar_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report with every column rendered as text."""
    return to_text(report_live_connections(spark, tables_dir))


def export_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text report renamed to the export file's seven headers, in file order."""
    text = to_text(report_live_connections(spark, tables_dir))
    return text.select(
        *[F.col(c).alias(n) for (c, _), n in zip(EXPORT_HEADERS, EXPORT_FIELD_NAMES)]
    )
