"""Audit and data-quality jobs over the tables stored in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapreport.plans import audits
from snapreport.schema import DETAIL_SCHEMA
from snapreport.session import fresh_dir
from snapreport.sources.files import read_detail, read_master


def unmatched_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest-week report rows lost to a NULL or unmatched application id."""
    return audits.unmatched_applications(read_detail(spark, tables_dir), read_master(spark, tables_dir))


def duplicate_master_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Application ids with more than one master row."""
    return audits.duplicate_master_keys(read_master(spark, tables_dir))


def master_fanout_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much repeated master rows inflate the newest week's report, per id."""
    return audits.master_fanout_audit(read_detail(spark, tables_dir), read_master(spark, tables_dir))


def master_without_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master ids that no detail row carries."""
    return audits.master_without_detail(read_detail(spark, tables_dir), read_master(spark, tables_dir))


def app_identity_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and short id pairs shared by several application ids."""
    return audits.app_identity_conflicts(read_detail(spark, tables_dir))


def app_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name each application id carried, with first and last week."""
    return audits.app_name_history(read_detail(spark, tables_dir))


def duplicate_detail_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail rows stored more than once, with their number of copies."""
    return audits.duplicate_detail_rows(read_detail(spark, tables_dir))


def detail_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each of nine checks of the weekly load."""
    return audits.detail_quality_summary(read_detail(spark, tables_dir), read_master(spark, tables_dir))


def late_rows_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late rows and load times per stored week."""
    return audits.late_rows_by_week(read_detail(spark, tables_dir))


def token_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master tokens of one id that differ only by case or outer blanks."""
    return audits.token_variants(read_master(spark, tables_dir))


def near_miss_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest-week tier values that miss a report tier only by case or blanks."""
    return audits.near_miss_tiers(read_detail(spark, tables_dir))


def write_quarantine(detail: DataFrame, out_dir: str) -> tuple[str, str]:
    """Split ``detail`` into a clean table and a quarantine table.

    Rows without a failing check go to ``table=clean`` under ``out_dir``, unchanged and with
    the columns of ``detail`` only; the others go to ``table=quarantine`` with the first
    failing check as ``reason``. Neither folder may exist yet. Returns the two folders.
    """
    tagged = detail.withColumn("reason", audits.quarantine_reason())
    clean, quarantine = f"{out_dir}/table=clean", f"{out_dir}/table=quarantine"
    tagged.where(F.col("reason").isNull()).drop("reason").write.mode("errorifexists").parquet(clean)
    tagged.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine)
    return clean, quarantine


def read_quarantine_table(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """One of the two tables written by :func:`write_quarantine`."""
    schema = T.StructType(
        DETAIL_SCHEMA.fields
        + [T.StructField("reason", T.StringType()), T.StructField("table", T.StringType())]
    )
    df = spark.read.schema(schema).option("basePath", out_dir).parquet(out_dir)
    df = df.where(F.col("table") == table).drop("table")
    return df if table == "quarantine" else df.drop("reason")


def quarantine_detail_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean and quarantined detail rows; return the quarantined rows read back."""
    out = out_dir or fresh_dir(spark, "quarantine")
    write_quarantine(read_detail(spark, tables_dir), out)
    return read_quarantine_table(spark, out, "quarantine")


def report_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week: live connections without the master table, lost, counted, and added by fan-out."""
    return audits.report_reconciliation(read_detail(spark, tables_dir), read_master(spark, tables_dir))
