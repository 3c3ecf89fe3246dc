"""The detail table stored partitioned by week.

A load writes each row under ``weekenddate=<date>`` (NULL weeks under Hive's default
partition name) with dynamic partition overwrite: a reload replaces exactly the weeks
its rows carry and leaves every other week as it was, so loading the same rows twice
gives the same table as loading them once. Reads prune to the weeks a query needs,
including the newest week found by a scalar subquery at run time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapreport.plans import report
from snapreport.schema import DETAIL_SCHEMA
from snapreport.sinks.storage import Storage

# Folder name Spark gives the partition of NULL values.
HIVE_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def store_by_week(detail: DataFrame, table_dir: str, max_records_per_file: int = 5_000_000) -> None:
    """Load ``detail`` into the week-partitioned table at ``table_dir``.

    The rows are rebalanced by week first: adaptive execution splits large weeks and merges
    small ones, so files get an even size whatever the order of the rows. A file holds at
    most ``max_records_per_file`` rows.
    """
    (
        detail.select(*DETAIL_SCHEMA.fieldNames())
        .hint("rebalance", "weekenddate")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("weekenddate")
        .parquet(table_dir)
    )


def read_by_week(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored table with the declared detail schema (week as a date, NULL kept)."""
    return (
        spark.read.schema(DETAIL_SCHEMA)
        .option("basePath", table_dir)
        .parquet(table_dir)
        .select(*DETAIL_SCHEMA.fieldNames())
    )


def rows_per_week(stored: DataFrame) -> DataFrame:
    """Stored rows per week, NULL week included."""
    return stored.groupBy("weekenddate").agg(F.count(F.lit(1)).alias("n_rows"))


def stored_weeks(spark: SparkSession, table_dir: str) -> list:
    """The weeks present in the store, from its partition folders (no data is read).

    Only partitions holding at least one data file count; the NULL week's partition is
    left out. The listing is one entry per week, about fifty a year.
    """
    store = Storage(spark)
    weeks = []
    for folder in store.glob_dirs(f"{table_dir.rstrip('/')}/weekenddate=*"):
        value = folder.rstrip("/").rsplit("=", 1)[1]
        if value == HIVE_NULL_PARTITION:
            continue
        weeks.append((dt.date.fromisoformat(value), folder))
    return sorted(weeks)


def newest_stored_week(spark: SparkSession, table_dir: str) -> dt.date | None:
    """The newest week of the store that holds data, from the partition listing."""
    store = Storage(spark)
    for week, folder in reversed(stored_weeks(spark, table_dir)):
        if store.glob_files(f"{folder}/*.parquet"):
            return week
    return None


def live_connections_from_store(spark: SparkSession, table_dir: str, master: DataFrame) -> DataFrame:
    """The report over the week-partitioned store, reading only the newest week's files.

    The newest week comes from the partition listing and is applied as a literal, so
    partition pruning keeps every other week's files out of the scan; no pass over
    the whole table is needed to find the maximum.
    """
    stored = read_by_week(spark, table_dir)
    week = newest_stored_week(spark, table_dir)
    if week is None:
        return report.live_connections(stored.limit(0), master)
    return report.live_connections(stored, master, week)
