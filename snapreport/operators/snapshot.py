"""Snapshot selection: the newest week and the report's row filters."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapreport.functions.tiers import is_report_tier
from snapreport.schema import REPORT_TIERS


def latest_week(detail: DataFrame, column: str = "weekenddate") -> Column:
    """The greatest non-NULL ``column`` over the whole, unfiltered ``detail``.

    Returned as an uncorrelated scalar subquery, so it stays part of one lazy plan: Spark
    runs the one-column partial/final ``max`` first and pushes the value into the scan
    of the rows it selects (Parquet row-group skipping, partition pruning on a table
    stored by week). NULL when every date is NULL or the table is empty.
    """
    return detail.select(F.max(column)).scalar()


def latest_week_value(detail: DataFrame, column: str = "weekenddate") -> dt.date | None:
    """The newest week as a driver-side value (one scalar), for naming and parameters."""
    return detail.agg(F.max(column).alias("w")).first()["w"]


def filter_week(df: DataFrame, week: Column | dt.date | str, column: str = "weekenddate") -> DataFrame:
    """Rows whose ``column`` equals ``week``; NULL dates never match."""
    w = week if isinstance(week, Column) else F.lit(week).cast("date")
    return df.where(F.col(column) == w)


def filter_latest_snapshot(detail: DataFrame, column: str = "weekenddate") -> DataFrame:
    """Every row of the newest snapshot, the newest week taken over the whole table.

    Apply this before any tier or key filter: the week is the table's maximum, not the
    maximum of the rows that survive other filters.
    """
    return filter_week(detail, latest_week(detail, column), column)


def filter_in_list(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose ``column`` is exactly one of ``values``; a NULL is dropped."""
    return df.where(F.col(column).isin(list(values)))


def filter_report_tiers(df: DataFrame, tier_col: str = "sub_type") -> DataFrame:
    """Rows of the three report tiers, matched exactly."""
    return df.where(is_report_tier(tier_col, REPORT_TIERS))


def filter_conjunction(df: DataFrame, *predicates: Column) -> DataFrame:
    """Rows for which every predicate is true (a NULL makes a row drop)."""
    cond = F.lit(True)
    for p in predicates:
        cond = cond & p
    return df.where(cond)


def report_rows(detail: DataFrame, week: Column | dt.date | str | None = None) -> DataFrame:
    """The detail rows the report counts: one week (default: the newest) and the report tiers."""
    w = latest_week(detail) if week is None else week
    wc = w if isinstance(w, Column) else F.lit(w).cast("date")
    return filter_conjunction(detail, F.col("weekenddate") == wc, is_report_tier())
