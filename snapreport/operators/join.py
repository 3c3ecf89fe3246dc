"""Joining the weekly detail to the application master."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    key: str = "masterappid",
) -> DataFrame:
    """Inner equi-join of ``fact`` with ``dim`` on ``key``, fact columns first.

    NULL keys never match; a fact row matching k dimension rows appears k times.
    No hint is given: Spark broadcasts a side only when its size estimate
    is under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution
    re-decides on the measured shuffle sizes, switching a sort-merge join to a
    broadcast only when a side turned out small and splitting skewed partitions
    otherwise.
    """
    fact_cols, dim_cols = fact.columns, dim.columns
    dim = dim.where(F.col(key).isNotNull())
    extra = [c for c in dim_cols if c != key]
    return fact.join(dim, on=key, how="inner").select(*fact_cols, *extra)


def master_tokens(master: DataFrame, key: str = "masterappid") -> DataFrame:
    """The two master columns the report needs, NULL keys removed (they never join)."""
    return master.select(key, "apptoken").where(F.col(key).isNotNull())


def without_match(rows: DataFrame, keys: DataFrame, key: str = "masterappid") -> DataFrame:
    """Rows of ``rows`` whose ``key`` is NULL or absent from ``keys`` (distinct keys).

    Written as a left outer join on the distinct keys plus a NULL test rather than a
    left anti join, because the optimizer moves an anti join below an aggregation on
    the same key: the audits aggregate the detail per key first, and that order is
    what keeps raw rows of a hot key out of the join's shuffle.
    """
    marked = keys.select(key, F.lit(True).alias("_matched"))
    return rows.join(marked, key, "left").where(F.col("_matched").isNull()).drop("_matched")
