"""The report's aggregations: a grouped total and per-tier conditional sums."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapreport.functions.tiers import tier_measure
from snapreport.schema import REPORT_TIERS


def tier_sums(
    rows: DataFrame,
    keys: Sequence[str],
    tiers: Mapping[str, str] = REPORT_TIERS,
    measure: str = "current_flag",
    tier_col: str = "sub_type",
    total: str | None = "total",
) -> DataFrame:
    """Per group of ``keys``: the summed measure and one conditional sum per tier.

    All sums run in one aggregation (one partial and one final hash aggregate, so rows
    of a hot group are combined inside each task before the shuffle). A NULL measure
    adds nothing and a sum of only NULLs is NULL; a tier absent from a group sums to 0
    because other rows add 0. ``total=None`` leaves the total out.
    """
    aggs = []
    if total is not None:
        aggs.append(F.sum(measure).alias(total))
    aggs += [F.sum(tier_measure(v, measure, tier_col)).alias(name) for v, name in tiers.items()]
    return rows.groupBy(*keys).agg(*aggs)


def quoted(name: str) -> Column:
    """A column reference for any name, including blanks, dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sums_through_join(
    rows: DataFrame,
    master: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    key: str = "masterappid",
) -> DataFrame:
    """Per group of ``keys``, the sum of each measure over the inner join of ``rows`` and ``master``.

    Sums distribute over the join, so the detail rows are first summed per ``key`` and
    the detail-side ``keys``; only those partial sums meet the master table. A detail
    row matching k master rows still counts k times (each master row pairs with the
    partial sum), and a hot application is one partial row per task instead of a third
    of all rows crossing the shuffle into one join partition. NULL semantics carry
    over: a partial of only NULL addends is NULL and is skipped by the final sum.
    """
    row_cols = set(rows.columns)
    detail_keys = [k for k in keys if k in row_cols and k != key]
    partial = (
        rows.where(F.col(key).isNotNull())
        .groupBy(key, *detail_keys)
        .agg(*[F.sum(c).alias(n) for n, c in measures.items()])
    )
    dim_keys = [k for k in keys if k not in row_cols]
    dim = master.select(key, *dim_keys).where(F.col(key).isNotNull())
    paired = partial.join(dim, on=key, how="inner")
    return paired.groupBy(*keys).agg(*[F.sum(quoted(n)).alias(n) for n in measures])


def tier_sums_through_join(
    rows: DataFrame,
    master: DataFrame,
    keys: Sequence[str],
    key: str = "masterappid",
    tiers: Mapping[str, str] = REPORT_TIERS,
    measure: str = "current_flag",
    tier_col: str = "sub_type",
) -> DataFrame:
    """:func:`tier_sums` (``total`` plus one column per tier) over the join with ``master``."""
    measures = {"total": F.col(measure)}
    measures.update({name: tier_measure(v, measure, tier_col) for v, name in tiers.items()})
    return sums_through_join(rows, master, keys, measures, key)
