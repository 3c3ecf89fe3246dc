"""Trends and breakdowns around the weekly report: tiers, weeks, ranks and sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapreport.functions.tiers import is_report_tier, tier_measure
from snapreport.operators.aggregate import sums_through_join, tier_sums_through_join
from snapreport.operators.ordering import name_order, top_k
from snapreport.operators.snapshot import latest_week, latest_week_value, report_rows
from snapreport.plans.report import LIVE_CONNECTIONS_SQL
from snapreport.schema import REPORT_KEYS, REPORT_TIERS


def two_weeks(detail: DataFrame, column: str = "weekenddate"):
    """Condition for rows of the newest week or the week before, and the two weeks.

    The newest week is fetched as one scalar and both weeks are applied as literal
    dates, so the filter is pushed into the scan (an OR or range over scalar
    subqueries is not). With no dated row, the condition is false.
    """
    newest = latest_week_value(detail, column)
    if newest is None:
        return F.lit(False), None, None
    previous = newest - dt.timedelta(days=7)
    return F.col(column).isin(newest, previous), F.lit(newest), F.lit(previous)


def weekly_tier_totals(detail: DataFrame) -> DataFrame:
    """Rows and live connections per week and stored tier value, NULL a value in both."""
    return detail.groupBy("weekenddate", "sub_type").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("current_flag").alias("live")
    )


def week_over_week_change(detail: DataFrame, master: DataFrame) -> DataFrame:
    """Per name, short id and token: the newest week's total against the week before.

    Both weeks come from one scan and one aggregation keyed by week; a second grouping
    lines the two weeks up per key, so no outer join on nullable keys is needed.
    """
    in_weeks, w, p = two_weeks(detail)
    rows = detail.where(in_weeks & is_report_tier())
    weekly = tier_sums_through_join(rows, master, ["weekenddate", *REPORT_KEYS])
    return weekly.groupBy(*REPORT_KEYS).agg(
        F.max(F.when(F.col("weekenddate") == w, F.col("total"))).alias("total_latest"),
        F.max(F.when(F.col("weekenddate") == p, F.col("total"))).alias("total_previous"),
    ).withColumn(
        "change",
        F.coalesce(F.col("total_latest"), F.lit(0)) - F.coalesce(F.col("total_previous"), F.lit(0)),
    )


def apps_dropped_latest_week(detail: DataFrame) -> DataFrame:
    """Application ids live in the week before the newest and with no live row in the newest."""
    in_weeks, w, p = two_weeks(detail)
    rows = detail.where(F.col("masterappid").isNotNull() & is_report_tier() & in_weeks)
    per_app = rows.groupBy("masterappid").agg(
        F.sum(F.when(F.col("weekenddate") == p, F.col("current_flag"))).alias("previous_live"),
        F.count_if((F.col("weekenddate") == w) & (F.col("current_flag") == 1)).alias("latest_live_rows"),
    )
    return per_app.where((F.col("previous_live") > 0) & (F.col("latest_live_rows") == 0)).select(
        "masterappid", "previous_live"
    )


def top_apps(report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` report rows with the highest non-NULL total, ranked 1..k."""
    order = [F.col("total").desc(), *name_order()]
    ranked = top_k(report.where(F.col("total").isNotNull()), order, k)
    return ranked.select("rank", *report.columns)


def tier_share_latest_week(detail: DataFrame) -> DataFrame:
    """Each report tier's live connections in the newest week and its share of the three."""
    rows = detail.where(F.col("weekenddate") == latest_week(detail))
    sums = rows.agg(
        *[F.coalesce(F.sum(tier_measure(t)), F.lit(0)).alias(c) for t, c in REPORT_TIERS.items()]
    )
    all_tiers = sum((F.col(c) for c in REPORT_TIERS.values()), F.lit(0))
    stacked = sums.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(t).alias("sub_type"), F.col(c).alias("live")) for t, c in REPORT_TIERS.items()]
            )
        ).alias("t"),
        all_tiers.alias("_all"),
    )
    return stacked.select(
        "t.sub_type",
        F.col("t.live").cast("bigint").alias("live"),
        F.when(F.col("_all") != 0, F.col("t.live") / F.col("_all")).cast("double").alias("share"),
    )


def live_by_tier_long(detail: DataFrame, master: DataFrame) -> DataFrame:
    """Newest-week live connections per name, short id, token and stored tier value."""
    rows = detail.where(F.col("weekenddate") == latest_week(detail))
    keys = [*REPORT_KEYS, "sub_type"]
    summed = tier_sums_through_join(rows, master, keys, tiers={})
    return summed.select(*keys, F.col("total").alias("live"))


def live_realm_rows(detail: DataFrame) -> DataFrame:
    """Newest-week live report-tier rows with an application id."""
    return report_rows(detail).where(
        F.col("masterappid").isNotNull() & (F.col("current_flag") == 1)
    )


def distinct_realms_per_app(detail: DataFrame) -> DataFrame:
    """Exact distinct live companies and live rows per application id in the newest week.

    The distinct count first groups by (application, company), which spreads a hot
    application across partitions by company before the per-application count.
    """
    return live_realm_rows(detail).groupBy("masterappid").agg(
        F.countDistinct("realmid").alias("live_realms"), F.count(F.lit(1)).alias("live_rows")
    )


def approx_distinct_realms_per_app(detail: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct live companies per application id.

    A sketch per application is merged across tasks, so no per-company shuffle runs.
    ``rsd=0.01`` gives 2**14 registers (about 0.8 % standard error).
    """
    return live_realm_rows(detail).groupBy("masterappid").agg(
        F.approx_count_distinct("realmid", rsd).alias("approx_realms")
    )


def approx_total_quantiles(
    report: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of the report's non-NULL totals, one row per quantile.

    ``percentile_approx`` keeps a mergeable summary per task; its rank error is at most
    ``1 / accuracy`` of the input size.
    """
    summary = report.agg(
        F.percentile_approx("total", list(qs), accuracy).alias("v")
    )
    return summary.select(
        F.posexplode(F.array(*[F.lit(float(q)) for q in qs])).alias("i", "q"), "v"
    ).select(
        F.col("q").cast("double"),
        F.col("v")[F.col("i")].cast("bigint").alias("value"),
    )


def tier_values(rows: DataFrame, tier_col: str = "sub_type") -> list:
    """The distinct stored tier values of ``rows`` (NULL excluded), in code-point order.

    Each becomes a column of the wide report, so the list is as short as a plan is wide.
    """
    values = rows.select(tier_col).where(F.col(tier_col).isNotNull()).distinct()
    return sorted(r[0] for r in values.collect())


def wide_column_names(values: list[str]) -> dict[str, str]:
    """Output column per tier value: the value itself, report tiers first.

    Spark resolves column names without regard to case, so a value that equals an
    earlier name up to case (such as ``QBO FREE`` next to ``QBO Free``, or ``Total`` next
    to the report's own column) gets ``#2``, ``#3`` and so on appended.
    """
    taken = dict.fromkeys([*REPORT_KEYS, "total", "no_tier"], 1)
    ordered = [t for t in REPORT_TIERS if t in values] + sorted(v for v in values if v not in REPORT_TIERS)
    names = {}
    for v in ordered:
        n = taken.get(v.lower(), 0) + 1
        taken[v.lower()] = n
        names[v] = v if n == 1 else f"{v}#{n}"
    return names


def report_all_tiers_wide(detail: DataFrame, master: DataFrame) -> DataFrame:
    """The newest-week report with a sum column for every tier value present that week.

    Columns are the three keys, ``total`` over every tier, one column per stored tier
    value (see :func:`wide_column_names`; a tier absent from a group sums to 0) and
    ``no_tier`` for rows with a NULL tier. The tier values are found first, with a
    bounded distinct query, so the pivot is one aggregation with known columns.
    """
    rows = detail.where(F.col("weekenddate") == latest_week(detail))
    names = wide_column_names(tier_values(rows))
    flag = F.col("current_flag")
    measures = {"total": flag}
    measures.update({f"_t{i}": tier_measure(v) for i, v in enumerate(names)})
    measures["no_tier"] = F.when(F.col("sub_type").isNull(), flag).otherwise(F.lit(0))
    summed = sums_through_join(rows, master, REPORT_KEYS, measures)
    return summed.select(
        *REPORT_KEYS,
        "total",
        *[F.col(f"_t{i}").alias(n) for i, n in enumerate(names.values())],
        "no_tier",
    )


_NEWEST = "(SELECT MAX(weekenddate) FROM app_conn_detail)"

# Equivalent SQL: rows and live connections per week and stored tier.
WEEKLY_TIER_TOTALS_SQL = """
SELECT weekenddate, sub_type, COUNT(*) AS n_rows, CAST(SUM(current_flag) AS BIGINT) AS live
FROM app_conn_detail GROUP BY weekenddate, sub_type
"""

_REPORT_FOR_WEEK = """
SELECT d.applicationname, d.masterappidshort, m.apptoken, CAST(SUM(d.current_flag) AS BIGINT) AS total
FROM app_conn_detail d JOIN app_master m ON d.masterappid = m.masterappid
WHERE d.sub_type IN ('QBO Sub', 'QBO Free', 'QBO Trial') AND d.weekenddate = {week}
GROUP BY d.applicationname, d.masterappidshort, m.apptoken
"""

# Equivalent SQL: newest week's total against the week before, per report key.
WEEK_OVER_WEEK_CHANGE_SQL = f"""
WITH l AS ({_REPORT_FOR_WEEK.format(week=_NEWEST)}),
p AS ({_REPORT_FOR_WEEK.format(week=f"CAST({_NEWEST} - INTERVAL 7 DAY AS DATE)")})
SELECT COALESCE(l.applicationname, p.applicationname) AS applicationname,
       COALESCE(l.masterappidshort, p.masterappidshort) AS masterappidshort,
       COALESCE(l.apptoken, p.apptoken) AS apptoken,
       l.total AS total_latest, p.total AS total_previous,
       COALESCE(l.total, 0) - COALESCE(p.total, 0) AS change
FROM l FULL OUTER JOIN p
  ON l.applicationname IS NOT DISTINCT FROM p.applicationname
 AND l.masterappidshort IS NOT DISTINCT FROM p.masterappidshort
 AND l.apptoken IS NOT DISTINCT FROM p.apptoken
"""

# Equivalent SQL: application ids live in the previous week and not in the newest.
APPS_DROPPED_LATEST_WEEK_SQL = f"""
WITH r AS (
  SELECT masterappid, weekenddate, current_flag FROM app_conn_detail
  WHERE masterappid IS NOT NULL AND sub_type IN ('QBO Sub', 'QBO Free', 'QBO Trial'))
SELECT masterappid, CAST(SUM(current_flag) AS BIGINT) AS previous_live
FROM r WHERE weekenddate = CAST({_NEWEST} - INTERVAL 7 DAY AS DATE)
GROUP BY masterappid
HAVING SUM(current_flag) > 0 AND masterappid NOT IN (
  SELECT masterappid FROM r WHERE weekenddate = {_NEWEST} AND current_flag = 1)
"""

# Equivalent SQL: the ten report rows with the most live connections.
TOP_APPS_LATEST_WEEK_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total DESC, applicationname ASC NULLS FIRST,
                               masterappidshort ASC NULLS FIRST, apptoken ASC NULLS FIRST) AS INTEGER) AS rank,
       applicationname, masterappidshort, apptoken, total, qbosub, qbofree, qbotrial
FROM ({LIVE_CONNECTIONS_SQL}) r WHERE total IS NOT NULL
ORDER BY rank LIMIT 10
"""

# Equivalent SQL: each report tier's share of the newest week's live connections.
TIER_SHARE_LATEST_WEEK_SQL = f"""
WITH t(sub_type) AS (VALUES ('QBO Sub'), ('QBO Free'), ('QBO Trial')),
s AS (
  SELECT t.sub_type, CAST(COALESCE(SUM(d.current_flag), 0) AS BIGINT) AS live
  FROM t LEFT JOIN app_conn_detail d ON d.sub_type = t.sub_type AND d.weekenddate = {_NEWEST}
  GROUP BY t.sub_type)
SELECT sub_type, live,
       CASE WHEN SUM(live) OVER () = 0 THEN NULL ELSE live / SUM(live) OVER () END AS share
FROM s
"""

# Equivalent SQL: newest-week live connections per report key and stored tier.
LIVE_BY_TIER_LONG_SQL = f"""
SELECT d.applicationname, d.masterappidshort, m.apptoken, d.sub_type,
       CAST(SUM(d.current_flag) AS BIGINT) AS live
FROM app_conn_detail d JOIN app_master m ON d.masterappid = m.masterappid
WHERE d.weekenddate = {_NEWEST}
GROUP BY d.applicationname, d.masterappidshort, m.apptoken, d.sub_type
"""

# Equivalent SQL: exact distinct live companies per application id in the newest week.
DISTINCT_REALMS_PER_APP_SQL = f"""
SELECT masterappid, COUNT(DISTINCT realmid) AS live_realms, COUNT(*) AS live_rows
FROM app_conn_detail
WHERE weekenddate = {_NEWEST} AND masterappid IS NOT NULL AND current_flag = 1
  AND sub_type IN ('QBO Sub', 'QBO Free', 'QBO Trial')
GROUP BY masterappid
"""
