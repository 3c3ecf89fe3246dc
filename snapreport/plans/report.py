"""The live-connections report and its variants.

The report answers: in a weekly snapshot, how many live connections does each
application have, in total and per report tier? By default the snapshot is the newest
week of the whole detail table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapreport.functions.tiers import is_report_tier, tier_measures
from snapreport.operators.aggregate import tier_sums, tier_sums_through_join
from snapreport.operators.join import join_dimension, master_tokens
from snapreport.operators.snapshot import report_rows
from snapreport.schema import REPORT_KEYS, REPORT_TIERS

def live_connections(
    detail: DataFrame, master: DataFrame, week: Column | dt.date | str | None = None
) -> DataFrame:
    """Live connections per application name, short id and token for one week.

    ``week`` defaults to the newest week of the whole detail table. Rows of the three
    report tiers pair with every master row of the same application id; groups are
    (applicationname, masterappidshort, apptoken), so applications sharing all three
    merge and an application with two tokens gives two rows.
    """
    rows = report_rows(detail, week)
    return tier_sums_through_join(rows, master, REPORT_KEYS)


def live_connections_by_folded_token(
    detail: DataFrame, master: DataFrame, week: Column | dt.date | str | None = None
) -> DataFrame:
    """:func:`live_connections` with tokens in lower case and without outer blanks.

    Master rows of one application id that differ only in that way, or repeat, pair once.
    """
    folded = master.select("masterappid", F.lower(F.trim("apptoken")).alias("apptoken")).distinct()
    return live_connections(detail, folded, week)


def without_token(detail: DataFrame, week: Column | dt.date | str | None = None) -> DataFrame:
    """Live connections per application name and short id, without the master table.

    Rows with a NULL or unmatched application id stay in the totals.
    """
    keys = ["applicationname", "masterappidshort"]
    return tier_sums(report_rows(detail, week), keys)


def paired_rows(detail: DataFrame, master: DataFrame) -> DataFrame:
    """The report's row-level projection: one row per (detail, master) pair of the newest week.

    Each pair carries the three keys, ``total`` = the flag and the flag in its own tier
    column (0 in the others). Grouping these by the keys and summing gives the report.
    """
    pairs = join_dimension(report_rows(detail), master_tokens(master))
    return pairs.select(
        *REPORT_KEYS,
        F.col("current_flag").alias("total"),
        *tier_measures(REPORT_TIERS),
    )


def weekly_history(detail: DataFrame, master: DataFrame) -> DataFrame:
    """The report for every stored week at once, keyed by week and the three report keys.

    Late rows count in the week they carry. The week is one more grouping key, so the
    whole history is one aggregation rather than one job per week.
    """
    rows = detail.where(F.col("weekenddate").isNotNull() & is_report_tier())
    return tier_sums_through_join(rows, master, ["weekenddate", *REPORT_KEYS])


def weekly_history_without_token(detail: DataFrame) -> DataFrame:
    """Per week, application name and short id, every stored week, no master table."""
    rows = detail.where(F.col("weekenddate").isNotNull() & is_report_tier())
    keys = ["weekenddate", "applicationname", "masterappidshort"]
    return tier_sums(rows, keys)


def previous_week(detail: DataFrame) -> Column:
    """The week before the newest one (newest week minus 7 days), as a scalar subquery.

    Computing the subtraction inside the subquery keeps the value a plain scalar
    subquery, which Spark pushes into the scan like the newest week itself.
    """
    return detail.select(F.date_sub(F.max("weekenddate"), 7)).scalar()


# Equivalent SQL for the report: the newest week over the whole table, the three tiers,
# an inner join on the application id, one group per name, short id and token.
LIVE_CONNECTIONS_SQL = """
SELECT d.applicationname, d.masterappidshort, m.apptoken,
       CAST(SUM(d.current_flag) AS BIGINT) AS total,
       CAST(SUM(CASE WHEN d.sub_type = 'QBO Sub' THEN d.current_flag ELSE 0 END) AS BIGINT) AS qbosub,
       CAST(SUM(CASE WHEN d.sub_type = 'QBO Free' THEN d.current_flag ELSE 0 END) AS BIGINT) AS qbofree,
       CAST(SUM(CASE WHEN d.sub_type = 'QBO Trial' THEN d.current_flag ELSE 0 END) AS BIGINT) AS qbotrial
FROM app_conn_detail d JOIN app_master m ON d.masterappid = m.masterappid
WHERE d.sub_type IN ('QBO Sub', 'QBO Free', 'QBO Trial')
  AND d.weekenddate = (SELECT MAX(weekenddate) FROM app_conn_detail)
GROUP BY d.applicationname, d.masterappidshort, m.apptoken
"""

# Equivalent SQL for the report with tokens compared without case and outer blanks.
FOLDED_TOKEN_SQL = f"""
WITH folded AS (SELECT DISTINCT masterappid, LOWER(TRIM(apptoken)) AS apptoken FROM app_master)
{LIVE_CONNECTIONS_SQL.replace("app_master", "folded")}
"""

# Equivalent SQL for the report without the master table.
WITHOUT_TOKEN_SQL = """
SELECT applicationname, masterappidshort,
       CAST(SUM(current_flag) AS BIGINT) AS total,
       CAST(SUM(CASE WHEN sub_type = 'QBO Sub' THEN current_flag ELSE 0 END) AS BIGINT) AS qbosub,
       CAST(SUM(CASE WHEN sub_type = 'QBO Free' THEN current_flag ELSE 0 END) AS BIGINT) AS qbofree,
       CAST(SUM(CASE WHEN sub_type = 'QBO Trial' THEN current_flag ELSE 0 END) AS BIGINT) AS qbotrial
FROM app_conn_detail
WHERE sub_type IN ('QBO Sub', 'QBO Free', 'QBO Trial')
  AND weekenddate = (SELECT MAX(weekenddate) FROM app_conn_detail)
GROUP BY applicationname, masterappidshort
"""

# Equivalent SQL for the report of the week before the newest.
PREVIOUS_WEEK_REPORT_SQL = """
SELECT d.applicationname, d.masterappidshort, m.apptoken,
       CAST(SUM(d.current_flag) AS BIGINT) AS total,
       CAST(SUM(CASE WHEN d.sub_type = 'QBO Sub' THEN d.current_flag ELSE 0 END) AS BIGINT) AS qbosub,
       CAST(SUM(CASE WHEN d.sub_type = 'QBO Free' THEN d.current_flag ELSE 0 END) AS BIGINT) AS qbofree,
       CAST(SUM(CASE WHEN d.sub_type = 'QBO Trial' THEN d.current_flag ELSE 0 END) AS BIGINT) AS qbotrial
FROM app_conn_detail d JOIN app_master m ON d.masterappid = m.masterappid
WHERE d.sub_type IN ('QBO Sub', 'QBO Free', 'QBO Trial')
  AND d.weekenddate = CAST((SELECT MAX(weekenddate) FROM app_conn_detail) - INTERVAL 7 DAY AS DATE)
GROUP BY d.applicationname, d.masterappidshort, m.apptoken
"""

# Equivalent SQL for the row-level projection before grouping.
PAIRED_ROWS_SQL = """
SELECT d.applicationname, d.masterappidshort, m.apptoken,
       d.current_flag AS total,
       CASE WHEN d.sub_type = 'QBO Sub' THEN d.current_flag ELSE 0 END AS qbosub,
       CASE WHEN d.sub_type = 'QBO Free' THEN d.current_flag ELSE 0 END AS qbofree,
       CASE WHEN d.sub_type = 'QBO Trial' THEN d.current_flag ELSE 0 END AS qbotrial
FROM app_conn_detail d JOIN app_master m ON d.masterappid = m.masterappid
WHERE d.sub_type IN ('QBO Sub', 'QBO Free', 'QBO Trial')
  AND d.weekenddate = (SELECT MAX(weekenddate) FROM app_conn_detail)
"""

# Equivalent SQL for the report over every stored week.
WEEKLY_HISTORY_SQL = """
SELECT d.weekenddate, d.applicationname, d.masterappidshort, m.apptoken,
       CAST(SUM(d.current_flag) AS BIGINT) AS total,
       CAST(SUM(CASE WHEN d.sub_type = 'QBO Sub' THEN d.current_flag ELSE 0 END) AS BIGINT) AS qbosub,
       CAST(SUM(CASE WHEN d.sub_type = 'QBO Free' THEN d.current_flag ELSE 0 END) AS BIGINT) AS qbofree,
       CAST(SUM(CASE WHEN d.sub_type = 'QBO Trial' THEN d.current_flag ELSE 0 END) AS BIGINT) AS qbotrial
FROM app_conn_detail d JOIN app_master m ON d.masterappid = m.masterappid
WHERE d.sub_type IN ('QBO Sub', 'QBO Free', 'QBO Trial') AND d.weekenddate IS NOT NULL
GROUP BY d.weekenddate, d.applicationname, d.masterappidshort, m.apptoken
"""

# Equivalent SQL for the per-week history without the master table.
WEEKLY_HISTORY_WITHOUT_TOKEN_SQL = """
SELECT weekenddate, applicationname, masterappidshort,
       CAST(SUM(current_flag) AS BIGINT) AS total,
       CAST(SUM(CASE WHEN sub_type = 'QBO Sub' THEN current_flag ELSE 0 END) AS BIGINT) AS qbosub,
       CAST(SUM(CASE WHEN sub_type = 'QBO Free' THEN current_flag ELSE 0 END) AS BIGINT) AS qbofree,
       CAST(SUM(CASE WHEN sub_type = 'QBO Trial' THEN current_flag ELSE 0 END) AS BIGINT) AS qbotrial
FROM app_conn_detail
WHERE sub_type IN ('QBO Sub', 'QBO Free', 'QBO Trial') AND weekenddate IS NOT NULL
GROUP BY weekenddate, applicationname, masterappidshort
"""

_NEWEST = "(SELECT MAX(weekenddate) FROM app_conn_detail)"
_TIERS = "('QBO Sub', 'QBO Free', 'QBO Trial')"

# Equivalent SQL: the detail table as stored.
SCAN_TABLE_SQL = """
SELECT applicationname, masterappidshort, masterappid, sub_type, current_flag, weekenddate,
       realmid, load_ts
FROM app_conn_detail
"""

# Equivalent SQL: the six report input columns.
BIND_COLUMNS_SQL = """
SELECT applicationname, masterappidshort, masterappid, sub_type, current_flag, weekenddate
FROM app_conn_detail
"""

# Equivalent SQL: the newest week over the whole table.
GLOBAL_MAX_SQL = "SELECT MAX(weekenddate) AS latest_week FROM app_conn_detail"

# Equivalent SQL: every row of the newest week.
LATEST_SNAPSHOT_SQL = f"SELECT * FROM app_conn_detail WHERE weekenddate = {_NEWEST}"

# Equivalent SQL: every row of a report tier, any week.
REPORT_TIER_ROWS_SQL = f"SELECT * FROM app_conn_detail WHERE sub_type IN {_TIERS}"

# Equivalent SQL: rows of the newest week and a report tier.
REPORT_ROWS_SQL = (
    f"SELECT * FROM app_conn_detail WHERE weekenddate = {_NEWEST} AND sub_type IN {_TIERS}"
)

# Equivalent SQL: every detail row with the token of each matching master row.
JOIN_MASTER_SQL = """
SELECT d.*, m.apptoken FROM app_conn_detail d JOIN app_master m ON d.masterappid = m.masterappid
"""

# Equivalent SQL: the flag counted in each tier column, per detail row.
TIER_FLAGS_SQL = """
SELECT sub_type, current_flag,
       CASE WHEN sub_type = 'QBO Sub' THEN current_flag ELSE 0 END AS qbosub,
       CASE WHEN sub_type = 'QBO Free' THEN current_flag ELSE 0 END AS qbofree,
       CASE WHEN sub_type = 'QBO Trial' THEN current_flag ELSE 0 END AS qbotrial
FROM app_conn_detail
"""

# Equivalent SQL: the report's grouped total.
GROUPED_SUM_SQL = f"SELECT applicationname, masterappidshort, apptoken, total FROM ({LIVE_CONNECTIONS_SQL})"

# Equivalent SQL: the report's per-tier sums.
CONDITIONAL_SUMS_SQL = (
    f"SELECT applicationname, masterappidshort, apptoken, qbosub, qbofree, qbotrial FROM ({LIVE_CONNECTIONS_SQL})"
)

# Equivalent SQL: the number of report rows.
REPORT_ROW_COUNT_SQL = f"SELECT COUNT(*) AS report_rows FROM ({LIVE_CONNECTIONS_SQL})"

# Equivalent SQL: report rows with their place in name order.
NAME_ORDER_POSITIONS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY applicationname ASC NULLS FIRST,
         masterappidshort ASC NULLS FIRST, apptoken ASC NULLS FIRST) AS INTEGER) AS position, *
FROM ({LIVE_CONNECTIONS_SQL})
"""

# Equivalent SQL: report rows with their place in file order (total compared as text).
FILE_ORDER_POSITIONS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY CAST(total AS VARCHAR) ASC NULLS FIRST,
         applicationname ASC NULLS FIRST, masterappidshort ASC NULLS FIRST,
         apptoken ASC NULLS FIRST) AS INTEGER) AS position, *
FROM ({LIVE_CONNECTIONS_SQL})
"""

# Equivalent SQL: the report rendered as text.
REPORT_AS_TEXT_SQL = f"""
SELECT applicationname, masterappidshort, apptoken, CAST(total AS VARCHAR) AS total,
       CAST(qbosub AS VARCHAR) AS qbosub, CAST(qbofree AS VARCHAR) AS qbofree,
       CAST(qbotrial AS VARCHAR) AS qbotrial
FROM ({LIVE_CONNECTIONS_SQL})
"""

# Equivalent SQL: the text report under the export headers.
EXPORT_LAYOUT_SQL = f"""
SELECT applicationname AS application_name, masterappidshort AS appid,
       apptoken AS application_token, total, qbosub AS qbo_sub, qbofree AS qbo_free,
       qbotrial AS qbo_trial
FROM ({REPORT_AS_TEXT_SQL})
"""
