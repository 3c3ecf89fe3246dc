"""Audits of what the report loses, merges or inflates, and of the master table.

Every audit pre-aggregates the large detail table on its grouping keys before it
meets the master table, so a hot application is combined inside each task instead
of landing in one join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapreport.functions.tiers import fold_tier, is_report_tier
from snapreport.operators.join import without_match
from snapreport.operators.snapshot import latest_week, report_rows
from snapreport.schema import REPORT_TIERS

#: About so many rows are grouped by all their columns in one task, which takes it some hundred MB.
ROWS_A_TASK = 250_000


def master_keys(master: DataFrame) -> DataFrame:
    """Distinct non-NULL application ids of the master table."""
    return master.select("masterappid").where(F.col("masterappid").isNotNull()).distinct()


def unmatched_applications(detail: DataFrame, master: DataFrame) -> DataFrame:
    """Newest-week report-tier rows the report loses: NULL or unmatched application id.

    One row per (masterappid, applicationname, masterappidshort) with the rows lost and
    their summed live flag. Rows are summed per group first; then groups whose id has
    no master row (or is NULL, which matches nothing) are kept.
    """
    keys = ["masterappid", "applicationname", "masterappidshort"]
    grouped = report_rows(detail).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("current_flag").alias("live")
    )
    return without_match(grouped, master_keys(master)).select(*keys, "n_rows", "live")


def duplicate_master_keys(master: DataFrame) -> DataFrame:
    """Application ids with more than one master row, with distinct and NULL token counts."""
    return (
        master.where(F.col("masterappid").isNotNull())
        .groupBy("masterappid")
        .agg(
            F.count(F.lit(1)).alias("master_rows"),
            F.countDistinct("apptoken").alias("distinct_tokens"),
            F.count_if(F.col("apptoken").isNull()).alias("null_tokens"),
        )
        .where(F.col("master_rows") > 1)
    )


def master_fanout_audit(detail: DataFrame, master: DataFrame) -> DataFrame:
    """Per application id with two or more master rows: how much the report is inflated.

    ``paired_rows`` is what the id contributes to the report before grouping and
    ``extra_live`` the live connections counted beyond the first master row.
    """
    det = (
        report_rows(detail)
        .where(F.col("masterappid").isNotNull())
        .groupBy("masterappid")
        .agg(F.count(F.lit(1)).alias("detail_rows"), F.sum("current_flag").alias("live"))
    )
    mas = (
        master.where(F.col("masterappid").isNotNull())
        .groupBy("masterappid")
        .agg(F.count(F.lit(1)).alias("master_rows"))
        .where(F.col("master_rows") >= 2)
    )
    return det.join(mas, "masterappid").select(
        "masterappid",
        "detail_rows",
        "master_rows",
        (F.col("detail_rows") * F.col("master_rows")).alias("paired_rows"),
        (F.col("live") * (F.col("master_rows") - 1)).alias("extra_live"),
    )


def master_without_detail(detail: DataFrame, master: DataFrame) -> DataFrame:
    """Master application ids that no detail row carries, in any week, with their row count."""
    detail_ids = detail.select("masterappid").where(F.col("masterappid").isNotNull()).distinct()
    counted = (
        master.where(F.col("masterappid").isNotNull())
        .groupBy("masterappid")
        .agg(F.count(F.lit(1)).alias("master_rows"))
    )
    return without_match(counted, detail_ids)


def app_identity_conflicts(detail: DataFrame) -> DataFrame:
    """Name and short id pairs used by two or more application ids (the report merges them)."""
    return (
        detail.groupBy("applicationname", "masterappidshort")
        .agg(F.countDistinct("masterappid").alias("app_ids"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("app_ids") >= 2)
    )


def app_name_history(detail: DataFrame) -> DataFrame:
    """Every name of each application id with its first and last week under that name.

    ``names_for_id`` counts the id's distinct non-NULL names with a window over the
    grouped rows, one row per (id, name), so a window partition is an id's names only.
    """
    per_name = (
        detail.where(F.col("masterappid").isNotNull())
        .groupBy("masterappid", "applicationname")
        .agg(
            F.min("weekenddate").alias("first_week"),
            F.max("weekenddate").alias("last_week"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )
    return per_name.withColumn(
        "names_for_id", F.count("applicationname").over(Window.partitionBy("masterappid"))
    )


def row_copies(detail: DataFrame, copies: str) -> DataFrame:
    """Each different row once (NULL matching NULL), with its number of ``copies``.

    Few rows are equal, so to group them where they are read would hold nearly all rows of a task in memory
    and spare the shuffle nothing. They are dealt out first, to as many tasks as they need.
    """
    dealt = detail.repartition(detail.count() // ROWS_A_TASK + 1, *detail.columns)
    return dealt.groupBy(*detail.columns).agg(F.count(F.lit(1)).alias(copies))


def duplicate_detail_rows(detail: DataFrame) -> DataFrame:
    """Sets of detail rows equal in every column (NULL matching NULL), with their size."""
    return row_copies(detail, "copies").where(F.col("copies") >= 2)


def late_flag(load_ts: str = "load_ts", week: str = "weekenddate"):
    """True when a row was loaded at or after midnight starting the 8th day after its week."""
    return F.col(load_ts) >= F.date_add(F.col(week), 8).cast("timestamp_ntz")


def detail_quality_summary(detail: DataFrame, master: DataFrame) -> DataFrame:
    """Rows failing each basic check of the weekly load, one row per check.

    The detail is read once. Its rows are grouped by every column, which gives the rows beyond
    the first of each set of identical ones (``repeated_rows``); the other checks are taken on
    the groups, weighted by their size, first per application id, so that only ids meet the
    master table (``no_master_row`` counts the rows of unmatched non-NULL ids).
    """
    flag = F.col("current_flag")
    tier = F.col("sub_type")
    checks = {
        "null_masterappid": F.col("masterappid").isNull(),
        "null_weekenddate": F.col("weekenddate").isNull(),
        "null_current_flag": flag.isNull(),
        "flag_not_0_or_1": flag.isNotNull() & ~flag.isin(0, 1),
        "null_sub_type": tier.isNull(),
        "sub_type_outside_tiers": tier.isNotNull() & ~is_report_tier(),
        "late_rows": F.col("weekenddate").isNotNull() & late_flag(),
    }
    copies = F.col("_copies")
    per_id = (
        row_copies(detail, "_copies")
        .groupBy("masterappid")
        .agg(
            F.sum(copies).alias("_n"),
            F.sum(copies - 1).alias("repeated_rows"),
            *[F.sum(F.when(c, copies)).alias(n) for n, c in checks.items()],
        )
    )
    marked = per_id.join(
        master_keys(master).select("masterappid", F.lit(True).alias("_matched")), "masterappid", "left"
    )
    unmatched = F.col("masterappid").isNotNull() & F.col("_matched").isNull()
    names = [*checks, "repeated_rows"]
    totals = marked.agg(
        *[F.sum(n).alias(n) for n in names],
        F.sum(F.when(unmatched, F.col("_n"))).alias("no_master_row"),
    )
    return totals.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("n_rows")) for n in [*names, "no_master_row"]])
        ).alias("c")
    ).select("c.check_name", F.coalesce(F.col("c.n_rows"), F.lit(0)).cast("bigint").alias("n_rows"))


def quarantine_reason():
    """The first failing check of a detail row, or NULL for a usable row."""
    flag = F.col("current_flag")
    return (
        F.when(F.col("masterappid").isNull(), F.lit("null_masterappid"))
        .when(F.col("weekenddate").isNull(), F.lit("null_weekenddate"))
        .when(flag.isNull() | ~flag.isin(0, 1), F.lit("bad_current_flag"))
    )


def late_rows_by_week(detail: DataFrame) -> DataFrame:
    """Per stored week: rows, late rows, and the first and last load time."""
    return (
        detail.where(F.col("weekenddate").isNotNull())
        .groupBy("weekenddate")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(late_flag()).alias("late_rows"),
            F.min("load_ts").alias("first_load"),
            F.max("load_ts").alias("last_load"),
        )
    )


def token_variants(master: DataFrame) -> DataFrame:
    """Stored tokens of an id that differ from another of its tokens only by case or outer blanks."""
    per_token = (
        master.where(F.col("masterappid").isNotNull() & F.col("apptoken").isNotNull())
        .groupBy("masterappid", "apptoken")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    folded = Window.partitionBy("masterappid", F.lower(F.trim(F.col("apptoken"))))
    return (
        per_token.withColumn("variant_count", F.count(F.lit(1)).over(folded))
        .where(F.col("variant_count") >= 2)
        .select("masterappid", "apptoken", "variant_count", "n_rows")
    )


def near_miss_tiers(detail: DataFrame) -> DataFrame:
    """Newest-week tier values that miss a report tier only by case or blanks.

    The fold (trim, collapse inner blanks, lower case) is compared with the folded
    report tiers inline, as a CASE over the three fixed values.
    """
    folded = fold_tier("sub_type")
    report_tier = None
    for tier in REPORT_TIERS:
        cond = folded == F.lit(tier.lower())
        report_tier = F.when(cond, F.lit(tier)) if report_tier is None else report_tier.when(cond, F.lit(tier))
    week = detail.where(F.col("weekenddate") == latest_week(detail))
    return (
        week.where(F.col("sub_type").isNotNull() & ~is_report_tier())
        .withColumn("report_tier", report_tier)
        .where(F.col("report_tier").isNotNull())
        .groupBy("sub_type", "report_tier")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("current_flag").alias("live"))
    )


_NEWEST = "(SELECT MAX(weekenddate) FROM app_conn_detail)"
_REPORT_ROWS = (
    f"sub_type IN ('QBO Sub', 'QBO Free', 'QBO Trial') AND weekenddate = {_NEWEST}"
)

# Equivalent SQL: newest-week report-tier rows with a NULL or unmatched application id.
UNMATCHED_APPLICATIONS_SQL = f"""
SELECT masterappid, applicationname, masterappidshort,
       COUNT(*) AS n_rows, CAST(SUM(current_flag) AS BIGINT) AS live
FROM app_conn_detail d
WHERE {_REPORT_ROWS}
  AND NOT EXISTS (SELECT 1 FROM app_master m WHERE m.masterappid = d.masterappid)
GROUP BY masterappid, applicationname, masterappidshort
"""

# Equivalent SQL: application ids with more than one master row.
DUPLICATE_MASTER_KEYS_SQL = """
SELECT masterappid, COUNT(*) AS master_rows, COUNT(DISTINCT apptoken) AS distinct_tokens,
       COUNT(*) FILTER (WHERE apptoken IS NULL) AS null_tokens
FROM app_master WHERE masterappid IS NOT NULL
GROUP BY masterappid HAVING COUNT(*) > 1
"""

# Equivalent SQL: report inflation by repeated master rows.
MASTER_FANOUT_AUDIT_SQL = f"""
WITH d AS (
  SELECT masterappid, COUNT(*) AS detail_rows, SUM(current_flag) AS live
  FROM app_conn_detail WHERE {_REPORT_ROWS} AND masterappid IS NOT NULL
  GROUP BY masterappid),
m AS (
  SELECT masterappid, COUNT(*) AS master_rows FROM app_master
  WHERE masterappid IS NOT NULL GROUP BY masterappid HAVING COUNT(*) >= 2)
SELECT d.masterappid, d.detail_rows, m.master_rows,
       d.detail_rows * m.master_rows AS paired_rows,
       CAST(d.live * (m.master_rows - 1) AS BIGINT) AS extra_live
FROM d JOIN m ON d.masterappid = m.masterappid
"""

# Equivalent SQL: master ids that no detail row carries.
MASTER_WITHOUT_DETAIL_SQL = """
SELECT masterappid, COUNT(*) AS master_rows FROM app_master m
WHERE masterappid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM app_conn_detail d WHERE d.masterappid = m.masterappid)
GROUP BY masterappid
"""

# Equivalent SQL: name and short id pairs shared by several application ids.
APP_IDENTITY_CONFLICTS_SQL = """
SELECT applicationname, masterappidshort, COUNT(DISTINCT masterappid) AS app_ids, COUNT(*) AS n_rows
FROM app_conn_detail GROUP BY applicationname, masterappidshort
HAVING COUNT(DISTINCT masterappid) >= 2
"""

# Equivalent SQL: the names each application id carried.
APP_NAME_HISTORY_SQL = """
WITH g AS (
  SELECT masterappid, applicationname, MIN(weekenddate) AS first_week,
         MAX(weekenddate) AS last_week, COUNT(*) AS n_rows
  FROM app_conn_detail WHERE masterappid IS NOT NULL
  GROUP BY masterappid, applicationname)
SELECT g.*, COUNT(applicationname) OVER (PARTITION BY masterappid) AS names_for_id FROM g
"""

# Equivalent SQL: sets of identical detail rows.
DUPLICATE_DETAIL_ROWS_SQL = """
SELECT applicationname, masterappidshort, masterappid, sub_type, current_flag, weekenddate,
       realmid, load_ts, COUNT(*) AS copies
FROM app_conn_detail
GROUP BY applicationname, masterappidshort, masterappid, sub_type, current_flag, weekenddate,
         realmid, load_ts
HAVING COUNT(*) >= 2
"""

# Equivalent SQL: the nine data checks of the weekly load.
DETAIL_QUALITY_SUMMARY_SQL = """
SELECT 'null_masterappid' AS check_name, COUNT(*) FILTER (WHERE masterappid IS NULL) AS n_rows FROM app_conn_detail
UNION ALL SELECT 'null_weekenddate', COUNT(*) FILTER (WHERE weekenddate IS NULL) FROM app_conn_detail
UNION ALL SELECT 'null_current_flag', COUNT(*) FILTER (WHERE current_flag IS NULL) FROM app_conn_detail
UNION ALL SELECT 'flag_not_0_or_1', COUNT(*) FILTER (WHERE current_flag NOT IN (0, 1)) FROM app_conn_detail
UNION ALL SELECT 'null_sub_type', COUNT(*) FILTER (WHERE sub_type IS NULL) FROM app_conn_detail
UNION ALL SELECT 'sub_type_outside_tiers',
  COUNT(*) FILTER (WHERE sub_type NOT IN ('QBO Sub', 'QBO Free', 'QBO Trial')) FROM app_conn_detail
UNION ALL SELECT 'no_master_row', COUNT(*) FROM app_conn_detail d WHERE masterappid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM app_master m WHERE m.masterappid = d.masterappid)
UNION ALL SELECT 'repeated_rows', COALESCE(SUM(n - 1), 0) FROM (
  SELECT COUNT(*) AS n FROM app_conn_detail
  GROUP BY applicationname, masterappidshort, masterappid, sub_type, current_flag, weekenddate,
           realmid, load_ts)
UNION ALL SELECT 'late_rows', COUNT(*) FILTER (
  WHERE weekenddate IS NOT NULL AND load_ts >= CAST(weekenddate + INTERVAL 8 DAY AS TIMESTAMP))
  FROM app_conn_detail
"""

# Equivalent SQL: quarantined detail rows with the first failing check.
QUARANTINE_DETAIL_ROWS_SQL = """
SELECT *, CASE WHEN masterappid IS NULL THEN 'null_masterappid'
               WHEN weekenddate IS NULL THEN 'null_weekenddate'
               ELSE 'bad_current_flag' END AS reason
FROM app_conn_detail
WHERE masterappid IS NULL OR weekenddate IS NULL OR current_flag IS NULL OR current_flag NOT IN (0, 1)
"""

# Equivalent SQL: late rows and load times per week.
LATE_ROWS_BY_WEEK_SQL = """
SELECT weekenddate, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE load_ts >= CAST(weekenddate + INTERVAL 8 DAY AS TIMESTAMP)) AS late_rows,
       MIN(load_ts) AS first_load, MAX(load_ts) AS last_load
FROM app_conn_detail WHERE weekenddate IS NOT NULL GROUP BY weekenddate
"""

# Equivalent SQL: tokens of one id that differ only by case or outer blanks.
TOKEN_VARIANTS_SQL = """
WITH t AS (
  SELECT masterappid, apptoken, COUNT(*) AS n_rows FROM app_master
  WHERE masterappid IS NOT NULL AND apptoken IS NOT NULL GROUP BY masterappid, apptoken),
v AS (
  SELECT *, COUNT(*) OVER (PARTITION BY masterappid, lower(trim(apptoken))) AS variant_count FROM t)
SELECT masterappid, apptoken, variant_count, n_rows FROM v WHERE variant_count >= 2
"""

# Equivalent SQL: newest-week tier values that miss a report tier by case or blanks.
NEAR_MISS_TIERS_SQL = f"""
WITH w AS (
  SELECT sub_type, current_flag,
         lower(regexp_replace(trim(sub_type), ' {{2,}}', ' ', 'g')) AS folded
  FROM app_conn_detail
  WHERE weekenddate = {_NEWEST} AND sub_type IS NOT NULL
    AND sub_type NOT IN ('QBO Sub', 'QBO Free', 'QBO Trial'))
SELECT sub_type,
       CASE folded WHEN 'qbo sub' THEN 'QBO Sub' WHEN 'qbo free' THEN 'QBO Free'
                   WHEN 'qbo trial' THEN 'QBO Trial' END AS report_tier,
       COUNT(*) AS n_rows, CAST(SUM(current_flag) AS BIGINT) AS live
FROM w WHERE folded IN ('qbo sub', 'qbo free', 'qbo trial')
GROUP BY sub_type, folded
"""


def report_reconciliation(detail: DataFrame, master: DataFrame) -> DataFrame:
    """Per week: where the report's live connections come from and where some are lost.

    ``live_without_token`` counts every report-tier live flag of the week (as the
    report without the master table does); ``live_unmatched`` the part whose id is
    NULL or has no master row; ``live_in_report`` what the report counts, repeated
    master rows multiplying; ``fanout_extra`` the part added by those repeats. So
    ``live_without_token - live_unmatched + fanout_extra = live_in_report``.

    Detail rows are summed per (week, id) and master rows counted per id before the
    two meet, so neither a hot application nor the master table is shuffled row by row.
    """
    per_key = (
        detail.where(F.col("weekenddate").isNotNull() & is_report_tier())
        .groupBy("weekenddate", "masterappid")
        .agg(F.sum("current_flag").alias("live"))
    )
    copies = (
        master.where(F.col("masterappid").isNotNull())
        .groupBy("masterappid")
        .agg(F.count(F.lit(1)).alias("master_rows"))
    )
    joined = per_key.join(copies, "masterappid", "left")
    matched = F.col("master_rows").isNotNull()
    return joined.groupBy("weekenddate").agg(
        F.coalesce(F.sum("live"), F.lit(0)).alias("live_without_token"),
        F.coalesce(F.sum(F.when(~matched, F.col("live"))), F.lit(0)).alias("live_unmatched"),
        F.coalesce(F.sum(F.col("live") * F.col("master_rows")), F.lit(0)).alias("live_in_report"),
        F.coalesce(F.sum(F.col("live") * (F.col("master_rows") - 1)), F.lit(0)).alias("fanout_extra"),
    )


# Equivalent SQL: per-week reconciliation of the report's live connections.
REPORT_RECONCILIATION_SQL = """
WITH d AS (
  SELECT weekenddate, masterappid, SUM(current_flag) AS live FROM app_conn_detail
  WHERE weekenddate IS NOT NULL AND sub_type IN ('QBO Sub', 'QBO Free', 'QBO Trial')
  GROUP BY weekenddate, masterappid),
m AS (
  SELECT masterappid, COUNT(*) AS master_rows FROM app_master
  WHERE masterappid IS NOT NULL GROUP BY masterappid)
SELECT d.weekenddate,
       CAST(COALESCE(SUM(d.live), 0) AS BIGINT) AS live_without_token,
       CAST(COALESCE(SUM(CASE WHEN m.master_rows IS NULL THEN d.live END), 0) AS BIGINT) AS live_unmatched,
       CAST(COALESCE(SUM(d.live * m.master_rows), 0) AS BIGINT) AS live_in_report,
       CAST(COALESCE(SUM(d.live * (m.master_rows - 1)), 0) AS BIGINT) AS fanout_extra
FROM d LEFT JOIN m ON d.masterappid = m.masterappid
GROUP BY d.weekenddate
"""
