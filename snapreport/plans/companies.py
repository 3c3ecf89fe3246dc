"""Companies behind the connections: how long they stay, what they switch to, which ids are one application."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapreport.functions.tiers import is_report_tier
from snapreport.operators.components import component_roots
from snapreport.operators.snapshot import latest_week, latest_week_value, report_rows
from snapreport.session import materialize

_COMPANY = ["masterappid", "realmid"]


def live_weeks(detail: DataFrame) -> DataFrame:
    """Per application id and company: the distinct weeks in which it was live, ascending.

    A set holds at most one entry per stored week, and repeated rows meet in the tasks that
    read them, before the only shuffle.
    """
    live = (F.col("current_flag") == 1) & is_report_tier() & F.col("masterappid").isNotNull() & F.col("realmid").isNotNull()
    return (
        detail.where(live & F.col("weekenddate").isNotNull())
        .groupBy(*_COMPANY)
        .agg(F.sort_array(F.collect_set("weekenddate")).alias("live_weeks"))
    )


def connection_spells(detail: DataFrame) -> DataFrame:
    """Unbroken runs of live weeks per application id and company; a gap of over 7 days ends a run."""
    in_order = Window.partitionBy(*_COMPANY).orderBy("weekenddate")
    before = F.lag("weekenddate").over(in_order)
    starts = F.when(F.datediff("weekenddate", before) <= 7, 0).otherwise(1)
    return (
        live_weeks(detail)
        .select(*_COMPANY, F.explode("live_weeks").alias("weekenddate"))
        .withColumn("starts", starts)
        .withColumn("spell", F.sum("starts").over(in_order))
        .groupBy(*_COMPANY, "spell")
        .agg(
            F.min("weekenddate").alias("first_week"),
            F.max("weekenddate").alias("last_week"),
            F.count(F.lit(1)).alias("weeks"),
        )
        .drop("spell")
        .withColumn("still_live", F.col("last_week") == latest_week(detail))
    )


def company_retention(detail: DataFrame) -> DataFrame:
    """Per application id and first live week: how many of those companies are live in each later week.

    Every company of a cohort is live in its first week, so that week's count is the cohort's size.
    """
    cohort = Window.partitionBy("masterappid", "cohort_week")
    size = F.max(F.when(F.col("weekenddate") == F.col("cohort_week"), F.col("live_companies"))).over(cohort)
    return (
        live_weeks(detail)
        .select("masterappid", F.col("live_weeks")[0].alias("cohort_week"), F.explode("live_weeks").alias("weekenddate"))
        .groupBy("masterappid", "cohort_week", "weekenddate")
        .agg(F.count(F.lit(1)).alias("live_companies"))
        .withColumn("cohort_size", size)
        .select(
            "masterappid", "cohort_week", "weekenddate", "cohort_size", "live_companies",
            (F.col("live_companies") / F.col("cohort_size")).alias("share"),
        )
    )


def tier_changes(detail: DataFrame) -> DataFrame:
    """Companies live in the newest week and the week before it whose stored tiers differ between the two."""
    newest = F.lit(latest_week_value(detail)).cast("date")
    before = F.date_sub(newest, 7)

    def tiers(week):
        return F.sort_array(F.collect_set(F.when(F.col("weekenddate") == week, F.col("sub_type"))))

    known = F.col("masterappid").isNotNull() & F.col("realmid").isNotNull() & F.col("sub_type").isNotNull()
    return (
        detail.where((F.col("current_flag") == 1) & known & F.col("weekenddate").isin(before, newest))
        .groupBy(*_COMPANY)
        .agg(tiers(before).alias("tiers_before"), tiers(newest).alias("tiers_after"))
        .where((F.size("tiers_before") > 0) & (F.size("tiers_after") > 0) & (F.col("tiers_before") != F.col("tiers_after")))
    )


def _shared(rows: DataFrame, *keys: str) -> DataFrame:
    """Links from each id to the smallest id with the same ``keys``; a NULL or blank key links nothing."""
    for key in keys:
        rows = rows.where(F.trim(key) != "")
    pairs = rows.where(F.col("masterappid").isNotNull()).select("masterappid", *keys).distinct()
    first = pairs.groupBy(*keys).agg(F.min("masterappid").alias("b"))
    return pairs.join(first, list(keys)).select(F.col("masterappid").alias("a"), "b")


def application_families(detail: DataFrame, master: DataFrame) -> DataFrame:
    """Application ids that share a token or a name and short id, merged, with their live companies.

    Tokens are compared without outer blanks and case. Ids connected over any chain are one
    family, named by its least id; a company live under several ids of a family counts once.
    """
    tokens = master.select("masterappid", F.lower(F.trim("apptoken")).alias("apptoken"))
    links = _shared(tokens, "apptoken").unionByName(_shared(detail, "applicationname", "masterappidshort"))
    roots = component_roots(links).select(F.col("a").alias("masterappid"), F.col("b").alias("family_id"))
    ids = detail.select("masterappid").unionByName(master.select("masterappid")).distinct()
    members = materialize(
        ids.where(F.col("masterappid").isNotNull())
        .join(roots, "masterappid", "left")
        .withColumn("family_id", F.coalesce("family_id", "masterappid"))
    )
    live = report_rows(detail).where((F.col("current_flag") == 1) & F.col("realmid").isNotNull())
    realms = (
        live.select(*_COMPANY).distinct().join(members, "masterappid")
        .groupBy("family_id").agg(F.count_distinct("realmid").alias("live_realms"))
    )
    families = members.groupBy("family_id").agg(F.sort_array(F.collect_list("masterappid")).alias("app_ids"))
    return families.join(realms, "family_id", "left").select(
        "family_id", "app_ids", F.coalesce("live_realms", F.lit(0)).cast("bigint").alias("live_realms")
    )


_LIVE_SQL = """
SELECT DISTINCT masterappid, realmid, weekenddate FROM app_conn_detail
WHERE current_flag = 1 AND sub_type IN ('QBO Sub', 'QBO Free', 'QBO Trial')
  AND masterappid IS NOT NULL AND realmid IS NOT NULL AND weekenddate IS NOT NULL
"""

# Equivalent SQL: runs of live weeks without a gap of more than 7 days.
CONNECTION_SPELLS_SQL = f"""
WITH live AS ({_LIVE_SQL}),
marked AS (SELECT *, CASE WHEN weekenddate - LAG(weekenddate) OVER w <= 7 THEN 0 ELSE 1 END AS starts
           FROM live WINDOW w AS (PARTITION BY masterappid, realmid ORDER BY weekenddate)),
numbered AS (SELECT *, SUM(starts) OVER (PARTITION BY masterappid, realmid ORDER BY weekenddate) AS spell FROM marked)
SELECT masterappid, realmid, MIN(weekenddate) AS first_week, MAX(weekenddate) AS last_week, COUNT(*) AS weeks,
       MAX(weekenddate) = (SELECT MAX(weekenddate) FROM app_conn_detail) AS still_live
FROM numbered GROUP BY masterappid, realmid, spell
"""

# Equivalent SQL: live companies of each cohort in each week.
COMPANY_RETENTION_SQL = f"""
WITH live AS ({_LIVE_SQL}),
joined AS (SELECT masterappid, realmid, MIN(weekenddate) AS cohort_week FROM live GROUP BY masterappid, realmid),
sizes AS (SELECT masterappid, cohort_week, COUNT(*) AS cohort_size FROM joined GROUP BY masterappid, cohort_week)
SELECT masterappid, cohort_week, weekenddate, cohort_size, COUNT(*) AS live_companies,
       COUNT(*) / CAST(cohort_size AS DOUBLE) AS share
FROM live JOIN joined USING (masterappid, realmid) JOIN sizes USING (masterappid, cohort_week)
GROUP BY masterappid, cohort_week, weekenddate, cohort_size
"""

# Equivalent SQL: companies whose set of tiers differs between the last two weeks.
TIER_CHANGES_SQL = """
WITH newest AS (SELECT MAX(weekenddate) AS w FROM app_conn_detail),
tiers AS (SELECT masterappid, realmid, weekenddate, LIST_SORT(LIST(DISTINCT sub_type)) AS held
          FROM app_conn_detail
          WHERE current_flag = 1 AND masterappid IS NOT NULL AND realmid IS NOT NULL AND sub_type IS NOT NULL
          GROUP BY masterappid, realmid, weekenddate)
SELECT a.masterappid, a.realmid, b.held AS tiers_before, a.held AS tiers_after
FROM tiers a JOIN tiers b ON a.masterappid = b.masterappid AND a.realmid = b.realmid, newest
WHERE a.weekenddate = w AND b.weekenddate = w - 7 AND a.held <> b.held
"""
