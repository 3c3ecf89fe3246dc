"""Weekly history under the one token that was in force, so that reissued tokens count once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapreport.functions.tiers import is_report_tier
from snapreport.operators.aggregate import tier_sums
from snapreport.schema import REPORT_TIERS

_SUMS = ["total", *REPORT_TIERS.values()]


def tokens_in_force(weeks: DataFrame, master: DataFrame) -> DataFrame:
    """``weeks`` (masterappid, weekenddate; distinct) with the ``apptoken`` loaded last before the week's end.

    Weeks and tokens of an application are merged in time order, and each week takes over the
    last token before it; no week meets more than one. Of tokens loaded at once the greatest counts.
    """
    loaded = master.where("masterappid IS NOT NULL AND apptoken IS NOT NULL").select(
        "masterappid", F.col("load_ts").alias("at"), "apptoken", F.lit(None).cast("date").alias("weekenddate")
    )
    ends = weeks.where("masterappid IS NOT NULL").select(
        "masterappid", F.date_add("weekenddate", 1).cast("timestamp_ntz").alias("at"), F.lit(None).cast("string").alias("apptoken"), "weekenddate"
    )
    # At equal times the week comes first (its token is null): a token counts from the next moment on.
    in_order = Window.partitionBy("masterappid").orderBy("at", "apptoken").rowsBetween(Window.unboundedPreceding, 0)
    merged = loaded.unionByName(ends).withColumn("apptoken", F.last("apptoken", ignorenulls=True).over(in_order))
    return merged.where("weekenddate IS NOT NULL").select("masterappid", "weekenddate", "apptoken")


def weekly_history_token_in_force(detail: DataFrame, master: DataFrame) -> DataFrame:
    """The live connections of every week per name, short id and token in force; without one the token is NULL."""
    rows = detail.where(is_report_tier() & F.col("weekenddate").isNotNull())
    per_id = tier_sums(rows, ["weekenddate", "masterappid", "applicationname", "masterappidshort"])
    tokens = tokens_in_force(per_id.select("masterappid", "weekenddate").distinct(), master)
    return (
        per_id.join(tokens, ["masterappid", "weekenddate"], "left")
        .groupBy("weekenddate", "applicationname", "masterappidshort", "apptoken")
        .agg(*[F.sum(c).alias(c) for c in _SUMS])
    )


# Equivalent SQL: the latest token before the end of the week's day, looked up for each application and week.
TOKEN_IN_FORCE_SQL = """
WITH weeks AS (SELECT DISTINCT masterappid, weekenddate FROM app_conn_detail WHERE weekenddate IS NOT NULL),
tokens AS (
  SELECT w.masterappid, w.weekenddate, m.apptoken
  FROM weeks w JOIN app_master m ON m.masterappid = w.masterappid
  WHERE m.apptoken IS NOT NULL AND m.load_ts < CAST(w.weekenddate + INTERVAL 1 DAY AS TIMESTAMP)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY w.masterappid, w.weekenddate ORDER BY m.load_ts DESC, m.apptoken DESC) = 1)
SELECT d.weekenddate, d.applicationname, d.masterappidshort, t.apptoken,
       CAST(SUM(d.current_flag) AS BIGINT) AS total,
       CAST(SUM(CASE WHEN d.sub_type = 'QBO Sub' THEN d.current_flag ELSE 0 END) AS BIGINT) AS qbosub,
       CAST(SUM(CASE WHEN d.sub_type = 'QBO Free' THEN d.current_flag ELSE 0 END) AS BIGINT) AS qbofree,
       CAST(SUM(CASE WHEN d.sub_type = 'QBO Trial' THEN d.current_flag ELSE 0 END) AS BIGINT) AS qbotrial
FROM app_conn_detail d LEFT JOIN tokens t ON t.masterappid = d.masterappid AND t.weekenddate = d.weekenddate
WHERE d.sub_type IN ('QBO Sub', 'QBO Free', 'QBO Trial') AND d.weekenddate IS NOT NULL
GROUP BY d.weekenddate, d.applicationname, d.masterappidshort, t.apptoken
"""
