"""Audit, data-quality and trend jobs against their equivalent SQL."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows, duck_rows, spark_rows
from conftest import data_dir, duck_views
from snapreport.jobs import audits as audit_jobs
from snapreport.jobs import trends as trend_jobs
from snapreport.plans import audits, trends

CASES = [
    (audit_jobs.unmatched_applications, audits.UNMATCHED_APPLICATIONS_SQL),
    (audit_jobs.duplicate_master_keys, audits.DUPLICATE_MASTER_KEYS_SQL),
    (audit_jobs.master_fanout_audit, audits.MASTER_FANOUT_AUDIT_SQL),
    (audit_jobs.master_without_detail, audits.MASTER_WITHOUT_DETAIL_SQL),
    (audit_jobs.app_identity_conflicts, audits.APP_IDENTITY_CONFLICTS_SQL),
    (audit_jobs.app_name_history, audits.APP_NAME_HISTORY_SQL),
    (audit_jobs.duplicate_detail_rows, audits.DUPLICATE_DETAIL_ROWS_SQL),
    (audit_jobs.detail_quality_summary, audits.DETAIL_QUALITY_SUMMARY_SQL),
    (audit_jobs.quarantine_detail_rows, audits.QUARANTINE_DETAIL_ROWS_SQL),
    (audit_jobs.late_rows_by_week, audits.LATE_ROWS_BY_WEEK_SQL),
    (audit_jobs.token_variants, audits.TOKEN_VARIANTS_SQL),
    (audit_jobs.near_miss_tiers, audits.NEAR_MISS_TIERS_SQL),
    (audit_jobs.report_reconciliation, audits.REPORT_RECONCILIATION_SQL),
    (trend_jobs.weekly_tier_totals, trends.WEEKLY_TIER_TOTALS_SQL),
    (trend_jobs.week_over_week_change, trends.WEEK_OVER_WEEK_CHANGE_SQL),
    (trend_jobs.apps_dropped_latest_week, trends.APPS_DROPPED_LATEST_WEEK_SQL),
    (trend_jobs.top_apps_latest_week, trends.TOP_APPS_LATEST_WEEK_SQL),
    (trend_jobs.tier_share_latest_week, trends.TIER_SHARE_LATEST_WEEK_SQL),
    (trend_jobs.live_by_tier_long, trends.LIVE_BY_TIER_LONG_SQL),
    (trend_jobs.distinct_realms_per_app, trends.DISTINCT_REALMS_PER_APP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql(spark, scale, job, sql):
    tables = data_dir(scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    con = duck_views(tables)
    assert_same_rows(spark_rows(job(spark, tables)), duck_rows(con, sql))
