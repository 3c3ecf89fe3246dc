"""Approximate queries within their error bounds, and laws that tie the queries together."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from conftest import data_dir, duck_views
from snapreport.jobs import audits, reports, trends
from snapreport.plans import report as report_sql

SCALES = ["sf0.01", "sf0.1"]


def tables(scale):
    d = data_dir(scale)
    if not os.path.isdir(d):
        pytest.skip(f"no {scale} tables")
    return d


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_within_bounds(spark, scale):
    d = tables(scale)
    exact = {r.masterappid: r.live_realms for r in trends.distinct_realms_per_app(spark, d).collect()}
    approx = {r.masterappid: r.approx_realms for r in trends.approx_distinct_realms_per_app(spark, d).collect()}
    assert set(approx) == set(exact)
    rel = []
    for k, e in exact.items():
        assert abs(approx[k] - e) <= math.ceil(0.1 * e), (k, approx[k], e)
        if e:
            rel.append(abs(approx[k] - e) / e)
    assert sum(rel) / len(rel) <= 0.03


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_approx_quantiles_rank_bound(spark, scale):
    d = tables(scale)
    con = duck_views(d)
    totals = sorted(r[0] for r in con.execute(
        f"SELECT total FROM ({report_sql.LIVE_CONNECTIONS_SQL}) WHERE total IS NOT NULL").fetchall())
    n = len(totals)
    got = {r.q: r.value for r in trends.approx_total_quantiles(spark, d).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        target = math.ceil(q * n)
        ranks = [i + 1 for i, t in enumerate(totals) if t == v]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (q, v)


def test_wide_report_matches_long_form(spark):
    d = tables("sf0.01")
    wide = trends.report_all_tiers_wide(spark, d)
    long = {(r.applicationname, r.masterappidshort, r.apptoken, r.sub_type): r.live
            for r in trends.live_by_tier_long(spark, d).collect()}
    keys = ["applicationname", "masterappidshort", "apptoken"]
    tier_cols = [c for c in wide.columns if c not in keys + ["total", "no_tier"]]
    values = {c: c.split("#")[0] for c in tier_cols}
    for r in wide.collect():
        k = tuple(r[c] for c in keys)
        for c in tier_cols:
            expected = long.get((*k, values[c]), 0)
            assert r[c] == expected, (k, c)
        assert r["no_tier"] == long.get((*k, None), 0)
    report = {tuple(r[c] for c in keys): r for r in reports.report_live_connections(spark, d).collect()}
    for r in wide.collect():
        k = tuple(r[c] for c in keys)
        if k in report:
            assert report[k].qbosub == r["QBO Sub"] and report[k].qbofree == r["QBO Free"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reconciliation_law(spark, scale):
    d = tables(scale)
    for r in audits.report_reconciliation(spark, d).collect():
        assert r.live_without_token - r.live_unmatched + r.fanout_extra == r.live_in_report
    newest = audits.report_reconciliation(spark, d).orderBy(F.col("weekenddate").desc()).first()
    total = reports.report_live_connections(spark, d).agg(F.sum("total")).first()[0] or 0
    assert newest.live_in_report == total


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_laws(spark, scale):
    d = tables(scale)
    rep = reports.report_live_connections(spark, d)
    for r in rep.where("total IS NOT NULL AND qbosub IS NOT NULL AND qbofree IS NOT NULL AND qbotrial IS NOT NULL").collect():
        assert r.total == r.qbosub + r.qbofree + r.qbotrial
    assert_same_rows(spark_rows(reports.agg_grouped_sum(spark, d)),
                     spark_rows(rep.select("applicationname", "masterappidshort", "apptoken", "total")))
    both = reports.filter_latest_snapshot_rows(spark, d).intersectAll(reports.filter_report_tier_rows(spark, d))
    assert_same_rows(spark_rows(reports.filter_report_rows(spark, d)), spark_rows(both))
    assert reports.agg_row_count(spark, d).first().report_rows == rep.count()


def test_tier_shares_add_up(spark):
    d = tables("sf0.01")
    rows = trends.tier_share_latest_week(spark, d).collect()
    assert sorted(r.sub_type for r in rows) == ["QBO Free", "QBO Sub", "QBO Trial"]
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-9


def test_history_week_equals_as_of_week(spark):
    d = tables("sf0.01")
    prev = reports.report_as_of_week(spark, d)
    week = reports.agg_global_max(spark, d).select(F.date_sub("latest_week", 7)).first()[0]
    hist = reports.weekly_history_report(spark, d).where(F.col("weekenddate") == F.lit(week)).drop("weekenddate")
    assert_same_rows(spark_rows(hist), spark_rows(prev))


def test_approx_distinct_ignores_repeated_rows(spark):
    from snapreport.plans import trends as trend_plans
    from snapreport.sources.files import read_detail

    detail = read_detail(spark, tables("sf0.01"))
    once = {r.masterappid: r.approx_realms for r in trend_plans.approx_distinct_realms_per_app(detail).collect()}
    twice = {r.masterappid: r.approx_realms
             for r in trend_plans.approx_distinct_realms_per_app(detail.unionByName(detail)).collect()}
    assert once == twice
