"""The week-partitioned store: reloads replace only their weeks; NULL weeks are kept."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from fixtures import detail_df, master_df

from compare import assert_same_rows, plan_text, spark_rows
from snapreport.plans import report
from snapreport.sinks.weekly_store import (
    live_connections_from_store,
    newest_stored_week,
    read_by_week,
    rows_per_week,
    store_by_week,
)


def test_reload_replaces_only_its_weeks(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="snapreport-store-"), "t")
    detail = detail_df(spark)
    store_by_week(detail, table)
    before = sorted(spark_rows(rows_per_week(read_by_week(spark, table))), key=str)
    assert before == sorted([(dt.date(2015, 8, 29), 5), (dt.date(2015, 9, 5), 33), (None, 1)], key=str)
    store_by_week(detail, table)
    assert sorted(spark_rows(rows_per_week(read_by_week(spark, table))), key=str) == before
    # Reload one week with fewer rows: only that week changes.
    store_by_week(detail.where("weekenddate = '2015-08-29'").limit(2), table)
    after = dict(spark_rows(rows_per_week(read_by_week(spark, table))))
    assert after == {dt.date(2015, 8, 29): 2, dt.date(2015, 9, 5): 33, None: 1}


def test_report_over_stored_table(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="snapreport-store-"), "t")
    store_by_week(detail_df(spark), table)
    stored = report.live_connections(read_by_week(spark, table), master_df(spark))
    direct = report.live_connections(detail_df(spark), master_df(spark))
    assert_same_rows(spark_rows(stored), spark_rows(direct))
    plan = plan_text(stored)
    assert "PartitionFilters: [isnotnull(weekenddate" in plan


def test_store_report_reads_only_newest_week(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="snapreport-store-"), "t")
    store_by_week(detail_df(spark), table)
    assert newest_stored_week(spark, table) == dt.date(2015, 9, 5)
    got = live_connections_from_store(spark, table, master_df(spark))
    assert_same_rows(spark_rows(got), spark_rows(report.live_connections(detail_df(spark), master_df(spark))))
    plan = plan_text(got)
    assert "PartitionFilters: [isnotnull(weekenddate#" in plan and "= 2015-09-05)]" in plan
    assert "ScalarSubquery" not in plan
