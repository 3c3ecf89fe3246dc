"""Audits and trends on hand-built rows with NULLs, repeats, ties and a row late to the second.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_same_rows, spark_rows

from snapreport.plans import audits, report, trends
from snapreport.schema import DETAIL_SCHEMA, MASTER_SCHEMA, REPORT_COLUMNS

W, P = dt.date(2015, 9, 5), dt.date(2015, 8, 29)
ON_TIME, LATE = dt.datetime(2015, 9, 5, 22), dt.datetime(2015, 9, 6)
TWICE = [
    ("Ant", "a", 1, "QBO Sub", 1, W, 11, ON_TIME),
    ("Eel", "e", 5, None, None, P, None, ON_TIME),
]
DETAIL = TWICE * 2 + [
    ("Ant", "a", 1, "QBO Free", None, W, 12, ON_TIME),
    ("Bee", "b", 2, "QBO Trial", 1, W, 13, ON_TIME),
    ("Bee", "b", 3, "QBO Sub", 1, W, 14, ON_TIME),
    ("Cat", None, None, "QBO Sub", 1, W, 15, ON_TIME),
    ("Cat", None, None, "QBO Sub", 1, W, 18, ON_TIME),
    ("Old ant", "a", 1, "QBO Sub", 1, P, 11, LATE),
    (None, "d", 4, "QBO Free", 1, P, 16, ON_TIME),
    ("Dog", "d", 4, "QBO Free", 0, W, 16, ON_TIME),
    ("Bee", "b", 2, "Other", 7, None, 17, ON_TIME),
]
MASTER = [
    (1, "t1"), (1, "t1"), (1, None), (2, "T2"), (4, "t4"), (4, " T4 "), (6, "t6"), (6, "t6"), (None, "t1"), (None, "t1"),
]

OVER_BOTH = {
    audits.unmatched_applications: [(3, "Bee", "b", 1, 1), (None, "Cat", None, 2, 2)],
    audits.master_fanout_audit: [(1, 3, 3, 9, 4), (4, 1, 2, 2, 0)],
    audits.master_without_detail: [(6, 2)],
    audits.detail_quality_summary: [
        ("null_masterappid", 2), ("null_weekenddate", 1), ("null_current_flag", 3), ("flag_not_0_or_1", 1),
        ("null_sub_type", 2), ("sub_type_outside_tiers", 1), ("late_rows", 1), ("repeated_rows", 2), ("no_master_row", 3),
    ],
    report.live_connections_by_folded_token: [
        ("Ant", "a", "t1", 2, 2, 0, 0), ("Ant", "a", None, 2, 2, 0, 0), ("Bee", "b", "t2", 1, 0, 0, 1),
        ("Dog", "d", "t4", 0, 0, 0, 0),
    ],
    trends.week_over_week_change: [
        ("Ant", "a", "t1", 4, None, 4), ("Ant", "a", None, 2, None, 2), ("Bee", "b", "T2", 1, None, 1),
        ("Dog", "d", "t4", 0, None, 0), ("Dog", "d", " T4 ", 0, None, 0),
        ("Old ant", "a", "t1", None, 2, -2), ("Old ant", "a", None, None, 1, -1),
        (None, "d", "t4", None, 1, -1), (None, "d", " T4 ", None, 1, -1),
    ],
}
OVER_DETAIL = {
    audits.app_identity_conflicts: [("Bee", "b", 2, 3)],
    audits.app_name_history: [
        (1, "Ant", W, W, 3, 2), (1, "Old ant", P, P, 1, 2), (2, "Bee", W, W, 2, 1), (3, "Bee", W, W, 1, 1),
        (4, None, P, P, 1, 1), (4, "Dog", W, W, 1, 1), (5, "Eel", P, P, 2, 1),
    ],
    audits.duplicate_detail_rows: [(*row, 2) for row in TWICE],
    audits.late_rows_by_week: [(W, 8, 0, ON_TIME, ON_TIME), (P, 4, 1, ON_TIME, LATE)],
    trends.apps_dropped_latest_week: [(4, 1)],
}


@pytest.fixture(scope="module")
def tables(spark):
    return spark.createDataFrame(DETAIL, DETAIL_SCHEMA), spark.createDataFrame([(*r, ON_TIME) for r in MASTER], MASTER_SCHEMA)


@pytest.mark.parametrize("plan", OVER_BOTH, ids=lambda f: f.__name__)
def test_over_detail_and_master(tables, plan):
    assert_same_rows(spark_rows(plan(*tables)), OVER_BOTH[plan])


@pytest.mark.parametrize("plan", OVER_DETAIL, ids=lambda f: f.__name__)
def test_over_detail(tables, plan):
    assert_same_rows(spark_rows(plan(tables[0])), OVER_DETAIL[plan])


def test_rows_to_group_are_dealt_to_as_many_tasks_as_they_need(spark, monkeypatch):
    monkeypatch.setattr(audits, "ROWS_A_TASK", 100, raising=False)
    rows = [("Ant", "a", 1, "QBO Sub", 1, W, i % 2990, ON_TIME) for i in range(3000)]
    found = audits.duplicate_detail_rows(spark.createDataFrame(rows, DETAIL_SCHEMA))
    assert found.rdd.getNumPartitions() == 31
    assert sorted((r.realmid, r.copies) for r in found.collect()) == [(i, 2) for i in range(10)]


def test_duplicate_master_keys(tables):
    assert_same_rows(spark_rows(audits.duplicate_master_keys(tables[1])), [(1, 3, 1, 1), (4, 2, 2, 0), (6, 2, 1, 0)])


def test_top_apps_with_ties(spark):
    rows = [(name, "s", "t", total, 0, 0, 0) for name, total in
            [("B", 5), ("D", 1), ("C", None), ("A", 5), (None, 5), ("E", 4)]]
    totals = spark.createDataFrame(rows, "a string, b string, c string, d long, e long, f long, g long").toDF(*REPORT_COLUMNS)
    got = [(r["rank"], r.applicationname) for r in trends.top_apps(totals, 3).collect()]
    assert sorted(got) == [(1, None), (2, "A"), (3, "B")]
