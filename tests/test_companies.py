"""Company, family and restated-report jobs: equivalent SQL, and hand-built rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from fixtures import LOAD, OLD, W, master_df
from snapreport.jobs import companies as jobs
from snapreport.plans import companies, report
from snapreport.schema import DETAIL_SCHEMA


def rows(spark, *values):
    """Detail rows from (name, short id, application id, tier, flag, week, company)."""
    return spark.createDataFrame([(*v, LOAD) for v in values], DETAIL_SCHEMA)


def test_spells_break_at_a_gap_and_ignore_repeats(spark):
    weeks = [W - dt.timedelta(days=7 * k) for k in (0, 1, 1, 3)]
    got = companies.connection_spells(rows(spark, *[("A", "a", 1, "QBO Sub", 1, w, 5) for w in weeks])).collect()
    assert sorted((r.first_week, r.last_week, r.weeks, r.still_live) for r in got) == [
        (weeks[3], weeks[3], 1, False), (weeks[1], W, 2, True)]


def test_retention_after_a_gap_stays_in_the_first_cohort(spark):
    detail = rows(spark, ("A", "a", 1, "QBO Sub", 1, OLD, 5), ("A", "a", 1, "QBO Free", 1, OLD, 6),
                  ("A", "a", 1, "QBO Sub", 1, W, 5), ("A", "a", 1, "Other", 1, W, 6), ("A", "a", 1, "QBO Sub", 1, W, 7))
    got = companies.company_retention(detail).collect()
    assert sorted(tuple(r)[1:] for r in got) == [(OLD, OLD, 2, 2, 1.0), (OLD, W, 2, 1, 0.5), (W, W, 1, 1, 1.0)]


def test_families_follow_chains_and_count_a_company_once(spark):
    detail = rows(spark, ("A", "a", 3, "QBO Sub", 1, W, 5), ("A", "a", 2, "QBO Sub", 1, OLD, 5),
                  ("B", "b", 1, "QBO Free", 1, W, 5), ("B", "b", 1, "QBO Free", 1, W, 6),
                  (" ", "c", 7, "QBO Sub", 0, W, 5), (" ", "c", 8, "Other", 1, W, 5), (None, None, None, None, None, None, None))
    master = master_df(spark, [(1, " TOK"), (2, "tok"), (7, " "), (8, " "), (9, None), (None, "tok")])
    got = companies.application_families(detail, master).collect()
    assert sorted((r.family_id, r.app_ids, r.live_realms) for r in got) == [
        (1, [1, 2, 3], 2), (7, [7], 0), (8, [8], 0), (9, [9], 0)]
    assert companies.application_families(detail.limit(0), master.limit(0)).count() == 0


def test_tier_changes_need_both_weeks(spark):
    detail = rows(spark, ("A", "a", 1, "QBO Free", 1, OLD, 5), ("A", "a", 1, "QBO Sub", 1, W, 5),
                  ("A", "a", 1, "QBO Sub", 1, OLD, 6), ("A", "a", 1, "QBO Sub", 1, W, 6), ("A", "a", 1, "QBO Sub", 1, W, 7))
    assert [tuple(r) for r in companies.tier_changes(detail).collect()] == [(1, 5, ["QBO Free"], ["QBO Sub"])]
    assert companies.tier_changes(detail.limit(0)).count() == 0
