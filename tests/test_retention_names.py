"""Survival of connections, checks of weekly loads, companies by period and similar names, on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapreport.plans.names import similar_application_names
from snapreport.plans.retention import companies_by_period, connection_survival, store_company_sketches, weekly_load_check

FIRST = dt.date(2024, 1, 6)
SCHEMA = "applicationname string, masterappid long, realmid long, weekenddate date, current_flag int, sub_type string"


def week(n: int) -> dt.date:
    return FIRST + dt.timedelta(days=7 * n)


def live(spark, rows):
    """Rows of (application, company, week number), all live in one tier."""
    return spark.createDataFrame([("x", a, r, None if w is None else week(w), 1, "QBO Sub") for a, r, w in rows], SCHEMA)


def test_survival_counts_running_connections_as_unfinished(spark):
    spells = [(1, 0, 3), (2, 1, 1), (3, 1, 2), (4, 1, 2), (5, 4, 5), (6, 3, 5), (7, 5, 5)]  # company, first and last week
    rows = [(1, c, w) for c, a, b in spells for w in range(a, b + 1)]
    got = [tuple(r) for r in connection_survival(live(spark, [*rows, rows[3]])).orderBy("weeks").collect()]
    # Company 1 began in the oldest week; 5, 6 and 7 still run.
    assert [r[:4] for r in got] == [(1, 1, 6, 1), (1, 2, 4, 2), (1, 3, 1, 0)]
    assert [r[4] for r in got] == pytest.approx([5 / 6, 5 / 12, 5 / 12])


def test_a_broken_load_is_found_from_earlier_weeks_alone(spark):
    sizes = [100, 104, 98, 101, 103, 50, 99, 102, 40, 110]
    rows = [(1, i, w) for w, n in enumerate(sizes) for i in range(n)] + [(2, 1, 0), (None, 1, 0), (1, 1, None)]
    detail = live(spark, rows)
    verdicts = {(r["masterappid"], r["weekenddate"]): r["broken"] for r in weekly_load_check(detail).collect()}
    assert [w for w in range(10) if verdicts[1, week(w)]] == [5, 8] and not verdicts[2, week(0)] and len(verdicts) == 11
    early = weekly_load_check(detail.where(F.col("weekenddate") <= week(6))).collect()
    assert all(r["broken"] == verdicts[r["masterappid"], r["weekenddate"]] for r in early)


def test_companies_by_period_from_stored_weeks(spark, tmp_path):
    rows = [(1, c, 0) for c in range(30)] + [(1, c, 1) for c in range(10, 40)] + [(1, c, 14) for c in range(35, 60)] + [(2, 1, 14)]
    store_company_sketches(live(spark, rows + rows[:20]), str(tmp_path / "weeks"))
    got = {tuple(r) for r in companies_by_period(spark, str(tmp_path / "weeks")).collect()}
    january, april = dt.date(2024, 1, 1), dt.date(2024, 4, 1)
    assert got == {
        (1, "quarter", january, 40, 0), (1, "quarter", april, 25, 5), (1, "year", january, 60, 0),
        (2, "quarter", april, 1, 0), (2, "year", january, 1, 0),
    }


def test_similar_names_equal_all_pairs(spark):
    names = {
        1: ["Invoice Manager Pro"], 2: [" invoice  manager PRO "], 3: ["Invoice Manager Pro 2"], 4: ["Time Sheets", None],
        5: ["Invoices"], 6: ["ab"], 7: ["AB", "Time Sheetz for All"], 8: ["Time Sheets for All"], 9: [""], 10: ["Été à la plage"], 11: ["été à la plages"],
    }
    rows = [(n, i, 1, week(w), 1, "QBO Sub") for i, ns in names.items() for w, n in enumerate(ns, i % 3)]
    got = {(r["id_a"], r["id_b"]): (round(r["similarity"], 9), r["shared_weeks"]) for r in similar_application_names(spark.createDataFrame(rows + rows[:3], SCHEMA)).collect()}

    def pieces(name):
        name = " ".join(name.lower().split())
        return {name[k : k + 3] for k in range(max(1, len(name) - 2))} if name else set()

    want = {}
    for a in names:
        for b in names:
            best = max((len(x & y) / len(x | y) for p in names[a] if p for q in names[b] if q for x, y in [(pieces(p), pieces(q))]), default=0)
            weeks = [set(range(i % 3, i % 3 + len(names[i]))) for i in (a, b)]
            if a < b and best >= 0.8:
                want[a, b] = (round(best, 9), len(weeks[0] & weeks[1]))
    assert got == want and len(want) >= 5
