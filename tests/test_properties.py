"""Property tests: the report equals a brute-force computation on random small tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import assert_same_rows, spark_rows
from snapreport.plans import report
from snapreport.schema import DETAIL_SCHEMA, MASTER_SCHEMA

W1, W2, W0 = dt.date(2024, 6, 1), dt.date(2024, 6, 8), dt.date(2024, 5, 25)
LOAD = dt.datetime(2024, 6, 10)
TIERS = {"QBO Sub": "qbosub", "QBO Free": "qbofree", "QBO Trial": "qbotrial"}

detail_rows = st.lists(
    st.tuples(
        st.sampled_from(["A", "A ", "a", "Bé", None]),
        st.sampled_from(["s1", "s2", None]),
        st.sampled_from([1, 2, 3, None]),
        st.sampled_from(["QBO Sub", "QBO Free", "QBO Trial", "qbo sub", "QBO Sub ", "Other", None]),
        st.sampled_from([0, 1, 1, None]),
        st.sampled_from([W1, W2, None]),
    ),
    max_size=25,
)
master_rows = st.lists(
    st.tuples(st.sampled_from([1, 2, 3, 4, None]), st.sampled_from(["t1", "T1", "t2", None])),
    max_size=6,
)


def null_sum(values):
    """SQL SUM: NULLs add nothing; only NULLs (or nothing) give NULL."""
    kept = [v for v in values if v is not None]
    return sum(kept) if kept else None


def brute_force(detail, master):
    weeks = [r[5] for r in detail if r[5] is not None]
    if not weeks:
        return []
    w = max(weeks)
    addends = defaultdict(lambda: {"total": [], **{c: [] for c in TIERS.values()}})
    for name, short, app, tier, flag, week in detail:
        if week != w or tier not in TIERS or app is None:
            continue
        for m_app, token in master:
            if m_app == app:
                group = addends[(name, short, token)]
                group["total"].append(flag)
                for t, c in TIERS.items():
                    group[c].append(flag if tier == t else 0)
    return [
        (*key, null_sum(g["total"]), *[null_sum(g[c]) for c in TIERS.values()])
        for key, g in addends.items()
    ]


def frames(spark, detail, master, older=()):
    rows = [(*r, 7, LOAD) for r in list(detail) + list(older)]
    d = spark.createDataFrame(rows, DETAIL_SCHEMA) if rows else spark.createDataFrame([], DETAIL_SCHEMA)
    m = spark.createDataFrame([(*r, LOAD) for r in master], MASTER_SCHEMA)
    return d, m


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(detail=detail_rows, master=master_rows)
def test_report_equals_brute_force(spark, detail, master):
    d, m = frames(spark, detail, master)
    assert_same_rows(spark_rows(report.live_connections(d, m)), brute_force(detail, master))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(detail=detail_rows, master=master_rows, older=detail_rows)
def test_older_weeks_and_partitioning_change_nothing(spark, detail, master, older):
    if not any(r[5] is not None for r in detail):
        return
    older = [(*r[:5], W0) for r in older]
    d, m = frames(spark, detail, master)
    d_more, _ = frames(spark, detail, master, older)
    base = spark_rows(report.live_connections(d, m))
    assert_same_rows(spark_rows(report.live_connections(d_more.repartition(5), m.repartition(3))), base)
