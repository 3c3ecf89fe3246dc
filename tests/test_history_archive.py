"""Tokens in force, changes between runs, the archive of delivered files and the names of weekly files."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import spark_rows
from conftest import data_dir, duck_views
from snapreport.plans.tokens import TOKEN_IN_FORCE_SQL, weekly_history_token_in_force
from snapreport.schema import DETAIL_SCHEMA, MASTER_SCHEMA
from snapreport.sources.files import read_detail, read_master
from snapreport.streaming.weekly_exports import name_weeks

W1, W2 = dt.date(2024, 6, 1), dt.date(2024, 6, 8)


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 6, day, hour)


def table(spark, schema, rows):
    """Rows given by column name; the other columns are null, or an early load time."""
    return spark.createDataFrame([tuple({"load_ts": at(1), **r}.get(f.name) for f in schema.fields) for r in rows], schema)


def detail_row(week, app, flag=1, tier="QBO Sub", load=None):
    row = {"applicationname": f"App {app}", "masterappidshort": f"a{app}", "masterappid": app, "sub_type": tier}
    return {**row, "current_flag": flag, "weekenddate": week, "realmid": 1, "load_ts": load or at(1)}


def test_token_in_force_with_ties_and_gaps(spark):
    detail = table(spark, DETAIL_SCHEMA, [detail_row(W1, 1), detail_row(W1, 1), detail_row(W2, 1), detail_row(W1, 2), detail_row(W2, 3, None)])
    tokens = [(1, "old", at(1, 23)), (1, "midnight", at(2)), (1, "b", at(5)), (1, "a", at(5)), (1, None, at(6)), (2, "late", at(4)), (3, "x", at(1))]
    master = table(spark, MASTER_SCHEMA, [{"masterappid": i, "apptoken": t, "load_ts": ts} for i, t, ts in [*tokens, tokens[3]]])
    got = {(r["weekenddate"], r["masterappidshort"]): (r["apptoken"], r["total"]) for r in weekly_history_token_in_force(detail, master).collect()}
    assert got == {(W1, "a1"): ("old", 2), (W2, "a1"): ("b", 1), (W1, "a2"): (None, 1), (W2, "a3"): ("x", None)}


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_token_in_force_equals_sql(spark, scale):
    folder = data_dir(scale)
    got = spark_rows(weekly_history_token_in_force(read_detail(spark, folder), read_master(spark, folder)))
    want = duck_views(folder).execute(TOKEN_IN_FORCE_SQL).fetchall()
    assert sorted(map(repr, got)) == sorted(map(repr, map(tuple, want)))


def test_weeks_never_share_a_file_name():
    weeks = [W1 + dt.timedelta(days=7 * i) for i in range(92)]
    first = name_weeks(weeks[:90], {}, at(1))
    # The next batch starts only two seconds later.
    second = name_weeks(weeks[88:], first, at(1) + dt.timedelta(seconds=2))
    assert second[weeks[88]] == first[weeks[88]]
    assert len(set(first.values()) | set(second.values())) == 92
    with pytest.raises(ValueError, match="already holds"):
        name_weeks([W2], {W1: name_weeks([W1], {}, at(3))[W1]}, at(3), run_time=lambda week: at(3))
