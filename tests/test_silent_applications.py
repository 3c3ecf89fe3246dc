"""Silent applications: any order, batching and restart gives the brute-force result, each alert once."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from compare import assert_same_rows, spark_rows
from conftest import data_dir, duck_views
from fixtures import detail_df
from test_streaming import drop_file, new_dir

from snapreport.sources.files import read_detail
from snapreport.streaming import silent_applications as silent

START = dt.date(2020, 1, 4)


def row(app, week):
    date = None if week is None else START + dt.timedelta(weeks=week)
    return ("Made-up", "m1", app, None, 0, date, 1)


def expected(rows):
    """The definition, checked week by week for every application."""
    newest = max(r[5] for r in rows if r[5])
    pairs = {(r[2], r[5]) for r in rows if r[2] is not None and r[5]}
    out = []
    for app, last in pairs:
        later = sorted(w for a, w in pairs if a == app and w > last)
        if last + dt.timedelta(28) <= newest and not any((w - last).days <= 28 for w in later):
            out.append((app, last, later[0] if later else None))
    return out


def run(spark, source, state, ckpt):
    silent.run_silent_applications(spark, source, state, ckpt, max_files_per_trigger=1).awaitTermination()


def test_any_order_and_restarts(spark):
    rng = random.Random(5)
    rows = [row(app, w) for app in range(1, 9) for w in rng.sample(range(30), 6)]
    rows += rows[:5] + [row(None, 33), row(3, None), row(None, None)]
    rng.shuffle(rows)
    source, state, ckpt = new_dir("src"), new_dir("state"), new_dir("ckpt")
    assert silent.read_silences(spark, state).count() == silent.read_alerts(spark, state).count() == 0
    drop_file(spark, [row(3, None)], source, 0)
    for i in range(4):
        drop_file(spark, rows[i::4], source, i + 1)
        if i % 2:
            run(spark, source, state, ckpt)
    assert_same_rows(spark_rows(silent.read_silences(spark, state)), expected(rows))
    alerts = silent.read_alerts(spark, state).collect()
    begun = Counter((a.masterappid, a.last_week) for a in alerts if a.event == "silent")
    gone = Counter((a.masterappid, a.last_week) for a in alerts if a.event == "withdrawn")
    assert max(begun.values()) == 1 and gone
    assert sorted(begun - gone) == sorted((app, last) for app, last, _ in expected(rows))


def test_alerts_of_a_silence_that_ends_and_is_filled(spark):
    source, state, ckpt = new_dir("src"), new_dir("state"), new_dir("ckpt")
    weeks = [[row(1, 0), row(2, 3)], [row(2, 4)], [row(1, 6)], [row(1, 3)]]
    events = []
    for i, rows in enumerate(weeks):
        drop_file(spark, rows, source, i)
        run(spark, source, state, ckpt)
        events.append(Counter(a.event for a in silent.read_alerts(spark, state).collect()))
    assert events == [{}, {"silent": 1}, {"silent": 1, "resumed": 1}, {"silent": 1, "resumed": 1, "withdrawn": 1}]
    assert spark_rows(silent.read_silences(spark, state)) == []


def test_crash_between_alerts_and_state(spark, monkeypatch):
    source, state, ckpt = new_dir("src"), new_dir("state"), new_dir("ckpt")
    rows = [row(1, 0), row(2, 9)]
    drop_file(spark, rows, source, 0)
    write = silent.write_version

    def stopped(df, folder, batch_id):
        if folder.endswith("/weeks"):
            raise RuntimeError("stopped before the state was written")
        return write(df, folder, batch_id)

    monkeypatch.setattr(silent, "write_version", stopped)
    with pytest.raises(Exception, match="stopped before the state"):
        run(spark, source, state, ckpt)
    monkeypatch.setattr(silent, "write_version", write)
    run(spark, source, state, ckpt)
    assert spark_rows(silent.read_alerts(spark, state)) == [(1, START, None, "silent")]
    assert spark_rows(silent.read_silences(spark, state)) == [(1, START, None)]


def test_equals_sql_over_the_tables(spark):
    tables = data_dir("sf0.001")
    source, state, ckpt = new_dir("src"), new_dir("state"), new_dir("ckpt")
    read_detail(spark, tables).repartition(2).write.mode("append").parquet(source)
    run(spark, source, state, ckpt)
    got = spark_rows(silent.read_silences(spark, state))
    assert got
    assert_same_rows(got, duck_views(tables).execute(silent.SILENT_APPLICATIONS_SQL).fetchall())
